"""Best-fit packing of token sequences, planned on the histogram of lengths.

How many pieces have each length says all that best-fit needs, and there are at most
``capacity`` lengths. The plan is made from these counts alone; each piece then looks up its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.session import checkpoint_root
from stratus.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
LONG_SPACE_FROM = 50_000
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE_FROM)
# Possessive quantifiers split as plain ones would here, in less time.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``path``, with its end-of-text mark as the last id."""
    ranks = _ranks(path)
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@lru_cache(maxsize=2)
def whole_encoding(path: str) -> tiktoken.Encoding:
    """The same vocabulary for text that is not to be split."""
    return tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=_ranks(path), special_tokens={})


def encode_text(path: str, text: str, marks: bool) -> np.ndarray:
    """Ids of a text; ``marks`` says whether an end-of-text mark written in it is one.

    The splitting pattern gives up on very long white space. Such a run is one piece but for its last
    character, which belongs to what follows, so it is encoded apart.
    """
    def encode(part: str) -> np.ndarray:
        return load_encoding(path).encode_to_numpy(part, allowed_special="all" if marks else set(), disallowed_special=())

    runs = [m.span() for m in LONG_SPACE.finditer(text)] if len(text) >= LONG_SPACE_FROM else []
    if not runs:
        return encode(text)
    parts, at = [], 0
    for start, end in runs:
        end -= end < len(text)
        parts += [encode(text[at:start]), whole_encoding(path).encode_to_numpy(text[start:end])]
        at = end
    return np.concatenate([*parts, encode(text[at:])])


def cut_starts(n: int, capacity: int) -> range:
    """Where the pieces of ``n`` ids start: all but the first are full."""
    return range(0, n, capacity) if n <= capacity else range(n % capacity - capacity * (n % capacity > 0), n, capacity)


def tokenize_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Cut each document's ids, closed by ``END_ID``, into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length, ids_crc32 and, if wanted, ids; ``part`` and ``rank``
    number the pieces of one length within a task. A null text is an empty one: one piece that
    holds only the end id. Repeated rows are separate documents.
    """
    key = docs.schema["doc_id"].dataType
    ids_type = ", ids array<int>" if with_ids else ""
    schema = f"doc_id {key.simpleString()}, piece int, start long, length long, ids_crc32 long, part int, rank long{ids_type}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            at: list[int] = []
            kept_ids: list[np.ndarray] = []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode_text(ranks_path, text.as_py() or "", marks=True), END_ID).astype("<u4")
                for piece, first in enumerate(cut_starts(len(ids), capacity)):
                    start, end = max(first, 0), min(first + capacity, len(ids))
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), part, seen[end - start]))
                    at.append(i)
                    seen[end - start] += 1
                    if with_ids:
                        kept_ids.append(ids[start:end].astype(np.int32))
            columns = [batch.column("doc_id").take(pa.array(at, pa.int64()))]
            table = np.array(rows, np.int64).reshape(-1, 6)
            columns += [pa.array(table[:, k].astype(t)) for k, t in enumerate((np.int32, *[np.int64] * 3, np.int32, np.int64))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]
            if with_ids:
                columns, names = [*columns, pa.array(kept_ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Best-fit decreasing over ``counts`` (pieces by length).

    Each row places pieces ``rank`` and up of one ``length``: ``copies`` to a sequence, from
    ``sequence`` on, at ``offset``. Sequences with equal free room are handled together, so the
    plan's size depends on the capacity and not on the number of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # free room -> ranges of sequences (first, count)
    rooms: list[int] = []
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            k = bisect.bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, n = free[room].pop()
                if not free[room]:
                    del free[room], rooms[k]
            else:
                room = capacity
                first, n = opened, -(-left // (capacity // length))
                opened += n
            copies = min(room // length, left)
            used = min(n, left // copies)
            plan.append((length, rank, first, copies, capacity - room))
            for rest, start, number in ((room - copies * length, first, used), (room, first + used, n - used)):
                if rest and number:
                    if rest not in free:
                        bisect.insort(rooms, rest)
                    free.setdefault(rest, []).append((start, number))
            left -= used * copies
            rank += used * copies
    return pd.DataFrame(plan, columns=["length", "rank", "sequence", "copies", "offset"], dtype=np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of ``tokenize_pieces`` a ``sequence_id`` and a gapless ``offset`` in it.

    Only the piece counts by length reach the driver. The pieces are checkpointed first, so that
    a task run again cannot renumber them.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {int(r["length"]): int(r["n"]) for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_best_fit(counts, capacity)
    plan = plan.sort_values(["length", "rank"]).to_numpy()
    shift = np.int64(1) << 50
    keys = plan[:, 0] * shift + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan[np.searchsorted(keys, length.to_numpy() * shift + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "offset": row[:, 4] + nth % row[:, 3] * row[:, 0]})

    placed = pieces.join(bases, ["length", "part"]).withColumn("slot", place("length", F.col("rank") + F.col("base")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "rank")], "slot.sequence_id", "slot.offset")


def packing_plan(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(tokenize_pieces(read_table(spark, root, "documents"), ranks_path, with_ids=False))
