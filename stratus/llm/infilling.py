"""Texts rearranged for training a model to fill in the middle.

Two cuts between lines part a text in prefix, middle and suffix. Sentinels go before the three
parts, and the parts change places inside the buffer: reversing two neighbours each and then both
together exchanges them. The same rotation with swapped lengths restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FLUSH_BYTES = 1 << 23


class Choice(NamedTuple):
    """What is drawn for a document: two cuts, its turn to be rearranged, and its order."""

    cuts: tuple[int, int]
    turn: int
    order: int

    @classmethod
    def draw(cls, seed: int, doc_id: object, units: int) -> Choice:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, turn, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        low, high = sorted((first % (units + 1), second % (units + 1)))
        return cls((low, high), turn % 100, order % 100)


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring segments [start, middle) and [middle, end) in place."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        half = (b - a) // 2
        left, right = view[a : a + half], view[b - half : b][::-1]
        kept = left.copy()
        left[:] = right
        right[:] = kept


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; the last line may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return np.append(ends, len(text)) if text and not text.endswith(b"\n") else ends


def rearrange(text: bytes, cuts: tuple[int, int], suffix_first: bool) -> bytearray:
    """The text with sentinels, as prefix, suffix, middle or as suffix, prefix, middle."""
    low, high = cuts
    buffer = bytearray(text)
    buffer[high:high] = SUFFIX
    buffer[low:low] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = low + len(PREFIX), high + len(PREFIX) + len(MIDDLE)
    exchange(buffer, 0 if suffix_first else middle, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``rearrange`` was given, from its result and the form alone."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    start = 0 if form == "spm" else buffer.index(SUFFIX)
    moved = buffer.index(PREFIX if form == "spm" else MIDDLE)
    exchange(buffer, start, moved, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return buffer


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first_share: int = 50) -> DataFrame:
    """Rearrange ``share`` percent of the texts, ``suffix_first_share`` percent of them suffix first.

    Returns doc_id, n (lines), form (psm, spm or plain), prefix_chars and middle_chars (null if plain),
    output and restored (the text rebuilt from output and form). Draws depend on the seed and doc_id
    alone. Empty and null texts and those that contain a sentinel stay plain. A null doc_id draws like
    an empty one; repeated rows give equal results.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
        types = [None, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]

        def flush(batch: pa.RecordBatch, first: int, rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types[1:])]
            return pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(rows)), *columns], names)

        for batch in batches:
            rows, first, held = [], 0, 0
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id"), batch.column("text"))):
                text = text.as_py() or b""
                ends = line_ends(text)
                choice = Choice.draw(seed, doc_id.as_py(), len(ends))
                if not text or choice.turn >= share or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((len(ends), "plain", None, None, text, text))
                else:
                    low, high = (int(ends[c - 1]) if c else 0 for c in choice.cuts)
                    form = "spm" if choice.order < suffix_first_share else "psm"
                    output = bytes(rearrange(text, (low, high), form == "spm"))
                    sizes = _characters(text[:low]), _characters(text[low:high])
                    rows.append((len(ends), form, *sizes, output, bytes(restore(output, form))))
                held += 2 * len(text)
                if held > FLUSH_BYTES:
                    yield flush(batch, first, rows)
                    rows, first, held = [], i + 1, 0
            if rows:
                yield flush(batch, first, rows)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n long, form string, prefix_chars long, middle_chars long, output binary, restored binary"
    done = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(work, schema)
    return done.withColumns({c: F.col(c).cast("string") for c in ("output", "restored")})


def infilling_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the rearranged and of the restored documents."""
    done = fill_in_middle(read_table(spark, root, "documents"))
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
