"""Removal of long repeated passages with run-length compressed suffix indexes.

Every window of ``LENGTH`` bytes is assigned to an anchor, the smallest hash of a short run of
bytes inside it, so equal windows have equal anchors wherever they stand. Neighbouring windows
with one anchor form a stretch. Stretches whose anchor occurs once hold nothing repeated;
identical stretches are repeated as a whole. Only where an anchor has different stretches are
these indexed together: a run-compressed Burrows-Wheeler transform with match lengths sampled at
the ends of its runs, from which the match length of every position follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text_hashes import mixed, text_chunks
from stratus.session import fresh_work_dir
from stratus.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
CROWD = 1024  # stretches of one anchor that are indexed together; more are counted by window
BIN = 2048  # stretches in one index, about half a MB
_BYTE = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD6E8FEB86659FD93


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on, by doubling."""
    total, have = None, 0
    part, size = _BYTE[data], 1
    while True:
        if width & size:
            if total is None:
                total = part
            else:
                keep = len(data) - have - size + 1
                total = total[:keep] * np.uint64(pow(_BASE, size, 1 << 64)) + part[have : have + keep]
            have += size
        if have == width:
            return mixed(total)
        part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def find_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, anchor hash, content hash, start in its text and length of all stretches."""
    none = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    if len(data) < LENGTH:
        return none
    grams = _rolling(data, ANCHOR)
    place = np.arange(len(grams), dtype=np.uint64)
    bits = np.uint64(int(len(grams)).bit_length())
    least = _sliding_least((grams >> bits << bits) | place, LENGTH - ANCHOR + 1)
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= offsets[text + 1]
    begins = inside.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    if not len(first):
        return none
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    last = np.flatnonzero(ends)
    # Content hashes from running sums; the anchor's place in the stretch is part of the content.
    powers = np.multiply.accumulate(np.full(len(data), _BASE, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * powers)])
    inverse = np.multiply.accumulate(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    stops = last + LENGTH
    content = mixed((sums[stops] - sums[first]) * inverse[first] + ((stops - first) * 512 + anchor[first] - first).astype(np.uint64))
    return text[first], grams[anchor[first]].view(np.int64), content.view(np.int64), first - offsets[text[first]], stops - first


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffix order by prefix doubling, with the ranks of all prefix lengths on the way."""
    n, width = len(symbols), 7
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(width, np.int64)])
    key = padded[:n].copy()
    for k in range(1, width):
        key = key << 9 | padded[k : k + n]
    ranks = []
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        ranks.append((width, rank))
        if rank.max() == n:
            return order, ranks
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = rank[width:]
        key = rank * (n + 1) + after
        width *= 2


def _common_length(symbols: np.ndarray, ranks: list, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``."""
    n, length = len(symbols), np.zeros(len(a), np.int64)
    steps = [(width, rank) for width, rank in reversed(ranks)] + [(1, symbols)] * 6
    for width, rank in steps:
        x, y = a + length, b + length
        fits = np.maximum(x, y) + width <= n
        same = fits & (rank[np.minimum(x, n - 1)] == rank[np.minimum(y, n - 1)])
        length += width * same
    return length


def match_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position the longest match of its suffix with any other suffix.

    Lengths are compared only at the ends of the transform's runs: inside a run, the neighbour
    of a suffix is the neighbour of the suffix before it moved on by one, and the match is shorter
    by one.
    """
    order, ranks = suffix_array(symbols)
    n = len(order)
    before = np.where(order > 0, symbols[order - 1], -1)
    change = np.flatnonzero(before[1:] != before[:-1]) + 1
    best = np.zeros(n, np.int64)
    for ends, towards in ((np.concatenate([[0], change]), -1), (np.append(change - 1, n - 1), 1)):
        mates = ends + towards
        real = (mates >= 0) & (mates < n)
        sampled = np.zeros(len(ends), np.int64)
        sampled[real] = _common_length(symbols, ranks, order[ends[real]], order[mates[real]])
        places = order[ends]
        by_place = np.argsort(places)
        places, sampled = places[by_place], sampled[by_place]
        nearest = np.searchsorted(places, np.arange(n), "right") - 1
        streamed = np.where(nearest >= 0, sampled[nearest] - (np.arange(n) - places[nearest]), 0)
        best = np.maximum(best, streamed)
    return best


def _spans(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of consecutive window starts as byte spans."""
    cuts = np.flatnonzero(np.diff(starts) > 1)
    for first, last in zip(starts[np.concatenate([[0], cuts + 1])], starts[np.append(cuts, len(starts) - 1)]):
        yield int(first), int(last) + LENGTH


def _index_bin(strings: pd.DataFrame) -> pd.DataFrame:
    """Repeated spans of the single stretches in one bin of different stretches."""
    strings = strings.reset_index(drop=True)
    parts = [np.append(np.frombuffer(s, np.uint8).astype(np.int16), np.int16(256)) for s in strings["bytes"]]
    matched = match_lengths(np.concatenate(parts)) >= LENGTH
    rows, at = [], 0
    for text, start, single, part in zip(strings["text_id"], strings["start"], strings["single"], parts):
        hits = np.flatnonzero(matched[at : at + len(part) - LENGTH])
        if single and len(hits):
            rows += [(text, start + a, start + b) for a, b in _spans(hits)]
        at += len(part)
    return pd.DataFrame(rows, columns=["text_id", "start", "end"])


def _cut_windows(batches: Iterator[pd.DataFrame], ranges: int) -> Iterator[pd.DataFrame]:
    """Deal the window hashes of crowded stretches out by range, packed into a row per range."""
    for batch in batches:
        hashes, where = [], []
        for text, start, single, raw in zip(batch["text_id"], batch["start"], batch["single"], batch["bytes"]):
            found = _rolling(np.frombuffer(raw, np.uint8), LENGTH)
            hashes.append(found)
            where.append(np.stack([np.full(len(found), text), start + np.arange(len(found)), np.full(len(found), int(single))], 1))
        if not hashes:
            continue
        hashes, where = np.concatenate(hashes), np.concatenate(where).astype(np.int64)
        part = (hashes >> np.uint64(40)).astype(np.int64) % ranges
        for k in np.unique(part):
            chosen = part == k
            yield pd.DataFrame({"range": [k], "hashes": [hashes[chosen].tobytes()], "places": [where[chosen].tobytes()]})


def _count_windows(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Windows in one range that occur more than once, packed into a row per part of the texts."""
    hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
    places = np.frombuffer(b"".join(rows["places"]), np.int64).reshape(-1, 3)
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    places = places[(count[group] > 1) & (places[:, 2] == 1)]
    part = places[:, 0] % parts
    found = [(k, places[part == k, :2].tobytes()) for k in np.unique(part)]
    return pd.DataFrame(found, columns=["part", "places"])


def _join_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of the repeated windows of one part of the texts."""
    text, start = np.frombuffer(b"".join(rows["places"]), np.int64).reshape(-1, 2).T
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(start) > 1))
    first, last = np.concatenate([[0], cuts + 1]), np.append(cuts, len(start) - 1)
    return pd.DataFrame({"text_id": text[first], "start": start[first], "end": start[last] + LENGTH})


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` as a compressed table in the shared folder; half the disk of a checkpoint."""
    path = fresh_work_dir(rows.sparkSession, "passages")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (text_id, start, end) that equal strings of ``LENGTH`` bytes elsewhere cover."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                text, *columns = find_stretches(data, offsets)
                ids = batch.column("text_id").take(pa.array(text + row))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["text_id", "anchor", "content", "start", "length"])

    stretches = texts.select("text_id", "text").mapInArrow(scan, "text_id long, anchor long, content long, start long, length long")
    shared = stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = _written(stretches.join(shared, "anchor"))

    strings = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("text_id", "start", "length")).alias("at")
    )
    whole = shared.join(strings.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    whole = whole.select("text_id", "start", (F.col("start") + F.col("length")).alias("end")).distinct()

    kinds = strings.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    unclear = strings.join(kinds, "anchor").select("anchor", "kinds", (F.col("n") == 1).alias("single"), "at.*")
    once = texts.select("text_id", "text").join(unclear, "text_id").select(
        "anchor", "kinds", "single", "text_id", "start", "length",
        F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("bytes"),
    )
    once = _written(once.dropDuplicates(["text_id", "start"]))
    sizes = once.agg(F.count("*").alias("n"), F.sum(F.when(F.col("kinds") > CROWD, F.col("length"))).alias("crowded")).first()
    bins = F.pmod(F.xxhash64("anchor"), F.lit(1 + sizes["n"] // BIN)).alias("bin")
    spans = "text_id long, start long, end long"
    indexed = once.where(F.col("kinds") <= CROWD).groupBy(bins).applyInPandas(_index_bin, spans)
    ranges = 1 + (sizes["crowded"] or 0) // (1 << 18)
    crowded = once.where(F.col("kinds") > CROWD).mapInPandas(
        lambda batches: _cut_windows(batches, ranges), "range long, hashes binary, places binary"
    )
    found = crowded.groupBy("range").applyInPandas(lambda rows: _count_windows(rows, ranges), "part long, places binary")
    return whole.union(indexed).union(found.groupBy("part").applyInPandas(_join_windows, spans))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            raw = b"" if text.as_py() is None else text.as_buffer().to_pybytes()
            parts, at, n = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at or n == 0:
                    parts.append(raw[at:start])
                    n += 1
                at = max(at, end)
            kept.append(b"".join([*parts, raw[at:]]))
            counts.append(n)
        columns = [batch.column("row"), pa.array(kept, pa.binary()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "n_spans"])


def without_repeats(docs: DataFrame, carry: str = "doc_id") -> DataFrame:
    """Cut every byte that a ``LENGTH``-byte string occurring elsewhere too covers.

    Returns column ``carry``, n_bytes, the remaining bytes as ``kept`` and n_spans, the maximal
    runs cut out. All occurrences go, so copies of a long text, repeated rows included, keep
    nothing. Null texts are empty, and texts shorter than ``LENGTH`` bytes stay whole. Cuts may
    split a character.
    """
    texts = docs.select(F.col(carry).alias("row"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    spans = repeated_spans(texts).groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, "text_id", "left").select(F.struct("row", F.octet_length("text").alias("n")).alias("row"), "text", "spans")
    kind = joined.schema["row"].dataType.simpleString()
    cut = joined.mapInArrow(_cut, f"row {kind}, kept binary, n_spans long")
    return cut.select(F.col("row.row").alias(carry), F.col("row.n").cast("long").alias("n_bytes"), "kept", "n_spans")


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without its repeated 200-byte strings."""
    cut = without_repeats(read_table(spark, root, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
