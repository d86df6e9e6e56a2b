"""Short codes for vectors: one codebook entry for each of eight parts.

Vectors are stored once in chunks. Within a chunk, the points of each part are sorted along a
Hilbert curve and cut into flat blocks that keep their bounding box and their sum. A round measures
only boxes against the codebook: an entry that is farther from a block's box than another entry ever
is, is no point's nearest. Blocks left with one entry add their stored sum, and the others compare
their points with the short list in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import fresh_work_dir
from stratus.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 1 << 14  # components beyond it would not leave room for squared distances in 64 bits
CHUNK = 1 << 13
BLOCK = 32


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of the rows along a Hilbert curve through their bounding box."""
    count, width = points.shape
    width = min(width, 32)
    bits = min(16, 63 // width)
    low = points[:, :width].min(0)
    span = np.maximum(points[:, :width].max(0) - low, 1)
    axes = ((points[:, :width] - low) * ((1 << bits) - 1) // span).T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            swapped = np.where(axis >> bit & 1, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(axis >> bit & 1, lower, swapped)
            axis ^= swapped
    for k in range(1, width):
        axes[k] ^= axes[k - 1]
    flips = np.zeros(count, np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    place = np.zeros(count, np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis >> bit & 1)
    return place.argsort(kind="stable")


class Blocks:
    """The points of one part in curve order, with the box and the sum of every block."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.int64)
        self.starts = np.arange(0, len(points), BLOCK)
        self.sizes = np.diff(np.append(self.starts, len(points)))
        self.low = np.minimum.reduceat(self.points, self.starts)
        self.high = np.maximum.reduceat(self.points, self.starts)
        self.sums = np.add.reduceat(self.points, self.starts)

    def shortlists(self, book: np.ndarray) -> np.ndarray:
        """Which entries (columns) may be nearest to a point of each block (rows)."""
        below, above = self.low[:, None] - book, book - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        return nearest <= farthest.min(1, keepdims=True)

    def assign(self, book: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the points of all blocks with a short list, their nearest entry and its squared distance."""
        open_blocks = lists.any(1)
        at = np.flatnonzero(np.repeat(open_blocks, self.sizes))
        points, allowed = self.points[at], np.repeat(lists[open_blocks], self.sizes[open_blocks], axis=0)
        best, code = np.full(len(at), np.iinfo(np.int64).max), np.zeros(len(at), np.int64)
        for k, entry in enumerate(book):
            rows = np.flatnonzero(allowed[:, k])
            distance = ((points[rows] - entry) ** 2).sum(1)
            nearer = distance < best[rows]
            best[rows[nearer]], code[rows[nearer]] = distance[nearer], k
        return at, code, best

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        sums, counts = np.zeros_like(book), np.zeros(len(book), np.int64)
        lists = self.shortlists(book)
        sure = lists.sum(1) == 1
        entry = lists[sure].argmax(1)
        np.add.at(sums, entry, self.sums[sure])
        np.add.at(counts, entry, self.sizes[sure])
        at, code, _ = self.assign(book, lists & ~sure[:, None])
        np.add.at(sums, code, self.points[at])
        return sums, counts + np.bincount(code, minlength=len(book))


def _whole(vectors: pa.Array, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, dim)


def _store(rows: DataFrame, dim: int, path: str) -> None:
    """Write chunks of vectors: their rows, and per part the curve order and the points in it."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for first in range(0, whole_batch.num_rows, CHUNK):
                batch = whole_batch.slice(first, CHUNK)
                parts = np.split(_whole(batch.column("vector"), dim), PARTS, axis=1)
                orders = [hilbert_order(part) for part in parts]
                points = np.stack([part[order] for part, order in zip(parts, orders)]).astype("<i4")
                ends = pa.array([0, batch.num_rows], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, batch.column(c)) for c in ("key", "label")]
                binary = [pa.array([a.tobytes()], pa.binary()) for a in (np.stack(orders).astype("<u2"), points)]
                yield pa.RecordBatch.from_arrays([*lists, *binary], ["keys", "labels", "orders", "points"])

    key, label = (rows.schema[c].dataType.simpleString() for c in ("key", "label"))
    schema = f"keys array<{key}>, labels array<{label}>, orders binary, points binary"
    rows.mapInArrow(chunks, schema).write.parquet(path)


def _blocks(points: pa.Scalar, dim: int) -> list[Blocks]:
    parts = np.frombuffer(points.as_py(), "<i4").reshape(PARTS, -1, dim // PARTS)
    return [Blocks(part) for part in parts]


def _next_books(stored: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its points, rounded down; entries without points stay."""
    dim = PARTS * books.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for points in batch.column("points"):
                for part, blocks in enumerate(_blocks(points, dim)):
                    more, n = blocks.totals(books[part])
                    sums[part] += more
                    counts[part] += n
        columns = [np.arange(sums.size), sums.ravel(), np.repeat(counts, books.shape[2])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["at", "total", "n"])

    added = stored.select("points").mapInArrow(add, "at long, total long, n long")
    books = books.copy()
    for at, total, n in added.groupBy("at").agg(F.sum("total"), F.sum("n")).where("sum(n) > 0").collect():
        books.flat[at] = total // n
    return books


def code_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", label: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of part, entry and position.

    The frame has the key, the label, code (two hexadecimal digits a part) and error (squared distance
    to the coded vector, in units of 1/4096). Vectors that are null, hold null or non-finite components
    or ones beyond ``LARGEST``, or are not of the most frequent length that eight divides, have no code.
    Repeated rows are coded each. With fewer than sixteen vectors the codebooks are as short. Without
    any, the frame is empty and the codebooks have no entries.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(column).alias("vector"))
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % PARTS == 0)).where(usable)
    length = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    dim = length["dim"] if length else PARTS
    rows = rows.where(F.size("vector") == dim)
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"]
    books = np.stack(np.split(_whole(first.combine_chunks(), dim), PARTS, axis=1))
    path = f"{fresh_work_dir(spark, 'vector-codes')}/chunks"
    _store(rows, dim, path)
    stored = spark.read.parquet(path)
    for _ in range(ROUNDS if length else 0):
        books = _next_books(stored, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, labels = (batch.column(c)[i].values for c in ("keys", "labels"))
                orders = np.frombuffer(batch.column("orders")[i].as_py(), "<u2").reshape(PARTS, -1)
                codes, errors = np.zeros((len(keys), PARTS), np.uint8), np.zeros(len(keys), np.int64)
                for part, blocks in enumerate(_blocks(batch.column("points")[i], dim)):
                    at, nearest, distance = blocks.assign(books[part], blocks.shortlists(books[part]))
                    codes[orders[part][at], part] = nearest
                    errors[orders[part][at]] += distance
                texts = pa.array([row.tobytes().hex() for row in codes], pa.string())
                yield pa.RecordBatch.from_arrays([keys, labels, texts, pa.array(errors)], [key, label, "code", "error"])

    types = {c: vectors.schema[c].dataType.simpleString() for c in (key, label)}
    return stored.mapInArrow(code, f"`{key}` {types[key]}, `{label}` {types[label]}, code string, error long"), books


def coded_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the embeddings, with the summed error of each label and a digest of the codebooks."""
    codes, books = code_vectors(read_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(sums, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
