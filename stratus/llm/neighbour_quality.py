"""Text quality by votes of the nearest labelled texts in a latent-semantic space.

Texts are counted as hashed runs of three bytes. A singular value decomposition of labelled texts
gives the space; their vectors go to every task, and each document is compared with all of them
in blocks. The most similar ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text_hashes import text_chunks
from stratus.sources.tables import read_table

TRAINING_ROWS = 6000  # labelled texts used at most; bounds the vectors sent to every task
FEATURES = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3


def count_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Damped counts of hashed 3-byte runs, a unit row per text; blocks of up to 512 texts."""
    for _, data, offsets in text_chunks(column):
        codes = data.astype(np.uint32)
        codes[:-2] = (codes[:-2] * 65599 + codes[1:-1]) * 65599 + codes[2:]
        codes = (codes * np.uint32(2654435761)) >> np.uint32(32 - 11)
        for first in range(0, len(offsets) - 1, 512):
            edges = offsets[first : first + 513]
            rows = np.zeros((len(edges) - 1, FEATURES), np.float32)
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if b - a > 2:
                    rows[i] = np.bincount(codes[a : b - 2], minlength=FEATURES)
            rows /= np.maximum(rows.sum(1, keepdims=True), 1)
            np.sqrt(rows, out=rows)
            yield rows


class NeighbourVote:
    """Latent vectors of labelled texts and their labels."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.mean = rows.mean(0)
        centred = rows - self.mean
        _, vectors = np.linalg.eigh(centred.T @ centred)
        self.axes = vectors[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.known = self.place(rows)

    def place(self, rows: np.ndarray) -> np.ndarray:
        vectors = (rows - self.mean) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Share of good labels among the nearest texts, weighted by similarity."""
        cosines = self.place(rows) @ self.known.T
        near = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weights = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6) ** 4
        return (weights * self.labels[near]).sum(1) / weights.sum(1)


def fit(labelled: DataFrame) -> NeighbourVote | None:
    """Fit on at most ``TRAINING_ROWS`` rows of ``text`` and ``label`` (0 or 1), chosen by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for block in count_features(batch.column("text")) for row in block]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label")], ["row", "label"])

    usable = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("text"), "label").limit(TRAINING_ROWS)
    found = chosen.mapInArrow(count, "row binary, label int").toPandas()
    if found.empty:
        return None
    return NeighbourVote(np.stack([np.frombuffer(row, np.float32) for row in found["row"]]), found["label"].to_numpy())


def with_quality_score(docs: DataFrame, model: NeighbourVote | None) -> DataFrame:
    """Add ``score`` from the text alone: 0 to 1, higher for better texts.

    Null and empty texts get the vote of the labelled texts closest to the origin's zero counts;
    without any labelled text every score is 0.5. Repeated rows get equal scores, an older ``score``
    is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vote(texts: pd.Series) -> pd.Series:
        blocks = count_features(pa.Array.from_pandas(texts, type=pa.string()))
        scores = [shared.value.score(rows) for rows in blocks]
        return pd.Series(np.concatenate(scores) if scores else np.zeros(0)).astype(float).clip(0, 1)

    return docs.withColumn("score", F.pandas_udf(vote, "double")("text"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of them, by hash of doc_id, never lends its labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    # Choosing the labels first bounds them, so the texts need no shuffle to meet them.
    chosen = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    scored = with_quality_score(docs, fit(docs.join(F.broadcast(chosen), "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
