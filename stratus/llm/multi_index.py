"""Near-duplicate embeddings through an inverted multi-index.

Each half of a unit vector has its own codebook; the pairs of codes form a grid of cells. A
vector is stored in its nearest cell and visits the nearest cells in order of distance, as many as
a calibration needs for the wanted recall. Pairs that meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components, local_components
from stratus.session import checkpoint_root
from stratus.sources.tables import read_table

SAMPLE = 8192
CELL = 64  # vectors a cell holds on average
BLOCK = 128


def unit_rows(vectors: pd.Series, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision and which rows have one.

    Null, zero and non-finite vectors, and those of another length, have none.
    """
    good = np.array([v is not None and len(v) == dim for v in vectors], bool)
    rows = np.zeros((len(vectors), dim))
    if good.any():
        rows[good] = np.stack([np.array(v, dtype=float) for v in vectors[good]])
    largest = np.abs(rows).max(1, initial=0.0)
    good &= np.isfinite(largest) & (largest > 0)
    rows[good] /= largest[good, None]
    rows[good] /= np.linalg.norm(rows[good], axis=1, keepdims=True)
    return rows, good


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centers.T + (centers**2).sum(1)[None, :]


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """K-means centers, started from seeded rows."""
    centers = points[np.random.default_rng(7).choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centers).argmin(1)
        for k in np.unique(nearest):
            centers[k] = points[nearest == k].mean(0)
    return centers


class MultiIndex:
    """Two codebooks and how many cells a search visits."""

    def __init__(self, sample: np.ndarray, cosine: float, recall: float, codes: int):
        half = sample.shape[1] // 2
        self.books = fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes)
        self.cells = len(self.books[0]) * len(self.books[1])
        # Partners exactly as far off as a link may be: no link is harder to find.
        turned = np.random.default_rng(11).normal(size=sample.shape)
        turned -= (turned * sample).sum(1, keepdims=True) * sample
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        partners = cosine * sample + (1 - cosine**2) ** 0.5 * turned
        home, self.visits = self.traverse(partners, 1)[:, 0], 1
        while self.visits < self.cells and (self.traverse(sample, self.visits) == home[:, None]).any(1).mean() < recall:
            self.visits = min(self.cells, 2 * self.visits)

    def traverse(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The nearest cells of each vector, nearest first.

        With both halves' codes sorted by distance, the pair of the a-th and b-th code has at least
        a * b pairs no farther, so only pairs with a * b up to ``visits`` have to be looked at.
        """
        half = vectors.shape[1] // 2
        near = [_distances(part, book) for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books)]
        ranked = [d.argsort(1, kind="stable") for d in near]
        a, b = np.indices([len(book) for book in self.books]).reshape(2, -1)
        a, b = (x[(a + 1) * (b + 1) <= visits] for x in (a, b))
        first, second = (np.take_along_axis(d, r, 1) for d, r in zip(near, ranked))
        best = (first[:, a] + second[:, b]).argsort(1, kind="stable")[:, :visits]
        return np.take_along_axis(ranked[0], a[best], 1) * len(self.books[1]) + np.take_along_axis(ranked[1], b[best], 1)


def _compare(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between a block of visitors and one of stored vectors.

    Returns for each linked vector ``a`` the smallest vector ``b`` that links reach within the
    blocks and the number ``n`` of its links that are counted here.
    """
    guests, stored = block[~block["stored"]], block[block["stored"]]
    if guests.empty or stored.empty:
        return pd.DataFrame({"a": [], "b": [], "n": []})
    x, y = (np.stack([np.frombuffer(v) for v in part["unit"]]) for part in (guests, stored))
    xi, yi = guests["row"].to_numpy(), stored["row"].to_numpy()
    g, s = np.nonzero((x @ y.T >= cosine) & (xi[:, None] != yi[None, :]))
    # A partner that visits the guest's cell counts the link there itself.
    seen = np.stack(stored["visited"])
    missed = ~(seen[s] == guests["home"].to_numpy()[g, None]).any(1)
    nodes, roots = local_components(xi[g], yi[s])
    counted = np.searchsorted(nodes, np.concatenate([xi[g], yi[s[missed]]]))
    return pd.DataFrame({"a": nodes, "b": roots, "n": np.bincount(counted, minlength=len(nodes))})


def _parts(cells: DataFrame, name: str) -> DataFrame:
    """In how many blocks of about ``BLOCK`` vectors each cell is cut."""
    return cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("row"), F.col(parts)).cast("int")


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def similar_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", cosine: float = 0.9, recall: float = 0.95
) -> DataFrame:
    """Classes of vectors linked by ``cosine`` or more.

    Returns the key, n_links (other vectors linked directly), component_id (smallest key that links
    reach) and kept (it is that key). Codebooks are fitted on at most ``SAMPLE`` vectors, all rows are
    indexed. Vectors that are null, zero, not finite or not of the usual length link with nothing.
    Repeated rows are separate vectors.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(column).alias("v"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sample = rows.where("v is not null").orderBy(F.xxhash64("row")).limit(SAMPLE).toPandas()["v"]
    dim = int(sample.map(len).mode().iloc[0]) if len(sample) else 0
    units, good = unit_rows(sample, dim)
    own = rows.select("key", "row")
    if dim < 2 or not good.any():
        return own.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    index = MultiIndex(units[good], cosine, recall, codes=max(1, round((rows.count() / CELL) ** 0.5)))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.iloc[first : first + 1024]
                unit, usable = unit_rows(part["v"], dim)
                visited = index.traverse(unit[usable], index.visits)
                yield pd.DataFrame({"row": part["row"][usable], "unit": [u.tobytes() for u in unit[usable]], "home": visited[:, 0], "visited": list(visited)})

    stored = rows.mapInPandas(store, "row long, unit binary, home long, visited array<long>").checkpoint()
    # Cells are compared in blocks, so that a crowded cell is many small tasks.
    homes = stored.withColumn("cell", F.col("home"))
    guests = stored.withColumn("cell", F.explode("visited"))
    sizes = _parts(homes, "y_parts").join(_parts(guests, "x_parts"), "cell")
    guests = guests.join(sizes, "cell").withColumn("i", _part("x_parts")).withColumn("j", _every("y_parts"))
    homes = homes.join(sizes, "cell").withColumn("j", _part("y_parts")).withColumn("i", _every("x_parts"))
    columns = ["cell", "i", "j", "row", "unit", "home", "visited"]
    met = guests.select(*columns, F.lit(False).alias("stored")).union(homes.select(*columns, F.lit(True).alias("stored")))
    links = met.groupBy("cell", "i", "j").applyInPandas(lambda block: _compare(block, cosine), "a long, b long, n long").checkpoint()

    counts = links.groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("n_links"))
    classes = connected_components(links.select("a", "b")).toDF("row", "root")
    joined = own.join(counts, "row", "left").join(classes, "row", "left").withColumn("root", F.coalesce("root", "row"))
    least = joined.groupBy("root").agg(F.min("key").alias("component_id"))
    return joined.join(least, "root").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicate embeddings."""
    return similar_vectors(read_table(spark, root, "embeddings"))
