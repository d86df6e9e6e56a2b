"""N-gram Jaccard join by grouped prefixes.

Texts are sets of word shingles in one global order, frequent shingles last. Two sets that are
similar enough share a shingle among their first few, their prefixes. Documents with equal
prefix and size form one group, so copies cost nothing. Groups that share a prefix shingle are
filtered by size and prefix overlap; the groups that remain connected are expanded to their
distinct sets, which are compared exactly, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.text_hashes import mixed, shingle_sets
from stratus.session import checkpoint_root
from stratus.sources.tables import read_table

FREQUENT = 1 << 20  # shingles of known frequency, 16 MB
OFTEN = 32  # documents that make a shingle frequent
LONG_LIST = 256  # groups that share a prefix shingle; longer lists are compared in blocks only
BLOCK = 256
COLUMNS = 4096
MARKS = 1 << 26  # bits of the filter that finds rows to expand, 8 MB


def frequent_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``FREQUENT`` most frequent shingles of ``OFTEN`` documents or more, with their count's size.

    They only order the prefixes; a shingle missed here costs time, never a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [*shingle_sets(batch.column(0), width)]
            ordered = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
            found, again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(again + 1)], ["h", "n"])

    counts = docs.select("text").mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= OFTEN).orderBy(F.desc("n"), "h").limit(FREQUENT).toPandas().sort_values("h")
    return found["h"].to_numpy(np.int64), np.log2(found["n"].to_numpy(float)).astype(np.int64)


def _with_prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, row_id, set_id, n_shingles, group_id and the prefix."""
    frequent, level = frequent_shingles(docs, width)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, groups, prefixes = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                n = len(shingles)
                order = shingles.view(np.int64)
                if len(frequent) and n:
                    at = np.minimum(np.searchsorted(frequent, order), len(frequent) - 1)
                    rank = np.where(frequent[at] == order, level[at] + 1, 0)
                    order = order[np.argsort(rank, kind="stable")]
                prefix = order[: n - -(-percent * n // 100) + 1] if n else order
                sizes.append(n)
                sets.append(_fingerprint(shingles))
                groups.append(_fingerprint(np.append(prefix.view(np.uint64), np.uint64(n))))
                prefixes.append(prefix)
            columns = [*batch.select(["doc_id", "row_id"]).columns, pa.array(sets, pa.int64()), pa.array(sizes, pa.int64())]
            columns += [pa.array(groups, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_id", "set_id", "n_shingles", "group_id", "prefix"])

    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", _row_id())
    schema = f"doc_id {key}, row_id long, set_id long, n_shingles long, group_id long, prefix array<long>"
    return texts.mapInArrow(describe, schema)


def _row_id() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_id")


def _fingerprint(values: np.ndarray) -> int:
    """A 64-bit hash of a set of hashes, whatever their order."""
    return int(mixed(np.array([mixed(values * np.uint64(3)).sum(dtype=np.uint64) + np.uint64(len(values))])).view(np.int64)[0])


def _linked_groups(described: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all groups which may hold similar documents."""
    groups = described.where("n_shingles > 0").groupBy("group_id").agg(
        F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix")
    )
    rest = (F.col("n") - F.size("prefix")).alias("rest")
    listed = groups.select("group_id", "n", rest, F.explode("prefix").alias("shingle"))
    lists = listed.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    shared = listed.join(lists, "shingle").checkpoint()
    # The shingle of a long list is a node itself, which connects all groups on the list.
    long_lists = shared.where(f"length > {LONG_LIST}").select(F.col("group_id").alias("a"), F.col("shingle").alias("b"))
    short = shared.where(f"length <= {LONG_LIST}")
    x, y = (short.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in ("group_id", "n", "rest")]) for side in "xy")
    met = x.join(y, "shingle").where("x_group_id < y_group_id")
    met = met.where(100 * F.least("x_n", "y_n") >= percent * F.greatest("x_n", "y_n"))
    # Two groups share the prefix shingles counted here and at most the longer remainder.
    pairs = met.groupBy("x_group_id", "y_group_id", "x_n", "y_n", "x_rest", "y_rest").agg(F.count("*").alias("both"))
    most = F.col("both") + F.greatest("x_rest", "y_rest")
    pairs = pairs.where((100 + percent) * most >= percent * (F.col("x_n") + F.col("y_n")))
    return pairs.select(F.col("x_group_id").alias("a"), F.col("y_group_id").alias("b")).union(long_lists)


def _links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Exact comparison of a block pair's sets: each linked set with the smallest it reaches here."""
    block = block.drop_duplicates("set_id").sort_values("set_id")
    ids = block["set_id"].to_numpy()
    sets = [np.frombuffer(s, np.int64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of a single set add nothing to what two sets have in common.
    shared = count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        lower = np.where(linked, root[None, :], len(sets)).min(1)
        if (lower == root).all():
            break
        root = lower
    return pd.DataFrame({"a": ids, "b": ids[root]})[ids != ids[root]]


def _marked(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose row_id is among those of ``members``, and few others.

    A bitmap of fixed size keeps most texts that are not needed out of the shuffle.
    """
    slot = F.pmod("row_id", F.lit(MARKS))
    marks = members.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
    marks = marks.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(marks), (F.bitmap_bucket_number(slot) == F.col("bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "left_semi")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a shingle similarity of ``percent`` or more.

    Returns doc_id, n_shingles (``width`` words each, lower case) and component_id, the smallest
    doc_id that links reach. A text with fewer words is one shingle; one without words, or null, has
    none and is linked with nothing, not even its copies. Repeated rows come back as often.
    """
    checkpoint_root(docs.sparkSession)
    described = _with_prefixes(docs, width, percent).checkpoint()
    clusters = connected_components(_linked_groups(described, percent)).toDF("group_id", "cluster")

    # Distinct sets of each cluster; a group of different sets with equal prefixes is one as well.
    members = described.where("n_shingles > 0").groupBy("group_id", "set_id").agg(F.min("row_id").alias("row_id"))
    mixed_groups = members.groupBy("group_id").count().where("count > 1").select("group_id", F.col("group_id").alias("own"))
    members = members.join(clusters, "group_id", "left").join(mixed_groups, "group_id", "left")
    members = members.select("set_id", "row_id", F.coalesce("cluster", "own").alias("cluster")).where("cluster is not null").checkpoint()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], [*batch.schema.names[1:], "shingles"])

    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    texts = _marked(docs.select("text", _row_id()), members).join(members.join(blocks, "cluster"), "row_id")
    texts = texts.dropDuplicates(["row_id"]).select("text", "set_id", "cluster", "blocks")
    sets = texts.mapInArrow(expand, "set_id long, cluster long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    sets = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = sets.groupBy("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    found = connected_components(paired.applyInPandas(lambda block: _links(block, percent), "a long, b long"))

    classes = described.select("set_id", "doc_id").join(found.toDF("set_id", "root"), "set_id", "left")
    classes = classes.groupBy(F.coalesce("root", "set_id").alias("class")).agg(F.min("doc_id").alias("component_id"))
    rooted = described.select("doc_id", "n_shingles", "set_id").join(found.toDF("set_id", "root"), "set_id", "left")
    rooted = rooted.withColumn("class", F.coalesce("root", "set_id")).join(classes, "class")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rooted.select("doc_id", "n_shingles", alone.alias("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose 3-word shingles agree to 90 % or more."""
    return similar_documents(read_table(spark, root, "documents"), width=3, percent=90)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of every class of similar ones, the one with the smallest doc_id.

    Documents without words are in no class and stay. Rows that repeat both doc_id and text count
    once.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_id"))
    classes = similar_documents(docs.select(key.alias("doc_id"), "text"), width, percent)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.struct("doc_id.*").alias("key")).distinct()
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_id"))
    same = F.col("row.doc_id").eqNullSafe(F.col("key.doc_id")) & (F.col("text_id") == F.col("key.text_id"))
    kept = keyed.join(first, same, "left_semi").withColumn("doc_id", F.col("row.doc_id"))
    return kept.dropDuplicates(["doc_id", "text_id"]).select("row.*")
