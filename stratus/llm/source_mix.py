"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix consists of equal blocks of words. Each output shard's blocks go to the sources by
highest quotients, so every source has a whole number of blocks in every shard. What is missing
to its target is one partial block more, in a shard that its name picks. A source's documents stand
in a seeded order that repeats when it ends; its blocks are cut from that stream from a seeded
place on, so no document is used again before all others have been used.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.session import checkpoint_root
from stratus.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
MAX_REPEATS = 3
BLOCKS = 1_000_000
PLAN_SCHEMA = "source string, source_size long, target double, first long, words long, shard_ends array<long>"


def share_out(sizes: np.ndarray, weights: np.ndarray, limit: float = MAX_REPEATS) -> np.ndarray:
    """Split the total of ``sizes`` by ``weights``; no share above ``limit`` times its size.

    What a full source can't take goes to the others by weight, until none is above its limit.
    """
    caps, targets = limit * sizes.astype(float), np.zeros(len(sizes))
    free = np.ones(len(sizes), bool)
    while free.any():
        left = max(0.0, float(sizes.sum()) - caps[~free].sum())
        targets[free] = left * weights[free] / weights[free].sum()
        above = free & (targets > caps)
        if not above.any():
            break
        targets[above] = caps[above]
        free &= ~above
    return targets


def apportion(targets: np.ndarray, caps: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: give ``seats`` one by one to the highest target / (2 * given + 1).

    No entry gets more than its cap; ties go to the earlier entry. Seats that every divisor
    grants are given at once, only the last few are handed out singly.
    """
    given = np.zeros(len(targets), np.int64)
    if targets.sum() > 0 and seats > 0:
        divisor = targets.sum() / seats
        while (given := np.minimum(caps, np.floor(targets / divisor + 0.5).astype(np.int64))).sum() > seats:
            divisor *= 1 + 1 / (seats + 1)
    queue = [(-t / (2 * g + 1), i) for i, (t, g, c) in enumerate(zip(targets, given, caps)) if g < c and t > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(given.sum())):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < caps[i]:
            heapq.heappush(queue, (-targets[i] / (2 * given[i] + 1), i))
    return given


def plan_mix(
    names: list[str | None], sizes: np.ndarray, weights: np.ndarray, shards: int = 8, seed: int = 0
) -> list[tuple]:
    """One row of ``PLAN_SCHEMA`` per source: its target, the ``words`` in its blocks, where its
    ``first`` block starts and, for each shard of the mix, how many of its words are used up."""
    targets = share_out(sizes, weights)
    block = max(1, int(sizes.sum()) // BLOCKS)
    seats, caps = int(sizes.sum()) // block, MAX_REPEATS * sizes // block
    ends = block * np.array([apportion(targets, caps, seats * (k + 1) // shards) for k in range(shards)])
    missing = np.maximum(np.floor(targets), targets > 0).astype(np.int64) - ends[-1]
    plan = []
    for i, (name, size) in enumerate(zip(names, sizes.tolist())):
        drawn = zlib.crc32(f"{seed}:{name}".encode())
        ends[drawn % shards :, i] += max(0, missing[i])
        first = drawn % max(1, size // block) * block
        plan.append((name, size, float(targets[i]), first, int(ends[-1, i]), ends[:, i].tolist()))
    return plan


def _read_until(point: Column) -> Column:
    """Words of a document that lie before ``point`` of its source's repeating stream."""
    inside = F.least(F.greatest(F.pmod(point, "source_size") - F.col("start"), F.lit(0)), F.col("size"))
    return F.col("size") * F.floor(point / F.col("source_size")) + inside


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 0, shards: int = 8, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add a struct column ``mix``: size, source_size, target, taken, shard and opens of each document.

    ``size`` counts words (null text: 0) and ``taken`` the words that the mix takes of the
    document, repeats included; ``shard`` is where they start, null if nothing is taken; ``opens``
    marks the document in which the words taken of its source begin. Sources in code point order,
    null last, weigh ``weights`` in turn. One row per source reaches the driver.
    The order depends on the seed, doc_id and text alone; repeated rows are separate documents.
    ``carry`` names the columns to return (default: all); an older ``mix`` column is replaced.
    """
    kept = [c for c in carry or docs.columns if c != "mix"]
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")).cast("long").alias("size")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 33).alias("place")
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "source", size, place).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = totals.orderBy(F.col("source").asc_nulls_last()).collect()
    turn = np.array([weights[i % len(weights)] for i in range(len(sources))], float)
    planned = plan_mix([r["source"] for r in sources], np.array([r["source_size"] for r in sources], np.int64), turn, shards, seed)
    plan = docs.sparkSession.createDataFrame(planned, PLAN_SCHEMA)

    # Where each document starts in its source: a running sum in small buckets of the seeded
    # order, on top of what the buckets before hold.
    most = max((r["n"] for r in sources), default=0)
    buckets = 1 + int(most / max(256, most**0.5))
    sized = sized.withColumn("bucket", F.shiftright(F.col("place") * buckets, 31))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sized.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    bases = bases.select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    same_source = F.col("b.source").eqNullSafe(F.col("p.source"))
    bases = bases.alias("b").join(F.broadcast(plan.alias("p")), same_source).select("b.*", *plan.columns[1:])
    within = Window.partitionBy("source", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same_bucket = F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bucket") == F.col("b.bucket"))
    placed = placed.alias("d").join(bases.alias("b"), same_bucket).withColumn("start", F.col("before") + F.col("base"))

    taken = F.when(F.col("size") > 0, _read_until(F.col("first") + F.col("words")) - _read_until(F.col("first"))).otherwise(0)
    placed = placed.withColumn("taken", taken.cast("long"))
    ahead = F.pmod(F.col("start") - F.col("first"), "source_size")
    ahead = F.when(ahead + F.col("size") > F.col("source_size"), 0).otherwise(ahead)
    shard = F.when(F.col("taken") > 0, F.size(F.filter("shard_ends", lambda end: end <= ahead)))
    opens = ((F.col("taken") > 0) & (ahead == 0)).alias("opens")
    return placed.select(
        "row.*", F.struct("size", "source_size", "target", "taken", shard.alias("shard"), opens).alias("mix")
    )


def materialize(mixed: DataFrame) -> DataFrame:
    """Repeat each document of ``mix`` as often as the mix takes it, to the nearest whole time.

    The document that opens its source's words is there at least once, so no source is lost.
    """
    times = F.round(F.col("mix.taken") / F.greatest("mix.size", F.lit(1))).cast("int")
    times = F.greatest(times, F.col("mix.opens").cast("int"))
    columns = [c for c in mixed.columns if c != "mix"]
    return mixed.select(*columns, F.explode(F.array_repeat(F.lit(0), times)).alias("_")).select(*columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mix(read_table(spark, root, "documents"), carry=("doc_id",))
    return mixed.select("doc_id", *[f"mix.{c}" for c in ("size", "source_size", "target", "taken", "shard")])
