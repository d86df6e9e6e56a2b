"""Dense positions over a global order without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single partition. Here the
rows are range-partitioned by the order, each partition numbers its own rows, and a tiny table
of per-partition counts (one row per partition, so its size is bounded by the partition count)
turns local numbers into global positions. The numbered rows are checkpointed once, so the
counts and the rows they offset always come from the same materialised partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which must be a total order for stable output)."""
    from stratus.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = sorted_df.withColumn("__pid", F.shiftright(F.col("__mid"), _LOCAL_BITS)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    out = tagged.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local") + F.lit(1)).cast("bigint")
    )
    return out.drop("__mid", "__pid", "__local", "__off")
