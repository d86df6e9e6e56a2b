"""Latest-row-per-key and neighbour lookups that hold up under skewed keys.

Picking a winner per key is written as an aggregate of ``max(struct(order..., payload...))`` so
Spark combines map-side before the shuffle: a key that holds a third of all rows costs one
partial aggregate per input partition, not one giant task. Neighbour lookups along an ordered
sequence are bucketed by the order value so no window partition grows with a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
    smallest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the largest (or smallest) ``order`` tuple.

    Order values compare field by field with NULL lowest. Rows tied on the whole order tuple
    are broken by the remaining columns, so the result is deterministic.
    """
    keys = list(keys)
    payload = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in payload],
    )
    pick = F.min(packed) if smallest else F.max(packed)
    out = df.groupBy(*keys).agg(pick.alias("__w"))
    return out.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in payload])


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for every ``c`` in ``carry`` along ``order`` within ``keys``.

    ``order`` must be unique within a key. ``bucket`` is a coarse, monotone function of the order
    (a day, a sequence block) that bounds how many rows one window partition can hold; rows at
    bucket edges get their neighbours from a small per-bucket summary.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = df.withColumn("__b", bucket)
    w = Window.partitionBy(*keys, "__b").orderBy(*order)
    inner = b
    fields = list(dict.fromkeys(order + carry))
    for c in carry:
        inner = inner.withColumn(f"__p_{c}", F.lag(c).over(w)).withColumn(f"__n_{c}", F.lead(c).over(w))
    inner = inner.withColumn("__first", F.row_number().over(w) == 1).withColumn(
        "__last", F.lead(F.lit(1)).over(w).isNull()
    )
    vals = [F.col(c) for c in fields]
    edge = b.groupBy(*keys, "__b").agg(
        F.min(F.struct(*vals)).alias("__lo"), F.max(F.struct(*vals)).alias("__hi")
    )
    wb = Window.partitionBy(*keys).orderBy("__b")
    edge = edge.select(
        *keys, "__b",
        F.lag("__hi").over(wb).alias("__prev_hi"),
        F.lead("__lo").over(wb).alias("__next_lo"),
    )
    joined = inner.join(edge, on=[*keys, "__b"], how="left")
    out = joined
    for c in carry:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("__first"), F.col(f"__prev_hi.{c}")).otherwise(F.col(f"__p_{c}"))
        ).withColumn(
            f"next_{c}", F.when(F.col("__last"), F.col(f"__next_lo.{c}")).otherwise(F.col(f"__n_{c}"))
        )
    out = out.withColumn(
        "has_prev", F.when(F.col("__first"), F.col("__prev_hi").isNotNull()).otherwise(F.lit(True))
    ).withColumn(
        "has_next", F.when(F.col("__last"), F.col("__next_lo").isNotNull()).otherwise(F.lit(True))
    )
    drop = [c for c in out.columns if c.startswith("__")]
    return out.drop(*drop)


def with_later_min(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, column: str, name: str) -> DataFrame:
    """Add ``name``: the smallest ``column`` among the key's rows that follow along ``order`` (NULL for the last).

    ``bucket`` bounds window partitions as in :func:`with_neighbours`.
    """
    b = df.withColumn("__b", bucket)
    later = Window.partitionBy(*keys, "__b").orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    beyond = Window.partitionBy(*keys).orderBy("__b").rowsBetween(1, Window.unboundedFollowing)
    edges = b.groupBy(*keys, "__b").agg(F.min(column).alias("__min")).select(*keys, "__b", F.min("__min").over(beyond).alias("__beyond"))
    joined = b.withColumn("__within", F.min(column).over(later)).join(edges, [*keys, "__b"])
    return joined.withColumn(name, F.least("__within", "__beyond")).drop("__b", "__within", "__beyond")
