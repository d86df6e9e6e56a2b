"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work over every core of the session.

    A small file with one row group is one split, so parsing it would run in a single task.
    When ``df`` has fewer partitions than the default parallelism it is repartitioned
    round-robin to that number; an input with at least that many splits (any large table)
    passes through without a shuffle.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the input as it is
        return df
    return df.repartition(target) if current < target else df


def rebalanced(df: DataFrame, *columns: str) -> DataFrame:
    """Ask adaptive execution to size output partitions before a write.

    Small partitions are merged and oversized ones split (also when ``columns`` holds a hot
    value), so a write produces files of a sensible size at any scale; with ``columns``, rows
    of one table partition are gathered into few files.
    """
    return df.hint("rebalance", *columns)
