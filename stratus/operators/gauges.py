"""Monitoring gauges: dashboard series, current values, hourly rollups and false zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.keyed import with_neighbours
from stratus.functions.stats import exact_mean
from stratus.functions.time import floor_to_seconds, hour_start, ntz

SERIES = ["instance", "metric"]


def gauge_history(gauges: DataFrame, end: str, span_hours: int = 6, step_seconds: int = 30) -> DataFrame:
    """Per series and ``step_seconds`` slot in (end - span, end]: the value of the latest sample.

    Samples at the same instant resolve to the largest non-NULL value; a slot whose latest
    samples are all NULL shows NULL; empty slots have no row.
    """
    e = ntz(end)
    lo = F.timestamp_add("HOUR", F.lit(-span_hours), e)
    rng = gauges.where((F.col("ts") > lo) & (F.col("ts") <= e))
    slots = rng.groupBy(*SERIES, floor_to_seconds(F.col("ts"), step_seconds).alias("slot_start")).agg(
        F.max(F.struct("ts", "value")).alias("last")
    )
    return slots.select(*SERIES, "slot_start", F.col("last.value").alias("value"))


def gauge_latest(gauges: DataFrame, at: str) -> DataFrame:
    """Latest non-NULL sample of each series at or before ``at`` (largest value on equal ts)."""
    s = gauges.where(F.col("value").isNotNull() & (F.col("ts") <= ntz(at)))
    out = s.groupBy(*SERIES).agg(F.max(F.struct("ts", "value")).alias("last"))
    return out.select(*SERIES, F.col("last.ts").alias("ts"), F.col("last.value").alias("value"))


def gauge_hourly_rollup(gauges: DataFrame) -> DataFrame:
    """Per series and UTC hour: samples, min, max, mean and the last non-NULL value."""
    v = F.col("value")
    out = gauges.groupBy(*SERIES, hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        exact_mean(v).alias("avg_value"),
        F.max(F.when(v.isNotNull(), F.struct("ts", "value"))).alias("last"),
    )
    return out.select(*SERIES, "hour_start", "samples", "min_value", "max_value", "avg_value", F.col("last.value").alias("last_value"))


def gauge_false_zeros(gauges: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Zero samples of count gauges lying between two positive neighbours of the same series.

    Exact repeats count once; samples at one instant with different values are ordered by
    value. Neighbours are found per day bucket, so a long series never fills one task.
    """
    metrics = metrics or ["staging_docs", "warehouse_rows"]
    s = gauges.where(F.col("metric").isin(metrics) & F.col("value").isNotNull()).select(
        *SERIES, "ts", "value"
    ).distinct()
    nb = with_neighbours(s, SERIES, ["ts", "value"], F.to_date("ts"), ["value"])
    hit = (
        (F.col("value") == 0) & F.col("has_prev") & F.col("has_next")
        & (F.col("prev_value") > 0) & (F.col("next_value") > 0)
    )
    return nb.where(hit).select(*SERIES, "ts")
