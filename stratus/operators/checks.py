"""Data checks on the warehouse, and the way of every job through all stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORES = ["warehouse", "lake", "staging", "replies", "ledger"]  # from the furthest a job can reach

# Each check and the condition that a row breaks it. A comparison with NULL breaks nothing.
CHECKS: dict[str, str] = {
    "job_id_unique": "__repeated",
    "job_id_matches_place": "location_name IS NOT NULL AND NOT (substring(job_id, 1, 12) RLIKE '^[0-9]{8}_[0-9]{2}_$' "
                            "AND substring(job_id, 13) = location_name)",
    "place_listed": "location_name IS NOT NULL AND NOT __listed",
    "observation_time_present": "api_timestamp IS NULL",
    "observed_before_processed": "api_timestamp > processed_at",
    "temperature_within_bounds": "temperature < temp_min OR temperature > temp_max",
    "humidity_valid": "humidity NOT BETWEEN 0 AND 100",
    "wind_direction_valid": "wind_deg NOT BETWEEN 0 AND 360",
}


def failing_rows(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Each row once for every check it breaks, with the check's name; all checks are done in one pass."""
    keys = readings.groupBy("job_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = keys.select("job_id", F.lit(True).alias("__repeated"))
    listed = locations.select(F.col("name").alias("location_name")).distinct().withColumn("__listed", F.lit(True))
    rows = readings.join(repeated, "job_id", "left").join(listed, "location_name", "left")
    rows = rows.fillna(False, ["__repeated", "__listed"])
    broken = F.array_compact(F.array(*[F.when(F.expr(condition), name) for name, condition in CHECKS.items()]))
    return rows.select(F.explode(broken).alias("check_name"), *[F.col(c) for c in readings.columns])


def trace_jobs(ledger: DataFrame, replies: DataFrame, staged: DataFrame, lake: DataFrame, readings: DataFrame) -> DataFrame:
    """Where each job's rows are: its last ledger stage, its rows per store, how far it got, and if it was lost.

    The tables are stacked with a mark of their own and aggregated once, which also combines
    a job with very many rows before the shuffle.
    """
    marked = ledger.select("job_id", F.lit("ledger").alias("store"), F.struct("seq", "status").alias("last"))
    for name, table in (("replies", replies), ("staging", staged), ("lake", lake), ("warehouse", readings)):
        marked = marked.unionByName(table.select("job_id", F.lit(name).alias("store")), allowMissingColumns=True)
    counts = marked.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.max("last")["status"].alias("ledger_status"),
        *[F.count_if(F.col("store") == name).alias(name) for name in STORES],
    )
    reached = F.coalesce(*[F.when(F.col(name) > 0, name) for name in STORES])
    held = F.col("staging") + F.col("lake") + F.col("warehouse") > 0
    had_data = F.coalesce(F.col("ledger_status").isin("staged", "exported", "export_failed", "purged"), F.lit(False))
    return counts.select(
        "job_id", "ledger_status", F.col("replies").alias("reply_rows"), F.col("staging").alias("staged_rows"),
        F.col("lake").alias("lake_rows"), F.col("warehouse").alias("warehouse_rows"), reached.alias("reached"),
        (had_data & ~held).alias("lost"),
    )
