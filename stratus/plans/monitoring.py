"""Monitoring: gauge samples as a dashboard draws them, data checks on the warehouse, lost jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import checks
from stratus.operators import gauges as G
from stratus.plans.defaults import GAUGE_INSTANT, GAUGE_WINDOW_END
from stratus.session import fresh_work_dir
from stratus.sources import tables as T
from stratus.sources.tables import gauges

log = logging.getLogger(__name__)


def validate_job(readings: DataFrame, locations: DataFrame, target: str) -> DataFrame:
    """Write the rows that break a data check to ``target``, by check, and report all checks; failed ones are logged."""
    spark = readings.sparkSession
    checks.failing_rows(readings, locations).write.partitionBy("check_name").parquet(target)
    written = spark.read.schema("check_name string").parquet(target).groupBy("check_name").count()
    failed = {row["check_name"]: row["count"] for row in written.collect()}
    total = readings.count()
    for name, rows in sorted(failed.items()):
        log.warning("data check %s: %d of %d rows fail", name, rows, total)
    report = [(name, total, failed.get(name, 0), name not in failed) for name in checks.CHECKS]
    return spark.createDataFrame(report, "check_name string, total_rows long, failed_rows long, passed boolean")


def validate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """How many warehouse rows break each data check."""
    return validate_job(T.readings(spark, root), T.locations(spark, root), f"{fresh_work_dir(spark, 'checks')}/failing_rows")


VALIDATE_WAREHOUSE_SQL = """
WITH f AS (SELECT
  COUNT(*) FILTER (WHERE job_id IN (SELECT job_id FROM readings GROUP BY 1 HAVING COUNT(*) > 1)) AS job_id_unique,
  COUNT(*) FILTER (WHERE location_name IS NOT NULL AND NOT (regexp_matches(substr(job_id, 1, 12), '^[0-9]{8}_[0-9]{2}_$')
                   AND substr(job_id, 13) = location_name)) AS job_id_matches_place,
  COUNT(*) FILTER (WHERE location_name IS NOT NULL AND location_name NOT IN (SELECT name FROM locations)) AS place_listed,
  COUNT(*) FILTER (WHERE api_timestamp IS NULL) AS observation_time_present,
  COUNT(*) FILTER (WHERE api_timestamp > processed_at) AS observed_before_processed,
  COUNT(*) FILTER (WHERE temperature < temp_min OR temperature > temp_max) AS temperature_within_bounds,
  COUNT(*) FILTER (WHERE humidity < 0 OR humidity > 100) AS humidity_valid,
  COUNT(*) FILTER (WHERE wind_deg < 0 OR wind_deg > 360) AS wind_direction_valid FROM readings)
SELECT check_name, (SELECT COUNT(*) FROM readings) AS total_rows, failed_rows, failed_rows = 0 AS passed
FROM (UNPIVOT f ON COLUMNS(*) INTO NAME check_name VALUE failed_rows)
"""


def trace_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Every job's way through ledger, replies, staging, lake and warehouse, and whether its data was lost."""
    return checks.trace_jobs(
        T.ledger(spark, root), T.responses(spark, root), T.staged(spark, root), T.lake_rows(spark, root), T.readings(spark, root)
    )


TRACE_JOBS_SQL = """
WITH a AS (SELECT job_id, seq, status, 'ledger' AS s FROM ledger UNION ALL SELECT job_id, NULL, NULL, 'replies' FROM responses
  UNION ALL SELECT job_id, NULL, NULL, 'staging' FROM staged UNION ALL SELECT job_id, NULL, NULL, 'lake' FROM lake_rows
  UNION ALL SELECT job_id, NULL, NULL, 'warehouse' FROM readings),
c AS (SELECT job_id, arg_max(status, seq) AS ledger_status, COUNT(*) FILTER (WHERE s = 'replies') AS reply_rows,
  COUNT(*) FILTER (WHERE s = 'staging') AS staged_rows, COUNT(*) FILTER (WHERE s = 'lake') AS lake_rows,
  COUNT(*) FILTER (WHERE s = 'warehouse') AS warehouse_rows FROM a WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT *, CASE WHEN warehouse_rows > 0 THEN 'warehouse' WHEN lake_rows > 0 THEN 'lake' WHEN staged_rows > 0 THEN 'staging'
               WHEN reply_rows > 0 THEN 'replies' ELSE 'ledger' END AS reached,
  COALESCE(ledger_status IN ('staged', 'exported', 'export_failed', 'purged'), FALSE) AND staged_rows + lake_rows + warehouse_rows = 0 AS lost
FROM c
"""


def gauge_history(spark: SparkSession, root: str, end: str = GAUGE_WINDOW_END, span_hours: int = 6, step_seconds: int = 30) -> DataFrame:
    """Each gauge series over (end - span, end] on a fixed step, gaps left open."""
    return G.gauge_history(gauges(spark, root), end, span_hours, step_seconds)


GAUGE_HISTORY_SQL = """
WITH r AS (SELECT *, TIMESTAMP '1970-01-01' + to_seconds(CAST(floor(epoch_us(ts) / 30000000.0) * 30 AS BIGINT)) AS slot_start
           FROM gauges WHERE ts > TIMESTAMP '2025-04-15 00:00:00' AND ts <= TIMESTAMP '2025-04-15 06:00:00')
SELECT instance, metric, slot_start, value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY instance, metric, slot_start ORDER BY ts DESC, value DESC NULLS LAST) AS rn FROM r)
WHERE rn = 1
"""


def gauge_latest(spark: SparkSession, root: str, at: str = GAUGE_INSTANT) -> DataFrame:
    """Latest non-NULL value of each gauge series at ``at``."""
    return G.gauge_latest(gauges(spark, root), at)


GAUGE_LATEST_SQL = """
SELECT instance, metric, ts, value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY instance, metric ORDER BY ts DESC, value DESC) AS rn
  FROM gauges WHERE value IS NOT NULL AND ts <= TIMESTAMP '2025-06-01 00:00:00')
WHERE rn = 1
"""


def gauge_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly samples, min, max, mean and last value of every gauge series."""
    return G.gauge_hourly_rollup(gauges(spark, root))


GAUGE_HOURLY_ROLLUP_SQL = """
WITH r AS (SELECT *, TIMESTAMP '1970-01-01' + to_seconds(CAST(floor(epoch_us(ts) / 3600000000.0) * 3600 AS BIGINT)) AS hour_start FROM gauges),
l AS (SELECT instance, metric, hour_start, value AS last_value FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY instance, metric, hour_start ORDER BY ts DESC, value DESC) AS rn
      FROM r WHERE value IS NOT NULL) WHERE rn = 1)
SELECT r.instance, r.metric, r.hour_start, COUNT(*) AS samples, MIN(value) AS min_value, MAX(value) AS max_value,
       CAST(SUM(CAST(value AS DECIMAL(30,6))) AS DOUBLE) / COUNT(value) AS avg_value, MIN(l.last_value) AS last_value
FROM r LEFT JOIN l ON l.instance = r.instance AND l.metric = r.metric AND l.hour_start = r.hour_start
GROUP BY r.instance, r.metric, r.hour_start
"""


def gauge_false_zeros(spark: SparkSession, root: str) -> DataFrame:
    """Zero readings of count gauges that lie between two positive neighbours."""
    return G.gauge_false_zeros(gauges(spark, root))


GAUGE_FALSE_ZEROS_SQL = """
WITH s AS (SELECT DISTINCT instance, metric, ts, value FROM gauges
           WHERE metric IN ('staging_docs', 'warehouse_rows') AND value IS NOT NULL),
o AS (SELECT *, LAG(value) OVER w AS pv, LEAD(value) OVER w AS nv FROM s
      WINDOW w AS (PARTITION BY instance, metric ORDER BY ts, value))
SELECT instance, metric, ts FROM o WHERE value = 0 AND pv > 0 AND nv > 0
"""
