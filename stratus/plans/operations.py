"""Ledger and staging-store jobs: job status, backlogs, export to the lake, purge, gauges.

Jobs that change tables run against a :class:`TableStore`. The ``(spark, root)`` query
functions start a fresh store under ``spark.checkpoint.dir`` from the given tables, run the job
there and return what it produced; the tables themselves are read in place and never modified.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.time import ntz
from stratus.operators import ledger as L
from stratus.operators import warehouse as W
from stratus.operators.keyed import filter_documents
from stratus.operators.lake import export_rows
from stratus.plans.defaults import (
    BACKLOG_FIRST, BACKLOG_LAST, EXPORT_BATCH, EXPORT_RUN, PUBLISH_INSTANT, WAITING_LIMIT, WAITING_STAGE,
)
from stratus.session import fresh_work_dir
from stratus.sources import tables as T
from stratus.sources.lake import export_partitioned
from stratus.sources.store import TableStore, folder_exists


def job_status(spark: SparkSession, root: str) -> DataFrame:
    """Current stage of every job from the ledger, with its last row and request count."""
    return L.job_status(T.ledger(spark, root))


JOB_STATUS_SQL = """
SELECT job_id, arg_max(status, seq) AS status, MAX(seq) AS last_seq, arg_max(logged_at, seq) AS last_logged_at,
       COUNT(*) FILTER (WHERE status = 'requested') AS requested_count
FROM ledger GROUP BY job_id
"""

_CURRENT = "(SELECT job_id, arg_max(status, seq) AS status, MAX(seq) AS last_seq, arg_max(logged_at, seq) AS last_logged_at FROM ledger GROUP BY job_id)"


def oldest_waiting_jobs(
    spark: SparkSession, root: str, stage: str = WAITING_STAGE, n: int = WAITING_LIMIT
) -> DataFrame:
    """The ``n`` jobs longest in ``stage``, oldest first."""
    return L.oldest_waiting_jobs(T.ledger(spark, root), stage, n)


OLDEST_WAITING_JOBS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY last_seq) AS BIGINT) AS rank, job_id, last_logged_at AS waiting_since
FROM (SELECT * FROM {_CURRENT} WHERE status = 'staged' ORDER BY last_seq LIMIT 100)
"""


def find_missing(spark: SparkSession, root: str) -> DataFrame:
    """Jobs awaiting export that have no staged document."""
    return L.find_missing(T.ledger(spark, root), T.staged(spark, root))


FIND_MISSING_SQL = f"""
SELECT job_id FROM {_CURRENT} c WHERE status = 'staged'
  AND NOT EXISTS (SELECT 1 FROM staged s WHERE s.job_id = c.job_id)
"""


def backlog_history(
    spark: SparkSession, root: str, first_hour: str = BACKLOG_FIRST, last_hour: str = BACKLOG_LAST
) -> DataFrame:
    """The four job backlogs at every hour boundary of the span, rebuilt from the ledger."""
    return L.backlog_history(T.ledger(spark, root), first_hour, last_hour)


BACKLOG_HISTORY_SQL = """
WITH g AS (SELECT generate_series AS as_of FROM generate_series(TIMESTAMP '2025-03-01 01:00:00', TIMESTAMP '2025-06-01 00:00:00', INTERVAL 1 HOUR)),
s AS (SELECT g.as_of, l.job_id, arg_max(l.status, l.seq) AS status FROM g JOIN ledger l ON l.logged_at <= g.as_of GROUP BY g.as_of, l.job_id)
SELECT g.as_of,
       COUNT(*) FILTER (WHERE s.status = 'requested') AS queue_requested,
       COUNT(*) FILTER (WHERE s.status = 'staged') AS queue_upload,
       COUNT(*) FILTER (WHERE s.status = 'exported') AS queue_delete,
       COUNT(*) FILTER (WHERE s.status = 'export_failed') AS queue_upload_failed
FROM g LEFT JOIN s ON s.as_of = g.as_of GROUP BY g.as_of
"""


def end_to_end_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per request day: jobs, how many reached export and purge, and request-to-export seconds."""
    return L.end_to_end_latency(T.ledger(spark, root))


END_TO_END_LATENCY_SQL = """
WITH r AS (SELECT job_id, MIN(seq) AS s0 FROM ledger WHERE status = 'requested' GROUP BY job_id),
r2 AS (SELECT r.job_id, r.s0, l.logged_at AS t0 FROM r JOIN ledger l ON l.seq = r.s0),
x AS (SELECT r2.job_id, MIN(l.seq) AS s1 FROM r2 JOIN ledger l ON l.job_id = r2.job_id AND l.status = 'exported' AND l.seq > r2.s0 GROUP BY r2.job_id),
x2 AS (SELECT x.job_id, x.s1, l.logged_at AS t1 FROM x JOIN ledger l ON l.seq = x.s1),
p AS (SELECT x2.job_id, MIN(l.seq) AS s2 FROM x2 JOIN ledger l ON l.job_id = x2.job_id AND l.status = 'purged' AND l.seq > x2.s1 GROUP BY x2.job_id),
j AS (SELECT r2.job_id, r2.t0, x2.t1, p.s2, (epoch_us(x2.t1) - epoch_us(r2.t0)) / 1000000.0 AS secs
      FROM r2 LEFT JOIN x2 ON x2.job_id = r2.job_id LEFT JOIN p ON p.job_id = r2.job_id)
SELECT CAST(t0 AS DATE) AS request_date, COUNT(*) AS jobs, COUNT(t1) AS exported, COUNT(s2) AS purged,
       CAST(SUM(CAST(secs AS DECIMAL(30,6))) AS DOUBLE) / COUNT(secs) AS avg_export_seconds, MAX(secs) AS max_export_seconds
FROM j GROUP BY 1
"""


def ledger_transition_check(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose status does not follow from the job's previous status."""
    return L.ledger_transition_check(T.ledger(spark, root))


LEDGER_TRANSITION_CHECK_SQL = """
WITH o AS (SELECT job_id, seq, LAG(status) OVER (PARTITION BY job_id ORDER BY seq) AS from_status, status AS to_status FROM ledger)
SELECT * FROM o WHERE NOT COALESCE(CASE
  WHEN from_status IS NULL THEN to_status IN ('requested')
  WHEN from_status = 'requested' THEN to_status IN ('staged', 'fetch_failed', 'requested')
  WHEN from_status = 'staged' THEN to_status IN ('staged', 'exported', 'export_failed', 'requested')
  WHEN from_status = 'export_failed' THEN to_status IN ('staged', 'requested')
  WHEN from_status = 'exported' THEN to_status IN ('purged', 'requested')
  WHEN from_status = 'purged' THEN to_status IN ('requested')
  WHEN from_status = 'fetch_failed' THEN to_status IN ('requested') END, FALSE)
"""


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the staging store and the warehouse; a missing table counts 0."""
    readers = {"staged": T.staged, "readings": T.readings}
    return W.table_counts(spark, {
        name: reader(spark, root) if folder_exists(spark, T.table_path(root, name)) else None for name, reader in readers.items()
    })


TABLE_COUNTS_SQL = """
SELECT 'staged' AS table_name, COUNT(*) AS row_count FROM staged
UNION ALL SELECT 'readings', COUNT(*) FROM readings
"""


# ---------------------------------------------------------------------------------------------
# Jobs that change the staging store, the ledger and the lake.


def new_ledger_rows(store: TableStore, outcomes: DataFrame, logged_at: str) -> DataFrame:
    """(job_id, status) outcomes as rows that follow the store's ledger."""
    ledger = store.read_or_empty("ledger", schemas.LEDGER_SCHEMA)
    last = int(ledger.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0])
    return L.ledger_rows(outcomes, logged_at, last)


def append_ledger(store: TableStore, outcomes: DataFrame, logged_at: str) -> None:
    """Append (job_id, status) outcomes to the store's ledger as new rows."""
    store.append("ledger", new_ledger_rows(store, outcomes, logged_at))


def purge_job(store: TableStore, logged_at: str, **notes: object) -> DataFrame:
    """Delete staged documents of jobs awaiting deletion and log ``purged``; return the count row.

    The store and the ledger change together, with ``notes`` on the run that purges.
    """
    ledger, staged = store.read("ledger", schemas.LEDGER_SCHEMA), store.read("staged", schemas.STAGED_SCHEMA)
    kept, deleted = L.purge_exported(ledger, staged)
    per_job = deleted.groupBy("job_id").agg(F.count(F.lit(1)).alias("docs")).checkpoint(eager=True)
    with store.change() as change:
        change.replace("staged", kept)
        change.append("ledger", new_ledger_rows(store, per_job.select("job_id", F.lit("purged").alias("status")), logged_at))
        change.note(**notes)
    return per_job.agg(F.coalesce(F.sum("docs"), F.lit(0)).alias("deleted_docs"))


def store_over(spark: SparkSession, root: str, label: str, names: list[str]) -> TableStore:
    """A fresh store that starts from tables in ``root``; these are read in place and never changed."""
    store = TableStore(spark, fresh_work_dir(spark, label))
    with store.change() as change:
        for name in names:
            change.adopt(name, T.table_path(root, name), T.SCHEMAS[name])
    return store


def purge_exported(spark: SparkSession, root: str, run_time: str = EXPORT_RUN) -> DataFrame:
    """The staging store after purging exported jobs' documents: (_id, job_id)."""
    store = store_over(spark, root, "purge", ["staged", "ledger"])
    purge_job(store, run_time)
    return store.read("staged").select("_id", "job_id")


PURGE_EXPORTED_SQL = f"""
SELECT _id, job_id FROM staged s
WHERE job_id IS NULL OR job_id NOT IN (SELECT job_id FROM {_CURRENT} WHERE status = 'exported')
"""


@dataclass
class TransferResult:
    rows_path: str | None
    outcomes: DataFrame
    stats: DataFrame


def open_export(store: TableStore, run_time: str, batch_size: int | None = None) -> dict:
    """Record which jobs an export takes, before anything is written; returns the export's note.

    An export that broke off stays noted with its jobs until :func:`finish_export` has done them.
    """
    ledger, staged = store.read("ledger", schemas.LEDGER_SCHEMA), store.read("staged", schemas.STAGED_SCHEMA)
    note = {"run_time": run_time, "part": uuid.uuid4().hex[:12], "batched": bool(batch_size)}
    with store.change() as change:
        change.replace("export_plan", export_plan(ledger, staged, batch_size))
        change.note(export=note)
    return note


def read_lake_run(spark: SparkSession, run_path: str | None) -> DataFrame:
    """Rows one export run wrote, with its year/month/day as integers; none if it wrote no file."""
    if run_path is None:
        return spark.createDataFrame([], schemas.lake_schema()).select(*schemas.OBSERVATION_COLUMNS, "year", "month", "day")
    df = spark.read.option("basePath", run_path.rsplit("/year=", 1)[0]).parquet(run_path)
    return df.select(*schemas.OBSERVATION_COLUMNS, *[F.col(c).cast("int").alias(c) for c in ("year", "month", "day")])


def export_plan(ledger: DataFrame, staged: DataFrame, batch_size: int | None = None) -> DataFrame:
    """Per job awaiting export: staged document count and outcome (and batch, when batched)."""
    if batch_size:
        return L.export_batches(ledger, staged, batch_size)
    waiting = L.jobs_in_stage(ledger, "staged").select("job_id")
    docs = filter_documents(staged, F.col("job_id").isNotNull()).groupBy("job_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    plan = waiting.join(docs, "job_id", "left").withColumn("staged_rows", F.coalesce("staged_rows", F.lit(0)).cast("bigint"))
    return plan.withColumn("outcome", F.when(F.col("staged_rows") > 0, "exported").otherwise("export_failed"))


def export_stats_of(plan: DataFrame) -> DataFrame:
    """The counts an export run reports, from its per-job plan."""
    ok = F.col("outcome") == "exported"
    agg = plan.agg(
        F.coalesce(F.sum(F.when(ok, F.col("staged_rows"))), F.lit(0)).alias("exported_rows"),
        F.count(F.lit(1)).alias("attempted_keys"),
        F.count_if(~ok).alias("failed_keys"),
        F.count_if(ok).alias("succeeded_keys"),
    )
    return agg.select(
        F.col("exported_rows").cast("bigint"),
        F.when(F.col("exported_rows") > 0, 1).otherwise(0).cast("bigint").alias("files"),
        F.col("attempted_keys").cast("bigint"), F.col("failed_keys").cast("bigint"),
        F.col("succeeded_keys").cast("bigint"), F.col("exported_rows").cast("bigint").alias("deleted_docs"),
    )


def finish_export(store: TableStore, lake_root: str, export: dict, purge: bool = True, **notes: object) -> TransferResult:
    """Write a recorded export to the lake, then log its outcomes and purge its documents in one change."""
    run_time, plan = export["run_time"], store.read("export_plan")
    staged = store.read("staged", schemas.STAGED_SCHEMA)
    done = plan.where(F.col("outcome") == "exported")
    rows = export_rows(staged, done, run_time)
    if export["batched"]:
        rows = rows.join(done.select("job_id", "batch_no"), "job_id")
    stats = export_stats_of(plan).checkpoint(eager=True)
    run_path = None
    if stats.first()["exported_rows"]:
        # The folder is the export's own, so a second attempt replaces what the first one left.
        run_path = export_partitioned(rows, lake_root, run_time, ["batch_no"] if export["batched"] else None, export["part"])
    outcomes = L.route_outcomes(plan, plan.where(F.col("outcome") != "exported"))
    with store.change() as change:
        change.append("ledger", new_ledger_rows(store, outcomes, run_time))
        if purge:
            change.replace("staged", staged.join(done.select("job_id"), "job_id", "left_anti").select(*schemas.STAGED_COLUMNS))
        change.note(export=None, **notes)
    return TransferResult(run_path, plan, stats)


def transfer_job(store: TableStore, lake_root: str, run_time: str, batch_size: int | None = None) -> TransferResult:
    """Export staged documents of jobs awaiting export, log outcomes, purge what was exported.

    Only jobs with at least one staged document succeed; the others are logged as
    ``export_failed``. Documents are purged only for succeeded jobs. With no job waiting no file is
    written. An export that broke off is finished first, under its own run time: no job is exported
    twice, whichever run comes next. If it has this run's time, its outcome is this run's, and jobs
    that were staged since wait for the next run.
    """
    broken = store.notes().get("export")
    if broken:
        result = finish_export(store, lake_root, broken)
        if broken["run_time"] == run_time:
            return result
    return finish_export(store, lake_root, open_export(store, run_time, batch_size))


def transfer_to_lake(spark: SparkSession, root: str, run_time: str = EXPORT_RUN) -> DataFrame:
    """Rows one export run writes to the lake, read back from the files."""
    store = store_over(spark, root, "transfer", ["staged", "ledger"])
    result = transfer_job(store, store.path("lake"), run_time)
    return read_lake_run(spark, result.rows_path)


_TS = "strftime({c}, '%Y-%m-%d %H:%M:%S.%g') AS {c}"

TRANSFER_TO_LAKE_SQL = f"""
SELECT job_id, location_name, latitude, longitude, {_TS.format(c='processed_at')}, coord_lon, coord_lat, weather_id,
       weather_main, weather_description, weather_icon, temperature, feels_like, temp_min, temp_max, pressure, humidity,
       sea_level, grnd_level, wind_speed, wind_deg, wind_gust, visibility, clouds_all, dt, {_TS.format(c='api_timestamp')},
       timezone, city_id, city_name, country, {_TS.format(c='sunrise')}, {_TS.format(c='sunset')}, sys_type, sys_id, base,
       cod, raw_response, 2025 AS year, 6 AS month, 1 AS day
FROM staged WHERE job_id IN (SELECT job_id FROM {_CURRENT} WHERE status = 'staged')
"""


def export_stats(spark: SparkSession, root: str, run_time: str = EXPORT_RUN) -> DataFrame:
    """Counts one export run reports."""
    store = store_over(spark, root, "export", ["staged", "ledger"])
    return transfer_job(store, store.path("lake"), run_time).stats


EXPORT_STATS_SQL = f"""
WITH w AS (SELECT job_id FROM {_CURRENT} WHERE status = 'staged'),
p AS (SELECT w.job_id, (SELECT COUNT(*) FROM staged s WHERE s.job_id = w.job_id) AS n FROM w)
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS exported_rows, CASE WHEN COALESCE(SUM(n), 0) > 0 THEN 1 ELSE 0 END AS files,
       COUNT(*) AS attempted_keys, COUNT(*) FILTER (WHERE n = 0) AS failed_keys,
       COUNT(*) FILTER (WHERE n > 0) AS succeeded_keys, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS deleted_docs
FROM p
"""


def drain_export_queue(spark: SparkSession, root: str, run_time: str = EXPORT_RUN, batch_size: int = EXPORT_BATCH) -> DataFrame:
    """Drain the export backlog in batches of ``batch_size`` keys, oldest first.

    All batches are exported by one distributed write, each into its own ``batch_no`` folder.
    """
    store = store_over(spark, root, "drain", ["staged", "ledger"])
    result = transfer_job(store, store.path("lake"), run_time, batch_size)
    return result.outcomes.select("job_id", "batch_no", "staged_rows", "outcome")


DRAIN_EXPORT_QUEUE_SQL = f"""
WITH w AS (SELECT job_id, last_seq FROM {_CURRENT} WHERE status = 'staged'),
o AS (SELECT job_id, CAST(ceil(ROW_NUMBER() OVER (ORDER BY last_seq) / 100.0) AS BIGINT) AS batch_no FROM w),
n AS (SELECT job_id, COUNT(*) AS c FROM staged WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT o.job_id, o.batch_no, COALESCE(n.c, 0) AS staged_rows,
       CASE WHEN COALESCE(n.c, 0) > 0 THEN 'exported' ELSE 'export_failed' END AS outcome
FROM o LEFT JOIN n ON n.job_id = o.job_id
"""


def gauge_values(ledger: DataFrame, staged: DataFrame | None, readings: DataFrame | None, instant: str) -> DataFrame:
    """The six monitoring values at ``instant`` as (metric, value)."""
    spark = ledger.sparkSession
    counts = W.table_counts(spark, {"staging_docs": staged, "warehouse_rows": readings}).select(
        F.col("table_name").alias("metric"), F.col("row_count").alias("value")
    )
    return L.backlog_counts(ledger, instant).unionByName(counts)


def publish_gauges_job(store: TableStore, instant: str, instance: str = "stratus") -> DataFrame:
    """Compute the six gauges at ``instant`` and append them to the store's gauge history."""
    values = gauge_values(
        store.read("ledger", schemas.LEDGER_SCHEMA), store.read_or_none("staged"), store.read_or_none("readings"), instant
    ).checkpoint(eager=True)
    store.append("gauges", values.select(
        ntz(instant).alias("ts"), F.lit(instance).alias("instance"), "metric", F.col("value").cast("double").alias("value")
    ))
    return values


def publish_gauges(spark: SparkSession, root: str, instant: str = PUBLISH_INSTANT) -> DataFrame:
    """The six monitoring values at ``instant``, also appended to a gauge history."""
    present = [n for n in ("staged", "readings") if folder_exists(spark, T.table_path(root, n))]
    return publish_gauges_job(store_over(spark, root, "gauges", ["ledger", *present]), instant)


PUBLISH_GAUGES_SQL = """
WITH s AS (SELECT job_id, arg_max(status, seq) AS status FROM ledger WHERE logged_at <= TIMESTAMP '2025-05-15 12:00:00' GROUP BY job_id)
SELECT 'queue_requested' AS metric, COUNT(*) FILTER (WHERE status = 'requested') AS value FROM s
UNION ALL SELECT 'queue_upload', COUNT(*) FILTER (WHERE status = 'staged') FROM s
UNION ALL SELECT 'queue_delete', COUNT(*) FILTER (WHERE status = 'exported') FROM s
UNION ALL SELECT 'queue_upload_failed', COUNT(*) FILTER (WHERE status = 'export_failed') FROM s
UNION ALL SELECT 'staging_docs', COUNT(*) FROM staged
UNION ALL SELECT 'warehouse_rows', COUNT(*) FROM readings
"""


def stage_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Jobs entering each ledger stage per hour, to size collection and export capacity."""
    return L.stage_throughput_hourly(T.ledger(spark, root))


STAGE_THROUGHPUT_HOURLY_SQL = """
SELECT TIMESTAMP '1970-01-01' + to_seconds(CAST(floor(epoch_us(logged_at) / 3600000000.0) * 3600 AS BIGINT)) AS hour_start,
       status, COUNT(*) AS entries, COUNT(DISTINCT job_id) AS jobs
FROM ledger GROUP BY 1, 2
"""
