"""Streaming queries over a folder of tables: each table file is read as a file stream.

Every call uses a fresh checkpoint and output folder under ``spark.checkpoint.dir``, runs the
stream until everything available is processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas
from stratus.plans import collection, loading, reports
from stratus.plans.defaults import COLLECTION_RUN
from stratus.session import fresh_work_dir
from stratus.sources import tables as T
from stratus.sources.store import TableStore
from stratus.streaming import jobs as S


def table_files(root: str, name: str) -> str:
    """A path pattern matching the files of table ``name`` (file streams need a folder or glob)."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse rows a continuous lake ingest produces once every file is processed."""
    work = fresh_work_dir(spark, "ingest")
    S.ingest_stream(spark, table_files(root, "lake_rows"), f"{work}/readings", f"{work}/checkpoint")
    return S.read_ingested(spark, f"{work}/readings")


def stream_latest_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Latest observation per place, maintained by a stream over the readings."""
    work = fresh_work_dir(spark, "latest")
    S.stream_latest_conditions(spark, table_files(root, "readings"), f"{work}/latest", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/latest").select(
        "location_name", "api_timestamp", "job_id", "temperature", "humidity", "weather_main", "wind_speed"
    )


def stream_condition_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Readings per hourly window and condition, counted by a stream, late rows included."""
    work = fresh_work_dir(spark, "hourly")
    S.stream_condition_counts_hourly(spark, table_files(root, "readings"), f"{work}/counts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/counts").select("window_start", "weather_main", "readings")


def stream_job_status(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per current stage, maintained by a stream over the ledger in any arrival order."""
    work = fresh_work_dir(spark, "status")
    S.stream_job_status(spark, table_files(root, "ledger"), f"{work}/changes", f"{work}/checkpoint")
    return S.job_status_counts(spark, f"{work}/changes")


def stream_collect(spark: SparkSession, root: str, processed_at: str = COLLECTION_RUN) -> DataFrame:
    """The staging store after a streaming collection over every fetch result."""
    work = fresh_work_dir(spark, "collect-stream")
    S.stream_collect(spark, table_files(root, "responses"), f"{work}/collected", f"{work}/checkpoint", processed_at)
    return S.collected_store(spark, T.staged(spark, root), f"{work}/collected").select(*schemas.RECORD_COLUMNS)


def stream_storm_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Thunderstorm episodes per place, maintained by a stream over the readings."""
    work = fresh_work_dir(spark, "storms")
    store = TableStore(spark, f"{work}/store")
    S.stream_storm_episodes(spark, table_files(root, "readings"), store, f"{work}/checkpoint")
    return store.read("storm_episodes")


STREAM_STORM_EPISODES_SQL = """
WITH s AS (SELECT location_name, api_timestamp AS t, wind_gust FROM readings WHERE weather_id BETWEEN 200 AND 299 AND api_timestamp IS NOT NULL),
b AS (SELECT *, COALESCE(t - LAG(t) OVER w >= INTERVAL 3 HOURS, TRUE) AS begins FROM s WINDOW w AS (PARTITION BY location_name ORDER BY t)),
e AS (SELECT *, COUNT(*) FILTER (WHERE begins) OVER (PARTITION BY location_name ORDER BY t ROWS UNBOUNDED PRECEDING) AS episode FROM b)
SELECT location_name, MIN(t) AS episode_start, MAX(t) AS episode_end, COUNT(*) AS readings, MAX(wind_gust) AS max_gust
FROM e GROUP BY location_name, episode
"""


# What each stream has produced once every file is processed, as SQL over the tables.
INGEST_STREAM_SQL = f"SELECT {loading._OBS} FROM {loading._CONV} c WHERE reject_column IS NULL"
STREAM_LATEST_CONDITIONS_SQL = reports.LATEST_CONDITIONS_SQL
STREAM_CONDITION_COUNTS_HOURLY_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, api_timestamp) AS TIMESTAMP) AS window_start, weather_main, COUNT(*) AS readings
FROM readings WHERE api_timestamp IS NOT NULL GROUP BY 1, 2
"""
STREAM_JOB_STATUS_SQL = """
SELECT status, COUNT(*) AS jobs FROM (SELECT job_id, arg_max(status, seq) AS status FROM ledger GROUP BY job_id) GROUP BY status
"""
STREAM_COLLECT_SQL = collection.COLLECT_OBSERVATIONS_SQL
