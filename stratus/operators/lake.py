"""The exported lake: file identity, pending files, rejects, partition and lateness stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.text import timestamp_from_text
from stratus.functions.time import ntz
from stratus.operators.keyed import select_pending
from stratus.operators.transform import conform_by_name, drop_internal_columns, format_timestamps, split_rejects
from stratus.schemas import FILE_KEY


def partition_date():
    return F.make_date("year", "month", "day")


def observation_date_from_text():
    return F.to_date(timestamp_from_text(F.col("api_timestamp")))


def unloaded_rows(lake: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lake rows of files whose (path, size, modification time) the manifest does not list.

    A rewritten file has a new size or time, so it counts as new and loads again in full.
    """
    loaded = manifest.select(*FILE_KEY).distinct()
    return lake.join(loaded, FILE_KEY, "left_anti")


def conform_lake(lake: DataFrame) -> DataFrame:
    """Lake rows converted to warehouse types, with file path and reject columns."""
    return conform_by_name(lake, schemas.OBSERVATION_SCHEMA, keep=["file_path"])


def accepted_and_rejected(lake: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = split_rejects(conform_lake(lake))
    return good.select(*schemas.OBSERVATION_COLUMNS), bad


def lake_rejects(lake: DataFrame) -> DataFrame:
    """Lake rows that cannot load, with the first failing column and its value."""
    _, bad = accepted_and_rejected(lake)
    return bad.select("file_path", "job_id", F.col("reject_column").alias("column_name"), "bad_value")


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows per file and reason."""
    return rejects.groupBy("file_path", F.col("reject_column").alias("column_name")).agg(F.count(F.lit(1)).alias("rows"))


def pending_files(lake: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lake files not loaded in their current version, with row counts and a rewrite flag."""
    files = lake.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("row_count"))
    pending = files.join(manifest.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti")
    seen = manifest.select("file_path").distinct().withColumn("__seen", F.lit(True))
    return pending.join(seen, "file_path", "left").select(
        *FILE_KEY, F.col("row_count").cast("bigint"), F.coalesce(F.col("__seen"), F.lit(False)).alias("rewritten")
    )


def lake_partition_stats(lake: DataFrame) -> DataFrame:
    """Per export day: files, rows, distinct jobs and rows observed on another UTC day."""
    pd_ = partition_date()
    od = observation_date_from_text()
    return lake.groupBy(pd_.alias("partition_date")).agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_if(od.isNotNull() & (od != pd_)).alias("other_day_rows"),
    )


def late_arrivals(lake: DataFrame) -> DataFrame:
    """Rows per (export day, observation day) and the days between them."""
    out = lake.groupBy(partition_date().alias("partition_date"), observation_date_from_text().alias("observation_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return out.select(
        "partition_date", "observation_date",
        F.datediff("partition_date", "observation_date").cast("int").alias("late_days"), "rows",
    )


def export_rows(staged: DataFrame, waiting_keys: DataFrame, run_time: str) -> DataFrame:
    """Staged documents of jobs awaiting export, in the lake's column form for run ``run_time``.

    The store id and worker are dropped, timestamps printed as text, and year/month/day are the
    run's UTC date (not the observation date).
    """
    rows = drop_internal_columns(select_pending(staged, waiting_keys.select("job_id").distinct()))
    rows = format_timestamps(rows.select(*schemas.OBSERVATION_COLUMNS))
    r = ntz(run_time)
    return rows.select(
        *schemas.OBSERVATION_COLUMNS,
        F.year(r).cast("int").alias("year"), F.month(r).cast("int").alias("month"), F.dayofmonth(r).cast("int").alias("day"),
    )
