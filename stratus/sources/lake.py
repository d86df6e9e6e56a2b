"""The exported lake: day folders of Parquet files, read with each row's file identity.

Compaction rewrites small files into a folder of its own run, ``run=compact_<id>_...``. These files belong to the
lake once the store lists the run as complete, and the files that they replace leave it in the same change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.partitioning import rebalanced
from stratus.functions.time import utc_wall_time
from stratus.schemas import FILE_KEY, LOADED_FILES_SCHEMA
from stratus.sources.store import Files, TableStore


def day_folder(lake_root: str, day: str) -> str:
    year, month, day_of_month = day.split("-")
    return f"{lake_root}/year={year}/month={month}/day={day_of_month}"


def read_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """All rows of the Parquet files under ``lake_root`` in the lake-row layout."""
    return _read(spark, lake_root, [lake_root])


def read_partition(spark: SparkSession, lake_root: str, *days: str) -> DataFrame:
    """Lake rows of the given export days; no other day's folder is listed or read."""
    return _read(spark, lake_root, [day_folder(lake_root, day) for day in days])


def stored_rows(spark: SparkSession, lake_root: str, folders: list[str] | None = None) -> DataFrame:
    """Rows of the lake, or of some of its folders, with the types they are stored in and their file's identity."""
    return _with_file(spark, lake_root, folders or [lake_root])


def _with_file(spark: SparkSession, lake_root: str, paths: list[str]) -> DataFrame:
    """Rows with their file's path, size and modification time from Spark's per-file ``_metadata``.

    So loads can tell new and rewritten files apart. year/month/day come from the partition folders.
    """
    modified = utc_wall_time(F.col("_metadata.file_modification_time")).alias("file_modification_time")
    return spark.read.option("basePath", lake_root).parquet(*paths).select("*", "_metadata.file_path", "_metadata.file_size", modified)


def _read(spark: SparkSession, lake_root: str, paths: list[str]) -> DataFrame:
    text = {"processed_at", "api_timestamp", "sunrise", "sunset", "pressure", "humidity"}
    df = _with_file(spark, lake_root, paths)
    cols = [*map(F.col, FILE_KEY), *[F.col(c).cast("int") for c in ("year", "month", "day")]]
    for name, typ in schemas.OBSERVATION_FIELDS:
        want = "string" if name in text else typ.simpleString()
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(want).alias(name))
    return df.select(*cols)


def lake_days(spark: SparkSession, lake_root: str) -> list[str]:
    """The export days that have a folder, oldest first."""
    files, days = Files(spark, lake_root), [""]
    for level in ("year", "month", "day"):
        days = [f"{d}/{n}" for d in days for n in files.names(f"{lake_root}{d}") if n.startswith(f"{level}=")]
    return sorted("-".join(part.split("=")[1] for part in d.split("/")[1:]) for d in days)


def run_folder(lake_root: str, run_time: str, part: str = "") -> str:
    """Where an export run writes."""
    r = _dt.datetime.fromisoformat(run_time)
    return f"{day_folder(lake_root, run_time[:10])}/run={r:%Y%m%d_%H%M%S}{'_' + part if part else ''}"


LAKE_PARTITIONS = ["year", "month", "day", "run"]


def export_partitioned(
    rows: DataFrame, lake_root: str, run_time: str, extra_partitions: list[str] | None = None, part: str = ""
) -> str:
    """Write rows under ``year=YYYY/month=MM/day=DD/run=yyyyMMdd_HHmmss`` of the run time.

    Partition values keep their zero padding. Dynamic partition overwrite makes a rerun of the
    same run replace only its own folder; no rows means no files. ``part`` sets apart the folders of
    one run time that hold different rows. Returns the run's folder.
    """
    r = _dt.datetime.fromisoformat(run_time)
    folder = run_folder(lake_root, run_time, part)
    out = rows.drop("year", "month", "day").withColumns({
        "year": F.lit(f"{r.year:04d}"), "month": F.lit(f"{r.month:02d}"), "day": F.lit(f"{r.day:02d}"),
        "run": F.lit(folder.rsplit("run=", 1)[1]),
    })
    parts = LAKE_PARTITIONS + (extra_partitions or [])
    rebalanced(out, *(extra_partitions or [])).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(lake_root)
    return folder


def lake_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """(file_path, file_size, file_modification_time) of every Parquet file under ``lake_root``.

    A distributed file listing: the binary-file source is asked for path, length and time
    only, so no file content is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(lake_root)
    )
    return listing.select(
        F.col("path").alias("file_path"),
        F.col("length").alias("file_size"),
        utc_wall_time(F.col("modificationTime")).alias("file_modification_time"),
    )


def export_day(path: Column) -> Column:
    """The export day of a lake file, as ``yyyy-MM-dd``, from the folders it lies in."""
    return F.nullif(F.regexp_replace(path, "^.*/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/.*$", "$1-$2-$3"), path)


def current_files(files: DataFrame, store: TableStore) -> DataFrame:
    """``files`` (or their rows) without those that compaction has replaced or not yet completed."""
    run = F.regexp_extract("file_path", "/run=compact_([0-9a-f]+)_", 1)
    if not store.exists("compactions"):
        return files.where(run == "")
    complete = store.read("compactions").select(F.col("id").alias("__run"))
    files = files.join(store.read("retired_files").select(*FILE_KEY), FILE_KEY, "left_anti")
    return files.where(run == "").unionByName(files.where(run != "").join(complete, run == F.col("__run"), "left_semi"))


def pending_days(spark: SparkSession, lake_root: str, store: TableStore) -> list[str]:
    """Export days with files whose (path, size, modification time) the store has not loaded."""
    loaded = store.read_or_empty("loaded_files", LOADED_FILES_SCHEMA).select(*FILE_KEY)
    pending = current_files(lake_files(spark, lake_root), store).join(loaded, FILE_KEY, "left_anti")
    days = pending.select(export_day(F.col("file_path")).alias("day")).where("day is not null").distinct()
    return sorted(row["day"] for row in days.collect())
