"""Upkeep of lake, ledger and warehouse: compaction, catching up day by day, failed exports, new parsing."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import lake as LK
from stratus.operators.ledger import open_failures
from stratus.operators.replies import reparse_readings
from stratus.operators.transform import split_rejects
from stratus.plans import collection, loading
from stratus.plans.operations import new_ledger_rows, store_over
from stratus.schemas import FILE_KEY
from stratus.sources.lake import current_files, day_folder, export_day, lake_days, read_partition, stored_rows
from stratus.sources.store import TableStore

log = logging.getLogger(__name__)

COMPACT_BYTES = 128 << 20


def _merge_folders(store: TableStore, lake_root: str, days: list[str], **notes: object) -> list[dict]:
    """Merge the folders of consecutive export days in one change; returns the counts of each day.

    A key's winner is chosen by export day first, so the outcome is that of merging the days one after the other,
    but each warehouse partition is written once.
    """
    lake = LK.conform_lake(current_files(read_partition(store.spark, lake_root, *days), store))
    lake = lake.withColumn("export_day", export_day(F.col("file_path"))).persist()
    good, bad = split_rejects(lake)
    held = store.read_or_empty("readings", loading.WAREHOUSE_SCHEMA)
    keys = good.groupBy("job_id", F.expr(loading.JOB_DATE[1]).alias(loading.PART)).agg(F.min("export_day").alias("export_day"))
    dates = F.broadcast(keys.select(loading.PART).distinct())  # as many as the calendar has
    new = keys.join(held.join(dates, loading.PART, "left_semi").select("job_id"), "job_id", "left_anti")
    parts = (("staging_rows", good), ("rejected_rows", bad), ("new_records", new))
    found = [df.groupBy("export_day").agg(F.count(F.lit(1)).alias("n")).withColumn("count", F.lit(name)) for name, df in parts]
    numbers = {(r["export_day"], r["count"]): r["n"] for r in found[0].unionByName(found[1]).unionByName(found[2]).collect()}
    rejects = bad.drop("export_day") if any(name == "rejected_rows" for _, name in numbers) else None
    source = good.select("export_day", *schemas.OBSERVATION_COLUMNS)
    stats = loading.merge_job(store, source, ["export_day", *loading.LAKE_MERGE_ORDER], rejects=rejects, **notes).first()
    lake.unpersist()
    counts, total = [], stats["total_records"] - stats["new_records"]
    for day in days:
        row = {name: numbers.get((day, name), 0) for name, _ in parts}
        total += row["new_records"]
        row |= {"day": day, "updated_records": row["staging_rows"] - row["new_records"], "total_records": total}
        log.info("merged %s", row)
        counts.append(row)
    return counts


def merge_days_job(store: TableStore, lake_root: str, days: list[str] | None = None, at_once: int = 31) -> DataFrame:
    """Merge export days into the warehouse, oldest first, so that a later day replaces an earlier one.

    Without ``days`` all that have a folder are merged. Each step reads the folders of ``at_once`` days alone and
    takes effect together with the list of days still to come; a run that broke off goes on with that list.
    Returns the counts of each day.
    """
    left = store.notes().get("days_to_merge") or sorted(days or lake_days(store.spark, lake_root))
    counts = []
    while left:
        step, left = left[:at_once], left[at_once:]
        counts += _merge_folders(store, lake_root, step, days_to_merge=left or None)
    columns = ["day", "staging_rows", "new_records", "updated_records", "total_records", "rejected_rows"]
    schema = ", ".join(f"{c} {'string' if c == 'day' else 'long'}" for c in columns)
    return store.spark.createDataFrame([tuple(row[c] for c in columns) for row in counts], schema)


def compaction_plan(files: DataFrame, loaded: DataFrame, target_bytes: int = COMPACT_BYTES) -> DataFrame:
    """Which lake files to write together: FILE_KEY, day, loaded and the number of the new file.

    Loaded and pending files never meet in one file, nor do files of different days. Small files are put together
    in order of their path up to about ``target_bytes``; a file that would stay alone is left as it is.
    """
    rows = files.select(*FILE_KEY, export_day(F.col("file_path")).alias("day"))
    rows = rows.join(loaded.select(*FILE_KEY).distinct().withColumn("loaded", F.lit(True)), FILE_KEY, "left").fillna(False, ["loaded"])
    group = Window.partitionBy("day", "loaded").orderBy("file_path")
    filled = F.sum("file_size").over(group) - F.col("file_size")
    small = rows.where(F.col("file_size") < target_bytes).withColumn("bin", F.floor(filled / target_bytes))
    size = F.count(F.lit(1)).over(Window.partitionBy("day", "loaded", "bin"))
    return small.withColumn("files", size).where("files > 1").drop("files")


def compact_job(
    store: TableStore, lake_root: str, compacted_at: str, target_bytes: int = COMPACT_BYTES, lake: DataFrame | None = None
) -> DataFrame:
    """Write the small files of each export day together, without loading a row twice or missing one.

    New files are written first, in a folder that no reader counts to the lake. One change then retires the old
    files, completes the new ones and lists those with loaded rows as loaded. Retired files stay on
    disk and are listed in ``retired_files``, to be deleted when no reader needs them. Returns per
    export day the files before and after, all rows, and the rows that the next load will still take.

    Listing many files takes driver memory, so the old ones are listed once: by this job, or by the caller that
    gives the ``lake`` as :func:`stored_rows` reads it. Files without rows are left alone.
    """
    spark = store.spark
    lake = stored_rows(spark, lake_root) if lake is None else lake
    before = current_files(_file_rows(lake), store).checkpoint(eager=True)
    loaded = store.read_or_empty("loaded_files", schemas.LOADED_FILES_SCHEMA)
    plan = compaction_plan(before, loaded, target_bytes).checkpoint(eager=True)
    new = plan.select("day", "loaded", "bin").distinct().collect()
    after = before
    if new:
        run = f"compact_{uuid.uuid4().hex[:12]}"
        days = sorted({file["day"] for file in new})
        rows = lake.where(LK.partition_date().cast("string").isin(days)).join(plan.drop("day"), FILE_KEY)
        folders = {"year": F.lpad("year", 4, "0"), "month": F.lpad("month", 2, "0"), "day": F.lpad("day", 2, "0"),
                   "run": F.concat(F.lit(f"{run}_"), F.when(F.col("loaded"), "loaded_").otherwise("pending_"), F.col("bin"))}
        rows = rows.withColumns(folders).select(*schemas.OBSERVATION_COLUMNS, *folders)
        # All rows of a new file go to one task; files have a bounded size.
        rows.repartition(*folders).write.mode("append").partitionBy(*folders).parquet(lake_root)
        written = _file_rows(stored_rows(spark, lake_root, folders=[
            f"{day_folder(lake_root, f['day'])}/run={run}_{'loaded' if f['loaded'] else 'pending'}_{f['bin']}" for f in new
        ])).checkpoint(eager=True)
        done = F.lit(compacted_at).cast("timestamp_ntz")
        with store.change() as change:
            change.append("compactions", spark.createDataFrame([(run.removeprefix("compact_"),)], "id string"))
            change.append("retired_files", plan.select(*FILE_KEY, done.alias("retired_at")))
            added = written.where(F.col("file_path").contains("_loaded_"))
            change.append("loaded_files", added.select(*FILE_KEY, done.alias("loaded_at")))
        after = before.join(plan.select(*FILE_KEY), FILE_KEY, "left_anti").unionByName(written)
    return compaction_report(store, before, after)


def _file_rows(lake: DataFrame) -> DataFrame:
    """The files that hold the rows of ``lake``, with their number of rows ``n``."""
    return lake.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("n"))


def compaction_report(store: TableStore, before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts per export day from the lake's files, with their rows ``n``, before and after a compaction."""
    day = export_day(F.col("file_path")).cast("date").alias("export_date")
    loaded = store.read_or_empty("loaded_files", schemas.LOADED_FILES_SCHEMA).select(*FILE_KEY).distinct()
    files = after.join(loaded.withColumn("loaded", F.lit(True)), FILE_KEY, "left")
    now = files.groupBy(day).agg(
        F.count(F.lit(1)).alias("files_after"), F.sum("n").alias("rows"),
        F.sum(F.when(F.col("loaded"), 0).otherwise(F.col("n"))).alias("pending_rows"),
    )
    counts = before.groupBy(day).agg(F.count(F.lit(1)).alias("files_before"))
    return counts.join(now, "export_date").select("export_date", "files_before", "files_after", "rows", "pending_rows")


def retry_exports_job(store: TableStore, logged_at: str) -> DataFrame:
    """Log where each job with a failed export goes on; returns those jobs. A second run finds none."""
    ledger, staged = store.read("ledger", schemas.LEDGER_SCHEMA), store.read("staged", schemas.STAGED_SCHEMA)
    retried = open_failures(ledger, staged).checkpoint(eager=True)
    if not retried.isEmpty():
        store.append("ledger", new_ledger_rows(store, retried.select("job_id", F.col("next_status").alias("status")), logged_at))
    return retried


def reparse_job(store: TableStore, table: str = "readings") -> int:
    """Write the warehouse anew with all reply fields parsed again; returns how many rows that changed.

    The new version is written beside the old one, which readers keep until it is complete.
    """
    with store.change() as change:
        written = change.replace(table, reparse_readings(store.read(table)), schema=schemas.OBSERVATION_SCHEMA)
    changed = store.spark.read.parquet(written).where("changed").count()
    log.info("reparsing changed %d rows of %s", changed, table)
    return changed


def reparse_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse with all reply fields derived anew from the stored replies."""
    store = store_over(spark, root, "reparse", ["readings"])
    reparse_job(store)
    return store.read("readings")


_PARSED = collection._reply_select().replace("(body,", "(raw_response,")
REPARSE_WAREHOUSE_SQL = f"""
WITH r AS (SELECT *, {collection._usable_sql("r").replace("r.error IS NULL", "TRUE").replace("r.body", "r.raw_response")} AS usable
           FROM readings r)
SELECT {loading._OBS} FROM r WHERE NOT usable
UNION ALL SELECT {", ".join(schemas.OBSERVATION_COLUMNS[:5])}, {_PARSED}, raw_response FROM r WHERE usable
"""
