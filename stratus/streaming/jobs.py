"""Streaming loaders and live views over arriving warehouse, ledger and response files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas
from stratus.functions.partitioning import rebalanced
from stratus.functions.keyed import latest_per_key
from stratus.operators import keyed as K
from stratus.operators import lake as LK
from stratus.operators import transform as X
from stratus.operators.transform import split_rejects
from stratus.operators.warehouse import LATEST_CONDITION_COLUMNS
from stratus.plans.loading import LAKE_MERGE_ORDER, merge_job
from stratus.sources.store import TableStore, folder_exists


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or a glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder; a retry of the batch replaces it."""
    rebalanced(df).write.mode("overwrite").parquet(_batch_path(root, batch_id))


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything that has arrived through ``handle``, then stop."""
    q = (
        stream.writeStream.outputMode(mode).foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch` under ``root`` (empty when nothing was written)."""
    if not folder_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


# ---------------------------------------------------------------------------------------------


def ingest_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None,
    mode: str = "append",
) -> None:
    """Load lake files into the warehouse as they arrive; rejects go to ``<target>_rejects``.

    The file source's checkpoint records every file it has handed out, so a restart neither
    reloads nor skips a file. In ``append`` mode each batch writes into its own folder under
    ``target``, so a retried batch replaces its own output. In ``merge`` mode ``target`` is a
    warehouse store (its ``readings`` table partitioned by job date) and each batch is merged
    into it by job key, latest ``processed_at`` winning within the batch; merging a batch again
    changes nothing, so retries are safe. Rows are never dropped for lateness.
    """
    if mode not in ("append", "merge"):
        raise ValueError(f"unknown ingest mode {mode!r}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        conformed = LK.conform_lake(batch).persist()
        good, bad = split_rejects(conformed)
        rows = good.select(*schemas.OBSERVATION_COLUMNS)
        if mode == "append":
            write_batch(rows, target, batch_id)
        else:
            merge_job(TableStore(spark, target), rows, LAKE_MERGE_ORDER)
        write_batch(bad, f"{target}_rejects", batch_id)
        conformed.unpersist()

    run_available(file_stream(spark, source, schemas.lake_schema(), max_files), checkpoint, handle)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, schemas.OBSERVATION_SCHEMA)


def ingest_reject_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rejected rows per lake file and failing column over every batch ingested so far."""
    if not folder_exists(spark, f"{target}_rejects"):
        return LK.reject_counts(spark.createDataFrame([], "file_path string, reject_column string"))
    return LK.reject_counts(spark.read.parquet(f"{target}_rejects"))


def stream_latest_conditions(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Keep the latest observation per place while readings arrive, in any order.

    The per-place maximum of (api_timestamp, processed_at, job_id, ...) is Spark's streaming
    aggregation state in the checkpoint, so a late, older reading never replaces a newer one.
    Each trigger rewrites the small per-place result table.
    """
    s = file_stream(spark, source, schemas.OBSERVATION_SCHEMA, max_files).where(F.col("api_timestamp").isNotNull())
    payload = [c for c in LATEST_CONDITION_COLUMNS if c != "location_name"]
    order = ["api_timestamp", "processed_at", "job_id"] + [c for c in payload if c not in ("api_timestamp", "job_id")]
    agg = s.groupBy("location_name").agg(F.max(F.struct(*order)).alias("m"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("location_name", *[F.col(f"m.{c}").alias(c) for c in payload]).write.mode("overwrite").parquet(target)

    run_available(agg, checkpoint, handle, mode="complete")


def stream_condition_counts_hourly(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Readings per hourly event-time window and condition; late rows are always counted.

    No watermark is set, so no window is ever closed: state is one count per (hour,
    condition), which the calendar bounds.
    """
    s = file_stream(spark, source, schemas.OBSERVATION_SCHEMA, max_files).where(F.col("api_timestamp").isNotNull())
    agg = s.groupBy(F.window("api_timestamp", "1 hour"), "weather_main").agg(F.count(F.lit(1)).alias("readings"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("window.start").alias("window_start"), "weather_main", "readings").write.mode(
            "overwrite"
        ).parquet(target)

    run_available(agg, checkpoint, handle, mode="complete")


def stream_storm_episodes(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, max_files: int | None = None, pause_hours: int = 3
) -> None:
    """Keep the thunderstorm episodes of each place up to date while readings arrive, in any order.

    An episode ends when ``pause_hours`` pass without a storm reading. Episodes are session windows in
    Spark's streaming state. Without a watermark none is ever closed, so a late reading extends an
    episode or joins two; the state grows with the number of episodes, not of readings. Each
    trigger switches the store's ``storm_episodes`` to a new version, so readers never see half of one.
    """
    storms = file_stream(spark, source, schemas.OBSERVATION_SCHEMA, max_files).where(
        F.col("weather_id").between(200, 299) & F.col("api_timestamp").isNotNull()
    )
    # Two windows that touch are joined, but a pause of exactly this length ends an episode.
    within = F.session_window("api_timestamp", f"{pause_hours * 3600 * 1000 - 1} milliseconds 999 microseconds")
    episodes = storms.groupBy("location_name", within).agg(
        F.min("api_timestamp").alias("episode_start"), F.max("api_timestamp").alias("episode_end"),
        F.count(F.lit(1)).alias("readings"), F.max("wind_gust").alias("max_gust"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace("storm_episodes", batch.drop("session_window"))

    run_available(episodes, checkpoint, handle, mode="complete")


STATUS_LOG_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("status", T.StringType()),
])


def stream_job_status(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Track each job's current stage while ledger rows arrive in any order.

    Streaming aggregation keeps each job's largest (seq, status) in the checkpoint and emits
    only jobs whose stage changed; those changes are logged per batch under ``target``.
    """
    s = file_stream(spark, source, schemas.LEDGER_SCHEMA, max_files)
    agg = s.groupBy("job_id").agg(F.max(F.struct("seq", "status")).alias("m"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("job_id", F.col("m.seq").alias("seq"), F.col("m.status").alias("status")), target, batch_id)

    run_available(agg, checkpoint, handle, mode="update")


def job_status_counts(spark: SparkSession, target: str) -> DataFrame:
    """Jobs per current stage from the change log of :func:`stream_job_status`."""
    log = read_batches(spark, target, STATUS_LOG_SCHEMA)
    latest = latest_per_key(log, ["job_id"], ["seq"], ["status"])
    return latest.groupBy("status").agg(F.count(F.lit(1)).alias("jobs"))


COLLECTED_LOG_SCHEMA = T.StructType(
    [T.StructField("fetched_at", T.TimestampNTZType())]
    + [T.StructField(n, t) for n, t in schemas.COLLECTED_FIELDS]
)


def stream_collect(
    spark: SparkSession, source: str, target: str, checkpoint: str, processed_at: str, max_files: int | None = None
) -> None:
    """Flatten fetch results as they arrive.

    Usable replies are logged under ``target`` as staging records with their fetch time;
    failures are kept as rows, with their reason, under ``<target>_failed``. The store after
    any number of batches and restarts is :func:`collected_store`, where the latest fetch per
    job wins whatever order the results arrived in.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = X.classify_responses(batch, processed_at).persist()
        usable = classified.where(F.col("usable")).select("fetched_at", *schemas.COLLECTED_COLUMNS)
        write_batch(usable, target, batch_id)
        write_batch(X.failed_fetches(classified), f"{target}_failed", batch_id)
        classified.unpersist()

    run_available(file_stream(spark, source, schemas.RESPONSE_SCHEMA, max_files), checkpoint, handle)


def collected_store(spark: SparkSession, staged: DataFrame, target: str) -> DataFrame:
    """The staging store after every response logged so far: the latest fetch per job wins."""
    log = read_batches(spark, target, COLLECTED_LOG_SCHEMA)
    winners = K.pick_winners(log, "job_id", ["fetched_at", "worker_id", "raw_response"]).drop("fetched_at")
    store = staged.select(*schemas.STAGED_COLUMNS)
    return K.apply_upsert(store, winners, "job_id", schemas.COLLECTED_COLUMNS, insert=True)
