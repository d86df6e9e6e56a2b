"""Collection: planning jobs, fetching replies, and collection-run statistics."""

from __future__ import annotations

import datetime as _dt
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas
from stratus.functions.time import ntz
from stratus.operators.transform import with_reply_status

def plan_jobs(locations: DataFrame, run_hours: Sequence[str | _dt.datetime]) -> DataFrame:
    """One job per location row and run hour, keyed ``yyyyMMdd_HH`` + ``_`` + name.

    The hours are a short parameter list, expanded per row, so no join is needed.
    """
    hours = F.array(*[ntz(str(h)) for h in run_hours])
    jobs = locations.select("name", "lat", "lon", F.explode(hours).alias("exec_time"))
    return jobs.select(
        F.concat(F.date_format("exec_time", "yyyyMMdd_HH"), F.lit("_"), F.col("name")).alias("job_id"),
        F.col("name").alias("location_name"),
        F.col("lat").cast("double"),
        F.col("lon").cast("double"),
        "exec_time",
    )


def hours_of_day(day: str) -> list[str]:
    d = _dt.datetime.fromisoformat(day)
    return [str(d + _dt.timedelta(hours=h)) for h in range(24)]


class HttpFetcher:
    """Fetch current weather for a job over HTTP from ``endpoint`` (a current-weather URL taking
    ``lat``, ``lon``, ``appid`` and ``units``); the API key never appears in errors."""

    def __init__(self, api_key: str, endpoint: str, units: str = "metric"):
        self.api_key = api_key
        self.endpoint = endpoint
        self.units = units

    def __call__(self, job: dict, timeout: float) -> str:
        query = urllib.parse.urlencode({"lat": job["lat"], "lon": job["lon"], "appid": self.api_key, "units": self.units})
        try:
            with urllib.request.urlopen(f"{self.endpoint}?{query}", timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except Exception as exc:
            raise RuntimeError(f"{type(exc).__name__}: {str(exc).replace(self.api_key, '***')}") from None


FETCH_SCHEMA = T.StructType(
    list(schemas.JOB_SCHEMA.fields)
    + [
        T.StructField("worker_id", T.IntegerType(), True),
        T.StructField("attempts", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _fetch_partitions(fetch: Callable[[dict, float], str], attempts: int, delay: float, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        worker = ctx.partitionId() if ctx else 0
        for batch in batches:
            out = []
            for job in batch.to_dict("records"):
                body, error, used = None, None, 0
                for used in range(1, attempts + 1):
                    try:
                        body, error = fetch(job, timeout), None
                        break
                    except Exception as exc:
                        error = str(exc) or type(exc).__name__
                        if used < attempts and delay > 0:
                            time.sleep(delay)
                stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                out.append({**job, "worker_id": worker, "attempts": used, "fetched_at": stamp, "body": body, "error": error})
            yield pd.DataFrame(out, columns=FETCH_SCHEMA.fieldNames())

    return run


def fetch_observations(
    jobs: DataFrame,
    fetch: Callable[[dict, float], str],
    attempts: int = 3,
    delay: float = 2.0,
    timeout: float = 30.0,
    workers: int | None = None,
) -> DataFrame:
    """One request per job with ``attempts`` tries and a fixed ``delay`` between them.

    ``workers`` partitions bound the number of concurrent requests; each partition is one
    worker. A job that fails every attempt becomes a row with its error text and NULL body.
    Persist the result before using it twice: recomputing would repeat the requests.
    """
    src = jobs.select(*schemas.JOB_SCHEMA.fieldNames())
    if workers:
        src = src.repartition(workers)
    return src.mapInPandas(_fetch_partitions(fetch, attempts, delay, timeout), FETCH_SCHEMA)


def collection_stats(responses: DataFrame) -> DataFrame:
    """Processed, failed and queued counts per worker, plus a total row (worker_id NULL)."""
    return collection_stats_of(with_reply_status(responses))


def collection_stats_of(status: DataFrame) -> DataFrame:
    """:func:`collection_stats` from a frame that already has ``usable`` per fetch."""
    per_worker = status.groupBy("worker_id").agg(
        F.count_if(F.col("usable")).alias("processed"),
        F.count_if(~F.col("usable")).alias("failed"),
        F.count_distinct(F.when(F.col("usable"), F.col("job_id"))).alias("queued"),
    )
    total = per_worker.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("processed", "failed", "queued")]
    ).select(F.lit(None).cast("int").alias("worker_id"), "processed", "failed", "queued")
    out = per_worker.select(F.col("worker_id").cast("int"), "processed", "failed", "queued").unionByName(total)
    return out.select("worker_id", *[F.col(c).cast("bigint") for c in ("processed", "failed", "queued")])


def error_class(error, usable):
    return F.when(error.isNotNull(), F.trim(F.substring_index(error, ":", 1))).when(~usable, F.lit("bad_reply"))


def failed_fetch_report(responses: DataFrame) -> DataFrame:
    """Per place and failure class: failures, the place's rows and the failure rate."""
    r = with_reply_status(responses).withColumn("error_class", error_class(F.col("error"), F.col("usable")))
    counts = r.groupBy("location_name", "error_class").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("location_name")
    out = counts.withColumn("location_rows", F.sum("n").over(w)).where(F.col("error_class").isNotNull())
    return out.select(
        "location_name", "error_class", F.col("n").cast("bigint").alias("failures"),
        F.col("location_rows").cast("bigint"), (F.col("n") / F.col("location_rows")).alias("failure_rate"),
    )


def retry_distribution(responses: DataFrame) -> DataFrame:
    """Per collection day and attempt count: fetches and how many gave a usable reply."""
    r = with_reply_status(responses)
    return r.groupBy(F.to_date("exec_time").alias("day"), F.col("attempts").cast("int").alias("attempts")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("usable")).alias("usable")
    )


def quarantine_trend_daily(responses: DataFrame) -> DataFrame:
    """Per UTC fetch day and failure reason: unusable replies, all fetches of the day, and share."""
    r = with_reply_status(responses).withColumn("day", F.to_date("fetched_at"))
    counts = r.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("day")
    out = counts.withColumn("fetches", F.sum("n").over(w)).where(F.col("reason").isNotNull())
    return out.select(
        "day", "reason", F.col("n").cast("bigint").alias("failures"), F.col("fetches").cast("bigint"),
        (F.col("n") / F.col("fetches")).alias("share"),
    )
