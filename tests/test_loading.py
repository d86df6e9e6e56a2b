"""Append-once loads, keyed merges, export runs and stream restarts on a private store."""

import os

from pyspark.sql import functions as F
from stratus.operators import lake as LK
from stratus.session import fresh_work_dir
from stratus.sources import tables as T
from stratus.streaming import jobs as S


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet folders under ``folder`` (arrival waves)."""
    waves = df.withColumn("__w", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        p = f"{folder}/wave={i}"
        waves.where(F.col("__w") == i).drop("__w").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_ingest_stream_survives_restarts(spark, small):
    work = fresh_work_dir(spark, "t-ingest")
    lake = T.lake_rows(spark, small)
    split_into_files(spark, lake, f"{work}/staging", 3)
    src = f"{work}/src"
    os.makedirs(src.replace("file:", ""), exist_ok=True)
    for i in range(3):
        os.rename(f"{work}/staging/wave={i}".replace("file:", ""), f"{src}/wave={i}".replace("file:", ""))
        S.ingest_stream(spark, src + "/*", f"{work}/out", f"{work}/ckpt", max_files=1)
    S.ingest_stream(spark, src + "/*", f"{work}/out", f"{work}/ckpt")  # a restart with nothing new
    got = sorted(map(tuple, S.read_ingested(spark, f"{work}/out").collect()), key=str)
    good, bad = LK.accepted_and_rejected(lake)
    assert got == sorted(map(tuple, good.collect()), key=str)
    rejected = S.ingest_reject_counts(spark, f"{work}/out").agg(F.sum("rows")).first()[0] or 0
    assert rejected == bad.count()


def test_stream_job_status_ignores_arrival_order(spark, small):
    work = fresh_work_dir(spark, "t-status")
    led = T.ledger(spark, small)
    split_into_files(spark, led.orderBy(F.desc("seq")), f"{work}/src", 4)
    S.stream_job_status(spark, f"{work}/src/*", f"{work}/changes", f"{work}/ckpt", max_files=1)
    got = {r.status: r.jobs for r in S.job_status_counts(spark, f"{work}/changes").collect()}
    from stratus.operators.ledger import job_status

    want = {r.status: r.n for r in job_status(led).groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_live_views_survive_restarts_and_late_rows(spark, small):
    from stratus.operators.warehouse import latest_conditions

    work = fresh_work_dir(spark, "t-live")
    r = T.readings(spark, small)
    split_into_files(spark, r.orderBy(F.desc("api_timestamp")), f"{work}/src", 3)
    for _ in range(2):
        S.stream_latest_conditions(spark, f"{work}/src/*", f"{work}/latest", f"{work}/ckpt1", max_files=1)
        S.stream_condition_counts_hourly(spark, f"{work}/src/*", f"{work}/hourly", f"{work}/ckpt2", max_files=1)
    got = sorted(map(tuple, spark.read.parquet(f"{work}/latest").collect()), key=str)
    assert got == sorted(map(tuple, latest_conditions(r).collect()), key=str)
    hourly = {(x.window_start, x.weather_main): x.readings for x in spark.read.parquet(f"{work}/hourly").collect()}
    assert sum(hourly.values()) == r.where(F.col("api_timestamp").isNotNull()).count()
