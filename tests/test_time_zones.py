"""Results do not depend on the session time zone: every time is UTC wall-clock TIMESTAMP_NTZ."""

import pytest

from stratus.plans import monitoring, operations, reports
from stratus.sources.lake import read_lake

QUERIES = [
    reports.daily_summary, reports.daily_extremes_all_days, reports.seasonal_profile, reports.stale_readings,
    reports.hourly_coverage, reports.outage_periods,
    monitoring.gauge_history, monitoring.gauge_hourly_rollup, operations.backlog_history, operations.end_to_end_latency,
]


@pytest.fixture
def zone(spark):
    def set_zone(z):
        spark.conf.set("spark.sql.session.timeZone", z)
    yield set_zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_any_session_zone(spark, small, zone, query):
    zone("UTC")
    utc = sorted(map(tuple, query(spark, small).collect()), key=str)
    zone("Asia/Kathmandu")
    other = sorted(map(tuple, query(spark, small).collect()), key=str)
    assert utc == other


def test_lake_file_times_are_utc(spark, small, zone):
    from stratus.session import fresh_work_dir
    from stratus.sources import tables as T

    path = fresh_work_dir(spark, "t-zone-lake")
    T.lake_rows(spark, small).drop("file_path", "file_size", "file_modification_time").limit(5).write.partitionBy(
        "year", "month", "day").parquet(path)
    zone("UTC")
    a = [r.file_modification_time for r in read_lake(spark, path).collect()]
    zone("America/Los_Angeles")
    b = [r.file_modification_time for r in read_lake(spark, path).collect()]
    assert a == b


def test_epoch_arithmetic_inside_a_daylight_saving_gap(spark, zone):
    from stratus.functions.time import epoch_seconds, ntz, seconds_between

    zone("America/Los_Angeles")  # 2025-03-09 02:30 does not exist on that wall clock
    r = spark.range(1).select(
        epoch_seconds(ntz("2025-03-09 02:30:00")).alias("e"),
        seconds_between(ntz("2025-03-09 02:30:00.25"), ntz("2025-03-09 01:30:00")).alias("d"),
        epoch_seconds(ntz("1969-12-31 23:59:59")).alias("neg"),
    ).first()
    assert (r.e, r.d, r.neg) == (1741487400, 3600.25, -1)
