"""Report fixtures, approximate statistics, the forecast's quality law and place comparison."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import daily
from stratus.sources.tables import readings


def make_readings(spark, rows):
    """rows: (location, api_timestamp, temperature, weather_main, humidity)."""
    full = []
    for i, (loc, ts, temp, cond, hum) in enumerate(rows):
        r = {c: None for c in schemas.OBSERVATION_COLUMNS}
        r.update(job_id=f"j{i}", location_name=loc, api_timestamp=ts, temperature=temp, weather_main=cond, humidity=hum)
        full.append(tuple(r[c] for c in schemas.OBSERVATION_COLUMNS))
    return spark.createDataFrame(full, schemas.OBSERVATION_SCHEMA)


def sample_day(spark):
    """The sample report's day: Madrid 28.5, Stockholm 12.3, five places at 20.0 (values made up)."""
    t = dt.datetime(2025, 6, 15, 12)
    rows = [("Madrid", t, 28.5, "Clear", 30)] * 3 + [("Stockholm", t, 12.3, "Rain", 80)] * 2
    rows += [("Stockholm", t, 12.3, "Clouds", 70)]
    others = ["Berlin", "Paris", "Rome", "Vienna", "Oslo"]
    conds = ["Clear"] * 12 + ["Clouds"] * 7
    rows += [(others[i % 5], t, 20.0, conds[i], 50) for i in range(19)]
    rows += [("Lisbon", dt.datetime(2025, 6, 16, 1), 40.0, "Clear", 10), ("Nowhere", None, 99.0, "Clear", 1)]
    return make_readings(spark, rows)


def test_sample_report_values(spark):
    r = daily.daily_insights(sample_day(spark), "2025-06-15").first()
    assert (r.hottest_location, r.coldest_location) == ("Madrid", "Stockholm")
    assert math.isclose(r.hottest_temp, 28.5) and math.isclose(r.coldest_temp, 12.3)
    assert (r.total_readings, r.total_locations, r.weather_conditions) == (25, 7, 3)
    assert abs(r.global_avg_temp - 20.096) < 1e-12
    lines = [x.line for x in daily.insight_report_lines(daily.daily_insights(sample_day(spark), "2025-06-15")).collect()]
    assert any("Madrid (28.5 C)" in x for x in lines) and any("mean 20.1 C" in x for x in lines)


def test_daily_summary_splits_conditions_and_ranks_without_gaps(spark):
    df = sample_day(spark)
    s = daily.daily_summary(df, "2025-06-15").where(F.col("location_name") == "Stockholm").collect()
    assert sorted((r.weather_condition, r.data_points) for r in s) == [("Clouds", 1), ("Rain", 2)]
    ranks = daily.location_ranking(df, "2025-06-15").orderBy("rank").collect()
    assert [r.rank for r in ranks] == list(range(1, 8)) and ranks[0].location_name == "Madrid"
    assert [r.location_name for r in ranks[1:6]] == sorted(["Berlin", "Paris", "Rome", "Vienna", "Oslo"])


def test_empty_day_and_null_means(spark):
    df = sample_day(spark)
    q = daily.quality_summary(df, "2025-01-01").first()
    assert (q.total_records, q.locations, q.global_avg_temp) == (0, 0, None)
    e = daily.daily_insights(df, "2025-01-01").first()
    assert (e.total_readings, e.total_locations, e.weather_conditions, e.hottest_location) == (0, 0, 0, None)
    t = dt.datetime(2025, 6, 20, 5)
    nulls = make_readings(spark, [("A", t, None, None, None), ("B", t, 5.0, "Clear", 1), ("C", t, 5.0, None, 2)])
    r = daily.daily_insights(nulls, "2025-06-20").first()
    assert r.hottest_location == "B" and r.coldest_location == "B" and r.weather_conditions == 2
    rank = daily.location_ranking(nulls, "2025-06-20").orderBy("rank").collect()
    assert [(x.location_name, x.avg_temp) for x in rank] == [("B", 5.0), ("C", 5.0), ("A", None)]
