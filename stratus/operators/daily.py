"""The daily report: per-place summaries, ranking, condition mix, data check and insights.

All four report queries start from the same day slice; the slice is a range predicate on
``api_timestamp`` that Parquet pushes into the scan. Observation time decides the day, never
the export partition, because rows are exported days after they are observed.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.ranking import with_position
from stratus.functions.stats import exact_mean, exact_sum, mean_from
from stratus.functions.time import date_lit, ntz

log = logging.getLogger(__name__)


def _day_bounds(day: str | _dt.date) -> tuple[str, str]:
    d = _dt.date.fromisoformat(str(day))
    return f"{d} 00:00:00", f"{d + _dt.timedelta(days=1)} 00:00:00"


def filter_day(df: DataFrame, day: str | _dt.date, ts: str = "api_timestamp") -> DataFrame:
    """Rows whose ``ts`` falls on UTC date ``day``; NULL timestamps drop out."""
    lo, hi = _day_bounds(day)
    return df.where((F.col(ts) >= ntz(lo)) & (F.col(ts) < ntz(hi)))


def daily_summary(readings: DataFrame, day: str) -> DataFrame:
    """Per place and condition on ``day``: temperature mean/min/max, mean humidity, count."""
    d = filter_day(readings, day)
    out = d.groupBy("location_name", "weather_main").agg(
        exact_mean(F.col("temperature")).alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        exact_mean(F.col("humidity")).alias("avg_humidity"),
        F.count(F.lit(1)).alias("data_points"),
    )
    return out.select(
        "location_name",
        date_lit(str(day)).alias("weather_date"),
        "avg_temp", "min_temp", "max_temp", "avg_humidity",
        F.col("weather_main").alias("weather_condition"),
        "data_points",
    ).orderBy(F.col("location_name").asc_nulls_last(), F.col("weather_condition").asc_nulls_last())


def location_means(day_rows: DataFrame) -> DataFrame:
    """Per place: exact mean temperature and row count."""
    return day_rows.groupBy("location_name").agg(
        exact_sum(F.col("temperature")).alias("t_sum"),
        F.count("temperature").alias("t_n"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("avg_temp", mean_from(F.col("t_sum"), F.col("t_n")))


def location_ranking(readings: DataFrame, day: str) -> DataFrame:
    """Places of ``day`` ranked by mean temperature, warmest first; NULL means last by name."""
    means = location_means(filter_day(readings, day)).select("location_name", "avg_temp")
    order = [
        F.col("avg_temp").desc_nulls_last(),
        F.col("location_name").asc_nulls_last(),
    ]
    ranked = with_position(means, order, "rank")
    return ranked.select("rank", "location_name", "avg_temp")


def condition_frequency(readings: DataFrame, day: str) -> DataFrame:
    """Readings per main condition on ``day``, most frequent first, NULL a group of its own."""
    return (
        filter_day(readings, day)
        .groupBy("weather_main")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col("weather_main").asc_nulls_last())
    )


def quality_summary(readings: DataFrame, day: str) -> DataFrame:
    """One row: readings of the day, distinct places, mean temperature over readings."""
    return filter_day(readings, day).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("location_name").alias("locations"),
        exact_mean(F.col("temperature")).alias("global_avg_temp"),
    )


def extremes(means: Column, name: Column) -> tuple[Column, Column]:
    """Aggregates picking the hottest and coldest (mean, name); ties to the smaller name."""
    hot = F.min(F.when(means.isNotNull(), F.struct((-means).alias("neg"), name.alias("name"))))
    cold = F.min(F.when(means.isNotNull(), F.struct(means.alias("m"), name.alias("name"))))
    return hot, cold


def daily_insights(readings: DataFrame, day: str) -> DataFrame:
    """One-row daily report: extremes, counts, global mean and number of conditions.

    Place-level and condition-level rows are unioned and reduced by one global aggregate, so
    the report costs two small shuffles and never sorts the day to pick two rows.
    """
    d = filter_day(readings, day)
    per_loc = location_means(d).select(
        F.lit("loc").alias("kind"), "location_name", "avg_temp", "t_sum", "t_n", "rows",
        F.lit(None).cast("string").alias("cond"), F.lit(None).cast("int").alias("cond_null"),
    )
    per_cond = d.groupBy("weather_main").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("cond").alias("kind"), F.lit(None).cast("string").alias("location_name"),
        F.lit(None).cast("double").alias("avg_temp"), F.lit(None).cast("decimal(38,6)").alias("t_sum"),
        F.lit(None).cast("bigint").alias("t_n"), F.lit(None).cast("bigint").alias("rows"),
        F.col("weather_main").alias("cond"),
        F.when(F.col("weather_main").isNull(), 1).otherwise(0).alias("cond_null"),
    )
    both = per_loc.unionByName(per_cond)
    hot, cold = extremes(F.col("avg_temp"), F.col("location_name"))
    agg = both.agg(
        hot.alias("hot"), cold.alias("cold"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_readings"),
        F.count("location_name").alias("total_locations"),
        mean_from(F.sum("t_sum"), F.sum("t_n")).alias("global_avg_temp"),
        (F.count_distinct("cond") + F.coalesce(F.max("cond_null"), F.lit(0))).alias("weather_conditions"),
    )
    return agg.select(
        date_lit(str(day)).alias("report_date"),
        F.col("hot.name").alias("hottest_location"),
        (-F.col("hot.neg")).alias("hottest_temp"),
        F.col("cold.name").alias("coldest_location"),
        F.col("cold.m").alias("coldest_temp"),
        F.col("total_readings").cast("bigint").alias("total_readings"),
        F.col("total_locations").cast("bigint").alias("total_locations"),
        "global_avg_temp",
        F.col("weather_conditions").cast("bigint").alias("weather_conditions"),
    )


def insight_report_lines(insights: DataFrame) -> DataFrame:
    """The report as text lines, temperatures with one decimal (half-even rounding)."""
    def one(c: str) -> Column:
        return F.coalesce(F.format_number(F.bround(F.col(c), 1), 1), F.lit("n/a"))

    return insights.select(
        F.explode(
            F.array(
                F.format_string("Weather report for %s", F.col("report_date").cast("string")),
                F.format_string("Hottest: %s (%s C)", F.coalesce("hottest_location", F.lit("n/a")), one("hottest_temp")),
                F.format_string("Coldest: %s (%s C)", F.coalesce("coldest_location", F.lit("n/a")), one("coldest_temp")),
                F.format_string(
                    "Readings: %d from %d locations, mean %s C, %d conditions",
                    "total_readings", "total_locations", one("global_avg_temp"), "weather_conditions",
                ),
            )
        ).alias("line")
    )


def log_insight_report(insights: DataFrame) -> DataFrame:
    """Log the one-row report as text and return ``insights`` unchanged."""
    for row in insight_report_lines(insights).collect():
        log.info(row.line)
    return insights
