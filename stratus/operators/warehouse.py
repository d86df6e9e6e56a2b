"""Views over the warehouse table: deduplication, audits, star-schema dimensions, coverage
and data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.geo import haversine_km
from stratus.functions.keyed import latest_per_key
from stratus.functions.ranking import with_position
from stratus.functions.time import epoch_seconds, job_hour, ntz, seconds_between
from stratus.operators.transform import with_parsed_reply

LATEST_CONDITION_COLUMNS = ["location_name", "api_timestamp", "job_id", "temperature", "humidity", "weather_main", "wind_speed"]


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per job key: latest ``processed_at`` (NULL oldest), then larger ``raw_response``."""
    out = latest_per_key(readings, ["job_id"], ["processed_at", "raw_response"], schemas.OBSERVATION_COLUMNS)
    return out.select(*schemas.OBSERVATION_COLUMNS)


def duplicate_readings_audit(readings: DataFrame) -> DataFrame:
    """Job keys with more than one row: rows, distinct versions and exact copies.

    Repeated keys are found from the keys alone; only their rows are compared in full.
    """
    repeated = readings.groupBy("job_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    versions = readings.join(repeated.select("job_id"), "job_id", "left_semi").select(*schemas.OBSERVATION_COLUMNS).distinct()
    per_key = versions.groupBy("job_id").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(per_key, "job_id").select(
        "job_id", "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_copies")
    )


def latest_conditions(readings: DataFrame) -> DataFrame:
    """The most recent observation per place (ties: later processed_at, then larger job_id)."""
    obs = readings.where(F.col("api_timestamp").isNotNull())
    out = latest_per_key(
        obs, ["location_name"], ["api_timestamp", "processed_at", "job_id"], LATEST_CONDITION_COLUMNS
    )
    return out.select(*LATEST_CONDITION_COLUMNS)


def field_completeness(readings: DataFrame) -> DataFrame:
    """NULL count and share for every warehouse column, from one pass over the table."""
    cols = [c for c in readings.columns]
    counts = readings.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("__total", f"stack({len(cols)}, {pairs}) as (column_name, null_count)")
    return long.select(
        "column_name",
        F.col("null_count").cast("bigint"),
        F.col("__total").cast("bigint").alias("total_rows"),
        F.try_divide(F.col("null_count").cast("double"), F.col("__total").cast("double")).alias("null_share"),
    )


def stale_readings(readings: DataFrame, max_lag_hours: float = 1.0) -> DataFrame:
    """Readings observed more than ``max_lag_hours`` before their job's collection hour."""
    jh = job_hour("job_id")
    lag = seconds_between(F.col("job_hour"), F.col("api_timestamp")) / F.lit(3600.0)
    return (
        readings.withColumn("job_hour", jh)
        .where(F.col("job_hour").isNotNull() & F.col("api_timestamp").isNotNull())
        .where(F.col("api_timestamp") < F.col("job_hour") - F.expr(f"INTERVAL {int(max_lag_hours * 3600)} SECONDS"))
        .select("job_id", "location_name", "job_hour", "api_timestamp", lag.alias("lag_hours"))
    )


def coordinate_drift(readings: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Readings whose returned coordinates lie more than ``max_km`` from the requested place."""
    need = ["latitude", "longitude", "coord_lat", "coord_lon"]
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("coord_lat"), F.col("coord_lon"))
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return readings.where(cond).select("job_id", "location_name", d.alias("distance_km")).where(
        F.col("distance_km") > max_km
    )


def dim_location(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per listed (name, lat, lon) with a dense key and the smallest reported country."""
    places = locations.select(F.col("name").alias("location_name"), "lat", "lon").distinct()
    countries = readings.where(F.col("country").isNotNull()).groupBy(
        "location_name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    ).agg(F.min("country").alias("country"))
    keyed = with_position(
        places, [F.col("location_name"), F.col("lat"), F.col("lon")], "location_key"
    )
    return keyed.join(countries, ["location_name", "lat", "lon"], "left").select(
        "location_key", "location_name", "lat", "lon", "country"
    )


def condition_category(weather_id):
    return (
        F.when(weather_id.between(200, 299), "thunderstorm")
        .when(weather_id.between(300, 399), "drizzle")
        .when(weather_id.between(500, 599), "rain")
        .when(weather_id.between(600, 699), "snow")
        .when(weather_id.between(700, 799), "atmosphere")
        .when(weather_id == 800, "clear")
        .when(weather_id.between(801, 899), "clouds")
        .otherwise("other")
    )


def _mode(df: DataFrame, key: str, col: str) -> DataFrame:
    counts = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy(key).agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col(col).alias("v"))).alias("m")
    ).select(key, F.col("m.v").alias(col))


def dim_weather_condition(readings: DataFrame) -> DataFrame:
    """Each condition code with its most frequent name and description, and its category."""
    coded = readings.where(F.col("weather_id").isNotNull())
    ids = coded.select("weather_id").distinct()
    out = ids.join(_mode(coded, "weather_id", "weather_main"), "weather_id", "left").join(
        _mode(coded, "weather_id", "weather_description"), "weather_id", "left"
    )
    return out.select(
        "weather_id", "weather_main", "weather_description", condition_category(F.col("weather_id")).alias("category")
    )


def fact_weather_readings(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicated readings with an observation time, keyed to the place and date dimensions."""
    facts = dedupe_readings(readings).where(F.col("api_timestamp").isNotNull())
    dim = dim_location(locations, readings).select(
        "location_key", F.col("location_name"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
    )
    return facts.join(dim, ["location_name", "latitude", "longitude"], "left").select(
        "job_id", "location_key", F.to_date("api_timestamp").alias("date"), "weather_id", "api_timestamp",
        "temperature", "humidity", "pressure", "wind_speed",
    )


def _listed_names(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("name").alias("location_name")).distinct()


def hourly_coverage(locations: DataFrame, readings: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per listed place and day of the span: collection hours with and without a reading."""
    grid = _listed_names(locations).select(
        "location_name",
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"),
    )
    hours = readings.select("location_name", job_hour("job_id").alias("h")).where(F.col("h").isNotNull())
    covered = hours.groupBy("location_name", F.to_date("h").alias("day")).agg(
        F.count_distinct("h").alias("hours_covered")
    )
    out = grid.join(covered, ["location_name", "day"], "left").withColumn(
        "hours_covered", F.coalesce(F.col("hours_covered"), F.lit(0)).cast("bigint")
    )
    return out.select("location_name", "day", "hours_covered", (F.lit(24) - F.col("hours_covered")).cast("bigint").alias("hours_missing"))


def outage_periods(
    locations: DataFrame, readings: DataFrame, first_hour: str, hours: int, min_hours: int = 6
) -> DataFrame:
    """Maximal runs of at least ``min_hours`` collection hours without a reading, per place.

    Present hours are distinct per place (at most ``hours`` rows each), bracketed by two
    sentinels, and each run is the space between neighbouring present hours.
    """
    start = ntz(first_hour)
    names = _listed_names(locations)
    idx = ((epoch_seconds(job_hour("job_id")) - epoch_seconds(start)) / 3600).cast("bigint")
    present = (
        readings.select("location_name", idx.alias("h"))
        .where(F.col("h").between(0, hours - 1))
        .join(names, "location_name", "left_semi")
        .distinct()
    )
    sentinels = names.select("location_name", F.explode(F.array(F.lit(-1).cast("bigint"), F.lit(hours).cast("bigint"))).alias("h"))
    marks = present.unionByName(sentinels)
    w = Window.partitionBy("location_name").orderBy("h")
    gaps = marks.withColumn("nh", F.lead("h").over(w)).where(F.col("nh").isNotNull()).withColumn(
        "hours", F.col("nh") - F.col("h") - 1
    ).where(F.col("hours") >= min_hours)
    return gaps.select(
        "location_name",
        F.timestamp_add("HOUR", F.col("h") + 1, start).alias("gap_start"),
        F.timestamp_add("HOUR", F.col("nh"), start).alias("gap_end"),
        F.col("hours").cast("bigint"),
    )


def staging_warehouse_reconciliation(staged: DataFrame, readings: DataFrame) -> DataFrame:
    """Per job key of either table: rows in each and whether it is in both or only one."""
    s = staged.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    r = readings.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.count(F.lit(1)).alias("warehouse_rows"))
    j = s.join(r, "job_id", "full_outer")
    sr = F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint")
    wr = F.coalesce(F.col("warehouse_rows"), F.lit(0)).cast("bigint")
    state = F.when((sr > 0) & (wr > 0), "both").when(sr > 0, "staging_only").otherwise("warehouse_only")
    return j.select("job_id", sr.alias("staged_rows"), wr.alias("warehouse_rows"), state.alias("state"))


def table_counts(spark, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row count per named table; a table given as None (absent) counts 0."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("row_count")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_rain_last_hour(readings: DataFrame) -> DataFrame:
    """Readings with ``rain_1h``, the ``rain.1h`` amount of the stored reply; NULL when absent or not JSON."""
    amount = F.try_variant_get("__v", "$.rain['1h']", "string").try_cast("double")
    return with_parsed_reply(readings, "raw_response").withColumn("rain_1h", amount).drop("__v")


def dim_date(readings: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest observation, with week, month and (northern) season."""
    span = readings.agg(F.to_date(F.min("api_timestamp")).alias("first"), F.to_date(F.max("api_timestamp")).alias("last"))
    days = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date"))
    seasons = F.array(*[F.lit(s) for s in ("winter", "spring", "summer", "autumn")])
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day_of_month"),
        (F.weekday("date") + 1).alias("day_of_week"), F.date_part(F.lit("YEAROFWEEK"), "date").alias("iso_year"),
        F.weekofyear("date").alias("iso_week"), F.get(seasons, F.floor(F.month("date") % 12 / 3).cast("int")).alias("season"),
    )
