"""Report, history and warehouse-view queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas
from stratus.operators import daily, history, warehouse
from stratus.plans.defaults import (
    FORECAST_END, FORECAST_START, REPORT_DAY, SPAN_FIRST_DAY, SPAN_FIRST_HOUR, SPAN_HOURS, SPAN_LAST_DAY,
)
from stratus.sources.tables import locations, readings, staged


def _mean(col: str) -> str:
    """Exact mean in SQL: decimal sum over the count of non-NULL values."""
    return f"(CAST(SUM(CAST({col} AS DECIMAL(30,12))) AS DOUBLE) / COUNT({col}))"


_DAY = "api_timestamp >= TIMESTAMP '2025-04-15 00:00:00' AND api_timestamp < TIMESTAMP '2025-04-16 00:00:00'"
_JOB_HOUR = (
    "CASE WHEN regexp_matches(substr(job_id, 1, 11), '^[0-9]{8}_[0-9]{2}$') "
    "THEN try_strptime(substr(job_id, 1, 11), '%Y%m%d_%H') END"
)


def daily_summary(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """Per place and condition for one UTC day: temperature mean, min and max, mean humidity, readings."""
    return daily.daily_summary(readings(spark, root), day)


DAILY_SUMMARY_SQL = f"""
SELECT location_name, DATE '2025-04-15' AS weather_date, {_mean('temperature')} AS avg_temp,
       MIN(temperature) AS min_temp, MAX(temperature) AS max_temp, {_mean('humidity')} AS avg_humidity,
       weather_main AS weather_condition, COUNT(*) AS data_points
FROM readings WHERE {_DAY}
GROUP BY location_name, weather_main
ORDER BY location_name, weather_condition
"""


def location_ranking(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """Places of one UTC day ranked by mean temperature, warmest first, without gaps."""
    return daily.location_ranking(readings(spark, root), day)


LOCATION_RANKING_SQL = f"""
WITH m AS (SELECT location_name, {_mean('temperature')} AS avg_temp FROM readings WHERE {_DAY} GROUP BY location_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_temp DESC NULLS LAST, location_name ASC NULLS LAST) AS BIGINT) AS rank,
       location_name, avg_temp
FROM m
"""


def condition_frequency(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """Readings per main condition for one UTC day, most frequent first."""
    return daily.condition_frequency(readings(spark, root), day)


CONDITION_FREQUENCY_SQL = f"""
SELECT weather_main, COUNT(*) AS frequency FROM readings WHERE {_DAY}
GROUP BY weather_main ORDER BY frequency DESC, weather_main ASC NULLS LAST
"""


def quality_summary(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """One-row data check for one UTC day: readings, distinct places, mean temperature."""
    return daily.quality_summary(readings(spark, root), day)


QUALITY_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total_records, COUNT(DISTINCT location_name) AS locations, {_mean('temperature')} AS global_avg_temp
FROM readings WHERE {_DAY}
"""


def daily_insights(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """The daily report row; its text form is logged with one decimal."""
    return daily.log_insight_report(daily.daily_insights(readings(spark, root), day))


DAILY_INSIGHTS_SQL = f"""
WITH d AS (SELECT * FROM readings WHERE {_DAY}),
m AS (SELECT location_name, {_mean('temperature')} AS avg_temp FROM d GROUP BY location_name),
h AS (SELECT location_name, avg_temp FROM m WHERE avg_temp IS NOT NULL ORDER BY avg_temp DESC, location_name LIMIT 1),
c AS (SELECT location_name, avg_temp FROM m WHERE avg_temp IS NOT NULL ORDER BY avg_temp ASC, location_name LIMIT 1)
SELECT DATE '2025-04-15' AS report_date,
       (SELECT location_name FROM h) AS hottest_location, (SELECT avg_temp FROM h) AS hottest_temp,
       (SELECT location_name FROM c) AS coldest_location, (SELECT avg_temp FROM c) AS coldest_temp,
       (SELECT COUNT(*) FROM d) AS total_readings,
       (SELECT COUNT(DISTINCT location_name) FROM d) AS total_locations,
       (SELECT {_mean('temperature')} FROM d) AS global_avg_temp,
       (SELECT COUNT(DISTINCT weather_main) + COALESCE(MAX(CASE WHEN weather_main IS NULL THEN 1 ELSE 0 END), 0) FROM d)
         AS weather_conditions
"""


def wind_extremes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Strongest gust, when it blew, and mean wind per place and day, for storm monitoring."""
    return history.wind_extremes_daily(readings(spark, root))


WIND_EXTREMES_DAILY_SQL = f"""
WITH d AS (SELECT *, CAST(api_timestamp AS DATE) AS day FROM readings WHERE api_timestamp IS NOT NULL),
g AS (SELECT *, MAX(wind_gust) OVER (PARTITION BY location_name, day) AS top FROM d)
SELECT location_name, day, MAX(wind_gust) AS max_gust, MIN(api_timestamp) FILTER (WHERE wind_gust = top) AS gust_at,
       {_mean('wind_speed')} AS avg_wind_speed
FROM g GROUP BY location_name, day
"""


def daylight_hours(spark: SparkSession, root: str) -> DataFrame:
    """Daylight length per place and day from sunrise and sunset, for seasonal context."""
    return history.daylight_hours(readings(spark, root))


DAYLIGHT_HOURS_SQL = """
SELECT location_name, CAST(api_timestamp AS DATE) AS day,
       AVG(epoch_us(sunset) - epoch_us(sunrise)) FILTER (WHERE sunset > sunrise AND sunset <= sunrise + INTERVAL 24 HOUR)
         / 3600000000 AS daylight_hours
FROM readings WHERE api_timestamp IS NOT NULL GROUP BY 1, 2
"""


def daily_summary_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily place-and-condition summary for every day in the warehouse at once."""
    return history.daily_summary_all_days(readings(spark, root))


DAILY_SUMMARY_ALL_DAYS_SQL = f"""
SELECT location_name, CAST(api_timestamp AS DATE) AS weather_date, {_mean('temperature')} AS avg_temp,
       MIN(temperature) AS min_temp, MAX(temperature) AS max_temp, {_mean('humidity')} AS avg_humidity,
       weather_main AS weather_condition, COUNT(*) AS data_points
FROM readings WHERE api_timestamp IS NOT NULL
GROUP BY CAST(api_timestamp AS DATE), location_name, weather_main
"""


def daily_extremes_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Hottest and coldest place of every day by mean temperature, with the day's readings."""
    return history.daily_extremes_all_days(readings(spark, root))


DAILY_EXTREMES_ALL_DAYS_SQL = f"""
WITH m AS (SELECT CAST(api_timestamp AS DATE) AS day, location_name, {_mean('temperature')} AS avg_temp, COUNT(*) AS n
           FROM readings WHERE api_timestamp IS NOT NULL GROUP BY 1, 2),
h AS (SELECT day, location_name, avg_temp FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY avg_temp DESC, location_name) rn
      FROM m WHERE avg_temp IS NOT NULL) WHERE rn = 1),
c AS (SELECT day, location_name, avg_temp FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY avg_temp ASC, location_name) rn
      FROM m WHERE avg_temp IS NOT NULL) WHERE rn = 1),
t AS (SELECT day, SUM(n) AS readings FROM m GROUP BY day)
SELECT t.day, h.location_name AS hottest_location, h.avg_temp AS hottest_temp,
       c.location_name AS coldest_location, c.avg_temp AS coldest_temp, CAST(t.readings AS BIGINT) AS readings
FROM t LEFT JOIN h ON h.day = t.day LEFT JOIN c ON c.day = t.day
"""


def location_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per place and day: readings, temperature, humidity and wind statistics, conditions seen."""
    return history.location_daily_stats(readings(spark, root))


LOCATION_DAILY_STATS_SQL = f"""
SELECT location_name, CAST(api_timestamp AS DATE) AS day, COUNT(*) AS readings, {_mean('temperature')} AS avg_temp,
       MIN(temperature) AS min_temp, MAX(temperature) AS max_temp, {_mean('humidity')} AS avg_humidity,
       {_mean('wind_speed')} AS avg_wind_speed, MAX(wind_gust) AS max_gust, COUNT(DISTINCT weather_main) AS conditions
FROM readings WHERE api_timestamp IS NOT NULL GROUP BY 1, 2
"""


def rolling_weekly_mean(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean and trailing seven-day mean temperature per place, for trend charts."""
    return history.rolling_weekly_mean(readings(spark, root))


ROLLING_WEEKLY_MEAN_SQL = """
WITH d AS (SELECT location_name, CAST(api_timestamp AS DATE) AS day,
                  SUM(CAST(temperature AS DECIMAL(30,6))) AS s, COUNT(temperature) AS n
           FROM readings WHERE api_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT location_name, day, CAST(s AS DOUBLE) / n AS daily_mean,
       CAST(SUM(s) OVER w AS DOUBLE) / SUM(n) OVER w AS trailing_7d_mean, COUNT(*) OVER w AS trailing_days
FROM d WINDOW w AS (PARTITION BY location_name ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean temperature per place and its change from the calendar month before."""
    return history.monthly_trends(readings(spark, root))


MONTHLY_TRENDS_SQL = f"""
WITH m AS (SELECT location_name, CAST(date_trunc('month', api_timestamp) AS DATE) AS month, COUNT(*) AS readings,
                  {_mean('temperature')} AS avg_temp
           FROM readings WHERE api_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT a.location_name, a.month, a.readings, a.avg_temp, a.avg_temp - b.avg_temp AS change
FROM m a LEFT JOIN m b ON a.location_name IS NOT DISTINCT FROM b.location_name
                      AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per place by calendar month and UTC hour of day."""
    return history.seasonal_profile(readings(spark, root))


SEASONAL_PROFILE_SQL = f"""
SELECT location_name, CAST(month(api_timestamp) AS INTEGER) AS month, CAST(hour(api_timestamp) AS INTEGER) AS hour_of_day,
       COUNT(*) AS readings, {_mean('temperature')} AS avg_temp
FROM readings WHERE api_timestamp IS NOT NULL GROUP BY 1, 2, 3
"""


def condition_by_location_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly condition mix per place: readings per condition and their share."""
    return history.condition_by_location_month(readings(spark, root))


CONDITION_BY_LOCATION_MONTH_SQL = """
WITH c AS (SELECT location_name, CAST(date_trunc('month', api_timestamp) AS DATE) AS month, weather_main, COUNT(*) AS readings
           FROM readings WHERE api_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT location_name, month, weather_main, readings,
       readings / SUM(readings) OVER (PARTITION BY location_name, month) AS share
FROM c
"""


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings three or more standard deviations from their place's mean temperature."""
    return history.temperature_anomalies(readings(spark, root))


TEMPERATURE_ANOMALIES_SQL = """
WITH s AS (SELECT location_name,
                  CAST(SUM(CAST(temperature AS DECIMAL(30,6))) AS DOUBLE) AS s1,
                  CAST(SUM(CAST(CAST(temperature AS DECIMAL(30,6)) * CAST(temperature AS DECIMAL(30,6)) AS DECIMAL(38,12))) AS DOUBLE) AS s2,
                  CAST(COUNT(temperature) AS DOUBLE) AS n
           FROM readings GROUP BY location_name HAVING COUNT(temperature) > 0),
st AS (SELECT location_name, s1 / n AS m, sqrt(greatest(0.0, (s2 - s1 * s1 / n) / n)) AS s FROM s)
SELECT r.job_id, r.location_name, r.api_timestamp, r.temperature, (r.temperature - st.m) / st.s AS z
FROM readings r JOIN st ON r.location_name = st.location_name
WHERE st.s > 0 AND r.temperature IS NOT NULL AND abs(r.temperature - st.m) >= 3 * (1 - 1e-9) * st.s
"""


def temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile temperature per place."""
    return history.temperature_percentiles(readings(spark, root))


def approx_distinct_locations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting places per day (HyperLogLog, 1 % standard error)."""
    return history.approx_distinct_locations_daily(readings(spark, root))


def temperature_forecast(
    spark: SparkSession, root: str, start: str = FORECAST_START, end: str = FORECAST_END
) -> DataFrame:
    """Predicted daily mean temperature per place for days in [start, end], from earlier days only."""
    return history.temperature_forecast(readings(spark, root), start, end)


def city_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each place against the other places reporting on the same day: temperature gap and condition agreement."""
    return history.city_comparison(readings(spark, root))


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One warehouse row per job key, the latest version."""
    return warehouse.dedupe_readings(readings(spark, root))


_DESC_ALL = ", ".join(f"{c} DESC NULLS LAST" for c in schemas.OBSERVATION_COLUMNS[1:])

DEDUPE_READINGS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY processed_at DESC NULLS LAST, raw_response DESC NULLS LAST,
                               {_DESC_ALL}) AS rn
  FROM readings) WHERE rn = 1
"""


def duplicate_readings_audit(spark: SparkSession, root: str) -> DataFrame:
    """Job keys stored more than once: rows, distinct versions and exact copies."""
    return warehouse.duplicate_readings_audit(readings(spark, root))


DUPLICATE_READINGS_AUDIT_SQL = f"""
WITH v AS (SELECT job_id, COUNT(*) AS n FROM readings GROUP BY {", ".join(schemas.OBSERVATION_COLUMNS)})
SELECT job_id, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions, CAST(SUM(n) - COUNT(*) AS BIGINT) AS exact_copies
FROM v GROUP BY job_id HAVING SUM(n) > 1
"""


def latest_conditions(spark: SparkSession, root: str) -> DataFrame:
    """The most recent observation of every place."""
    return warehouse.latest_conditions(readings(spark, root))


LATEST_CONDITIONS_SQL = """
SELECT location_name, api_timestamp, job_id, temperature, humidity, weather_main, wind_speed FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_name ORDER BY api_timestamp DESC, processed_at DESC NULLS LAST,
         job_id DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST, weather_main DESC NULLS LAST,
         wind_speed DESC NULLS LAST) AS rn
  FROM readings WHERE api_timestamp IS NOT NULL) WHERE rn = 1
"""


def field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and share of every warehouse column."""
    return warehouse.field_completeness(readings(spark, root))


FIELD_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, COUNT(*) AS total_rows, "
    f"CASE WHEN COUNT(*) = 0 THEN NULL ELSE (COUNT(*) FILTER (WHERE {c} IS NULL)) / COUNT(*) END AS null_share FROM readings"
    for c in schemas.OBSERVATION_COLUMNS
)


def stale_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings observed more than an hour before their job's collection hour."""
    return warehouse.stale_readings(readings(spark, root))


STALE_READINGS_SQL = f"""
WITH r AS (SELECT job_id, location_name, {_JOB_HOUR} AS job_hour, api_timestamp FROM readings)
SELECT job_id, location_name, job_hour, api_timestamp,
       (epoch_us(job_hour) - epoch_us(api_timestamp)) / 3600000000.0 AS lag_hours
FROM r WHERE job_hour IS NOT NULL AND api_timestamp IS NOT NULL AND api_timestamp < job_hour - INTERVAL 1 HOUR
"""


def coordinate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose returned coordinates lie over a kilometre from the requested place."""
    return warehouse.coordinate_drift(readings(spark, root))


COORDINATE_DRIFT_SQL = """
WITH r AS (SELECT job_id, location_name,
  2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(coord_lat - latitude) / 2), 2)
      + cos(radians(latitude)) * cos(radians(coord_lat)) * pow(sin(radians(coord_lon - longitude) / 2), 2)))) AS distance_km
  FROM readings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND coord_lat IS NOT NULL AND coord_lon IS NOT NULL)
SELECT * FROM r WHERE distance_km > 1
"""


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension: one row per listed place with a key and its reported country."""
    return warehouse.dim_location(locations(spark, root), readings(spark, root))


DIM_LOCATION_SQL = """
WITH p AS (SELECT DISTINCT name AS location_name, lat, lon FROM locations),
k AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY location_name, lat, lon) AS BIGINT) AS location_key, * FROM p),
c AS (SELECT location_name, latitude AS lat, longitude AS lon, MIN(country) AS country FROM readings
      WHERE country IS NOT NULL GROUP BY 1, 2, 3)
SELECT k.location_key, k.location_name, k.lat, k.lon, c.country
FROM k LEFT JOIN c ON c.location_name = k.location_name AND c.lat = k.lat AND c.lon = k.lon
"""


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: every calendar day of the warehouse with its week, month and season."""
    return warehouse.dim_date(readings(spark, root))


DIM_DATE_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(CAST(MIN(api_timestamp) AS DATE), CAST(MAX(api_timestamp) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
           FROM readings)
SELECT date, year(date) AS year, month(date) AS month, day(date) AS day_of_month, isodow(date) AS day_of_week,
       isoyear(date) AS iso_year, weekofyear(date) AS iso_week,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) <= 5 THEN 'spring'
            WHEN month(date) <= 8 THEN 'summer' ELSE 'autumn' END AS season
FROM d
"""


def gap_free_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperature per place without missing days, as trends and forecasts need it."""
    return history.gap_free_daily_series(readings(spark, root))


GAP_FREE_DAILY_SERIES_SQL = f"""
WITH m AS (SELECT location_name, CAST(api_timestamp AS DATE) AS day, {_mean("temperature")} AS t FROM readings
           WHERE api_timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2),
c AS (SELECT location_name, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM m GROUP BY 1),
n AS (SELECT c.location_name, c.day, (SELECT MAX(a.day) FROM m a WHERE a.location_name IS NOT DISTINCT FROM c.location_name AND a.day <= c.day) AS before,
             (SELECT MIN(b.day) FROM m b WHERE b.location_name IS NOT DISTINCT FROM c.location_name AND b.day >= c.day) AS after FROM c)
SELECT n.location_name, n.day, CASE WHEN before = after THEN a.t ELSE a.t + (b.t - a.t) * (n.day - before) / (after - before) END AS avg_temp,
       before <> after AS filled
FROM n JOIN m a ON a.location_name IS NOT DISTINCT FROM n.location_name AND a.day = before
       JOIN m b ON b.location_name IS NOT DISTINCT FROM n.location_name AND b.day = after
"""


def dim_weather_condition(spark: SparkSession, root: str) -> DataFrame:
    """Weather condition dimension: code, most frequent name and description, category."""
    return warehouse.dim_weather_condition(readings(spark, root))


DIM_WEATHER_CONDITION_SQL = """
WITH coded AS (SELECT * FROM readings WHERE weather_id IS NOT NULL),
mc AS (SELECT weather_id, weather_main, COUNT(*) AS n FROM coded WHERE weather_main IS NOT NULL GROUP BY 1, 2),
dc AS (SELECT weather_id, weather_description, COUNT(*) AS n FROM coded WHERE weather_description IS NOT NULL GROUP BY 1, 2),
m AS (SELECT weather_id, weather_main FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY weather_id ORDER BY n DESC, weather_main) rn FROM mc) WHERE rn = 1),
d AS (SELECT weather_id, weather_description FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY weather_id ORDER BY n DESC, weather_description) rn FROM dc) WHERE rn = 1),
i AS (SELECT DISTINCT weather_id FROM coded)
SELECT i.weather_id, m.weather_main, d.weather_description,
  CASE WHEN i.weather_id BETWEEN 200 AND 299 THEN 'thunderstorm' WHEN i.weather_id BETWEEN 300 AND 399 THEN 'drizzle'
       WHEN i.weather_id BETWEEN 500 AND 599 THEN 'rain' WHEN i.weather_id BETWEEN 600 AND 699 THEN 'snow'
       WHEN i.weather_id BETWEEN 700 AND 799 THEN 'atmosphere' WHEN i.weather_id = 800 THEN 'clear'
       WHEN i.weather_id BETWEEN 801 AND 899 THEN 'clouds' ELSE 'other' END AS category
FROM i LEFT JOIN m ON m.weather_id = i.weather_id LEFT JOIN d ON d.weather_id = i.weather_id
"""


def fact_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Fact table: one deduplicated reading per job, keyed to place, date and condition."""
    return warehouse.fact_weather_readings(readings(spark, root), locations(spark, root))


FACT_WEATHER_READINGS_SQL = f"""
WITH f AS ({DEDUPE_READINGS_SQL}),
p AS (SELECT DISTINCT name AS location_name, lat, lon FROM locations),
k AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY location_name, lat, lon) AS BIGINT) AS location_key, * FROM p)
SELECT f.job_id, k.location_key, CAST(f.api_timestamp AS DATE) AS date, f.weather_id, f.api_timestamp,
       f.temperature, f.humidity, f.pressure, f.wind_speed
FROM f LEFT JOIN k ON k.location_name = f.location_name AND k.lat = f.latitude AND k.lon = f.longitude
WHERE f.api_timestamp IS NOT NULL
"""


def hourly_coverage(
    spark: SparkSession, root: str, first_day: str = SPAN_FIRST_DAY, last_day: str = SPAN_LAST_DAY
) -> DataFrame:
    """Per listed place and day of the span: collection hours with and without a reading."""
    return warehouse.hourly_coverage(locations(spark, root), readings(spark, root), first_day, last_day)


HOURLY_COVERAGE_SQL = f"""
WITH names AS (SELECT DISTINCT name AS location_name FROM locations),
grid AS (SELECT location_name, CAST(unnest(generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-05-31', INTERVAL 1 DAY)) AS DATE) AS day
         FROM names),
h AS (SELECT location_name, {_JOB_HOUR} AS jh FROM readings),
c AS (SELECT location_name, CAST(jh AS DATE) AS day, COUNT(DISTINCT jh) AS n FROM h WHERE jh IS NOT NULL GROUP BY 1, 2)
SELECT g.location_name, g.day, COALESCE(c.n, 0) AS hours_covered, 24 - COALESCE(c.n, 0) AS hours_missing
FROM grid g LEFT JOIN c ON c.location_name = g.location_name AND c.day = g.day
"""


def outage_periods(
    spark: SparkSession, root: str, first_hour: str = SPAN_FIRST_HOUR, hours: int = SPAN_HOURS
) -> DataFrame:
    """Runs of six or more consecutive collection hours without a reading, per listed place."""
    return warehouse.outage_periods(locations(spark, root), readings(spark, root), first_hour, hours)


OUTAGE_PERIODS_SQL = f"""
WITH names AS (SELECT DISTINCT name AS location_name FROM locations),
have AS (SELECT DISTINCT location_name,
                CAST((epoch(jh) - epoch(TIMESTAMP '2025-03-01 00:00:00')) / 3600 AS BIGINT) AS i
         FROM (SELECT location_name, {_JOB_HOUR} AS jh FROM readings) WHERE jh IS NOT NULL),
grid AS (SELECT location_name, unnest(range(0, 2208)) AS i FROM names),
miss AS (SELECT g.location_name, g.i FROM grid g
         WHERE NOT EXISTS (SELECT 1 FROM have WHERE have.location_name = g.location_name AND have.i = g.i)),
g AS (SELECT location_name, i, i - ROW_NUMBER() OVER (PARTITION BY location_name ORDER BY i) AS grp FROM miss)
SELECT location_name, TIMESTAMP '2025-03-01 00:00:00' + to_hours(CAST(MIN(i) AS BIGINT)) AS gap_start,
       TIMESTAMP '2025-03-01 00:00:00' + to_hours(CAST(MAX(i) + 1 AS BIGINT)) AS gap_end, COUNT(*) AS hours
FROM g GROUP BY location_name, grp HAVING COUNT(*) >= 6
"""


def staging_warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Job keys of the staging store and the warehouse: in both, or in only one."""
    return warehouse.staging_warehouse_reconciliation(staged(spark, root), readings(spark, root))


STAGING_WAREHOUSE_RECONCILIATION_SQL = """
WITH s AS (SELECT job_id, COUNT(*) AS n FROM staged WHERE job_id IS NOT NULL GROUP BY 1),
r AS (SELECT job_id, COUNT(*) AS n FROM readings WHERE job_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(s.job_id, r.job_id) AS job_id, COALESCE(s.n, 0) AS staged_rows, COALESCE(r.n, 0) AS warehouse_rows,
       CASE WHEN s.n > 0 AND r.n > 0 THEN 'both' WHEN s.n > 0 THEN 'staging_only' ELSE 'warehouse_only' END AS state
FROM s FULL OUTER JOIN r ON s.job_id = r.job_id
"""


def daily_report_text(spark: SparkSession, root: str, day: str = REPORT_DAY) -> DataFrame:
    """The daily report as the text lines it is logged with (temperatures to one decimal)."""
    return daily.insight_report_lines(daily.daily_insights(readings(spark, root), day))
