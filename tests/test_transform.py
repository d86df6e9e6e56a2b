"""Reply flattening, quarantine reasons, export formatting and strict conversion."""

import datetime as dt
import json

from pyspark.sql import Row

from stratus import schemas
from stratus.operators import transform as X

BASE = {
    "coord": {"lon": 7.63, "lat": 51.96},
    "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}],
    "base": "stations",
    "main": {"temp": 21.35, "feels_like": 20.9, "temp_min": 19.8, "temp_max": 22.6,
             "pressure": 1015, "humidity": 52, "sea_level": 1015, "grnd_level": 1008},
    "visibility": 10000, "wind": {"speed": 3.6, "deg": 250, "gust": 6.2}, "clouds": {"all": 0},
    "dt": 1749981600,
    "sys": {"type": 2, "id": 1001, "country": "DE", "sunrise": 1749956880, "sunset": 1750017000},
    "timezone": 7200, "id": 42, "name": "Münster", "cod": 200,
}


def reply(**changes):
    body = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


def responses(spark, rows):
    t = dt.datetime(2025, 6, 15, 10)
    data = [
        (f"20250615_10_p{i}", f"p{i}", 51.96, 7.63, t, 1, 1, t, body, err)
        for i, (body, err) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.RESPONSE_SCHEMA)


def flat(spark, rows):
    out = X.flatten_observations(responses(spark, rows), "2025-06-01 00:00:00").orderBy("job_id").collect()
    return out


def test_full_reply_flattens_every_field(spark):
    [r] = flat(spark, [(reply(), None)])
    assert r.temperature == 21.35 and r.humidity == 52 and r.pressure == 1015
    assert r.weather_main == "Clear" and r.city_name == "Münster" and r.country == "DE"
    assert r.api_timestamp == dt.datetime(2025, 6, 15, 10, 0)
    assert r.sunrise == dt.datetime(2025, 6, 15, 3, 8) and r.cod == 200
    assert r.processed_at == dt.datetime(2025, 6, 1) and r.worker_id == 1
    assert len(r) == len(schemas.COLLECTED_COLUMNS)


def test_weather_array_missing_empty_or_two_items(spark):
    rows = flat(spark, [
        (reply(weather=...), None),
        (reply(weather=[]), None),
        (reply(weather=[{"id": 500, "main": "Rain"}, {"id": 800, "main": "Clear"}]), None),
    ])
    assert [r.weather_main for r in rows] == [None, None, "Rain"]
    assert [r.weather_id for r in rows] == [None, None, 500]


def test_zero_epochs_give_null_times_but_dt_stays_zero(spark):
    [r] = flat(spark, [(reply(dt=0, sys={"sunrise": 0, "sunset": 1750017000}), None)])
    assert r.dt == 0 and r.api_timestamp is None and r.sunrise is None and r.sunset is not None


def test_missing_gust_and_unknown_objects(spark):
    [r] = flat(spark, [(reply(wind={"speed": 2.0}, rain={"1h": 0.4}), None)])
    assert r.wind_gust is None and r.wind_speed == 2.0
    assert json.loads(r.raw_response)["rain"] == {"1h": 0.4}


def test_numeric_text_and_fractions_in_integer_fields(spark):
    main = dict(BASE["main"], humidity="71", pressure=1013.5, sea_level="n/a", grnd_level=-7.9)
    [r] = flat(spark, [(reply(main=main), None)])
    assert (r.humidity, r.pressure, r.sea_level, r.grnd_level) == (71, 1013, None, -7)


def test_null_parent_object_gives_nulls(spark):
    [r] = flat(spark, [(reply(main=None), None)])
    assert r.temperature is None and r.humidity is None and r.weather_main == "Clear"


def test_unusable_replies_are_quarantined_with_first_reason(spark):
    rows = [
        (reply(), "HTTPError: 500 Server Error"),  # error text wins over a body
        (None, None),
        ('{"coord": {"lon": 1', None),  # truncated JSON, made up for the test
        ("[1, 2]", None),
        (json.dumps({"cod": "404", "message": "city not found"}), None),
        (reply(cod=401), None),
        (reply(cod="200"), None),  # usable: 200 as text
        (reply(cod=...), None),  # usable: cod absent
    ]
    q = X.reply_quarantine(responses(spark, rows)).orderBy("job_id").collect()
    assert [(r.reason, r.cod_text) for r in q] == [
        ("fetch_error", None), ("no_body", None), ("bad_json", None), ("bad_json", None),
        ("bad_cod", "404"), ("bad_cod", "401"),
    ]
    assert len(flat(spark, rows)) == 2


def test_format_timestamps_truncates_milliseconds(spark):
    df = spark.createDataFrame(
        [Row(processed_at="2025-06-15 10:00:00.999999", api_timestamp="junk", other="x")]
    )
    r = X.format_timestamps(df).first()
    assert r.processed_at == "2025-06-15 10:00:00.999" and r.api_timestamp is None and r.other == "x"


def test_conform_by_name_matches_case_and_rejects_bad_values(spark):
    schema = schemas.OBSERVATION_SCHEMA
    rows = [
        Row(JOB_ID="a", Humidity=" 68 ", API_TIMESTAMP="2025-04-15T10:00:00"),
        Row(JOB_ID="b", Humidity="71.0", API_TIMESTAMP="2025-04-15 10:00:00.123"),
        Row(JOB_ID="c", Humidity="71.5", API_TIMESTAMP=None),
        Row(JOB_ID="d", Humidity="n/a", API_TIMESTAMP=None),
        Row(JOB_ID=None, Humidity="5", API_TIMESTAMP=None),
        Row(JOB_ID="e", Humidity=None, API_TIMESTAMP="NaT"),
        Row(JOB_ID="f", Humidity="", API_TIMESTAMP=None),
    ]
    good, bad = X.split_rejects(X.conform_by_name(spark.createDataFrame(rows), schema))
    g = {r.job_id: r for r in good.collect()}
    assert g["a"].humidity == 68 and g["a"].api_timestamp == dt.datetime(2025, 4, 15, 10)
    assert g["b"].humidity == 71 and g["b"].api_timestamp.microsecond == 123000
    assert good.columns == schemas.OBSERVATION_COLUMNS
    b = sorted((r.job_id or "", r.reject_column, r.bad_value) for r in bad.collect())
    assert b == [("", "job_id", None), ("c", "humidity", "71.5"), ("d", "humidity", "n/a"),
                 ("e", "api_timestamp", "NaT"), ("f", "humidity", "")]
