"""Property checks of the skew-safe helpers and reply flattening against plain Python."""

import datetime as _dt
import json
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.keyed import latest_per_key, with_neighbours
from stratus.functions.ranking import with_position
from stratus.functions.text import timestamp_from_text, whole_number_from_text
from stratus.operators.transform import flatten_observations

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "hot"]), st.integers(0, 400), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=120,
)


@SETTINGS
@given(rows=rows_st, width=st.integers(1, 50), parts=st.integers(1, 6))
def test_neighbours_equal_sorted_lists(spark, rows, width, parts):
    uniq = {}
    for k, o, v in rows:
        uniq[(k, o)] = v  # order values must be unique within a key
    data = [(k, o, v) for (k, o), v in uniq.items()]
    df = spark.createDataFrame(data, "k string, o int, v int").repartition(parts)
    got = {(r.k, r.o): (r.has_prev, r.prev_v if r.has_prev else "none", r.has_next, r.next_v if r.has_next else "none")
           for r in with_neighbours(df, ["k"], ["o"], F.floor(F.col("o") / width), ["v"]).collect()}
    want = {}
    for key in {k for k, _, _ in data}:
        seq = sorted((o, v) for k, o, v in data if k == key)
        for i, (o, _) in enumerate(seq):
            want[(key, o)] = (i > 0, seq[i - 1][1] if i > 0 else "none", i < len(seq) - 1,
                              seq[i + 1][1] if i < len(seq) - 1 else "none")
    assert got == want


@SETTINGS
@given(rows=rows_st, parts=st.integers(1, 6))
def test_latest_per_key_takes_the_largest_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(parts)
    got = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], ["o"]).collect()}
    want = {}
    for k, o, v in rows:
        cand = (o, -10**9 if v is None else v)
        if k not in want or cand > want[k]:
            want[k] = cand
    assert got == {k: (o, None if v == -10**9 else v) for k, (o, v) in want.items()}


@SETTINGS
@given(values=st.lists(st.integers(-1000, 1000), min_size=1, max_size=200, unique=True), parts=st.integers(1, 7))
def test_positions_are_ranks(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = {r.v: r.p for r in with_position(df, [F.col("v")], "p").collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


# Flattening random replies against a plain-Python reading of the same rules (made-up replies).

number_st = st.one_of(st.integers(-100000, 100000), st.floats(-1e5, 1e5, allow_nan=False).map(lambda x: round(x, 3)))
value_st = st.one_of(st.none(), number_st, number_st.map(str), st.sampled_from(["n/a", "", " 7 ", "1e3", "abc"]))
main_st = st.one_of(st.none(), st.fixed_dictionaries({}, optional={"temp": value_st, "humidity": value_st, "pressure": value_st}))
reply_st = st.fixed_dictionaries({}, optional={
    "main": main_st,
    "weather": st.one_of(st.just([]), st.lists(st.fixed_dictionaries({"main": st.sampled_from(["Clear", "Rain"])}), max_size=2)),
    "dt": st.one_of(st.just(0), st.integers(1_700_000_000, 1_760_000_000)),
})


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v.strip()) if v.strip() else None
    except ValueError:
        return None


def as_long(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(str(v).strip())
    except Exception:
        return None
    if not d.is_finite():
        return None
    return int(d)


@SETTINGS
@given(replies=st.lists(reply_st, min_size=1, max_size=25))
def test_flatten_matches_plain_python(spark, replies):
    t = _dt.datetime(2025, 4, 15, 10)
    data = [(f"j{i}", "p", 1.0, 2.0, t, 1, 1, t, json.dumps(r), None) for i, r in enumerate(replies)]
    out = {r.job_id: r for r in flatten_observations(spark.createDataFrame(data, schemas.RESPONSE_SCHEMA), "2025-06-01 00:00:00").collect()}
    assert len(out) == len(replies)
    for i, r in enumerate(replies):
        got = out[f"j{i}"]
        main = r.get("main") if isinstance(r.get("main"), dict) else {}
        weather = r.get("weather") or []
        assert got.temperature == as_double(main.get("temp"))
        assert got.humidity == as_long(main.get("humidity"))
        assert got.pressure == as_long(main.get("pressure"))
        assert got.weather_main == (weather[0]["main"] if weather else None)
        dt_value = r.get("dt")
        assert got.dt == dt_value
        want_ts = _dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=dt_value) if dt_value else None
        assert got.api_timestamp == want_ts


ts_text_st = st.one_of(
    st.none(),
    st.builds(
        lambda d, sep, frac: f"{d:%Y-%m-%d}{sep}{d:%H:%M:%S}{frac}",
        st.datetimes(min_value=_dt.datetime(2024, 1, 1), max_value=_dt.datetime(2026, 1, 1)),
        st.sampled_from([" ", "T"]), st.sampled_from(["", ".5", ".123", ".123456"]),
    ),
    st.sampled_from(["", "NaT", "2025-13-01 00:00:00", "2025-04-15", "junk", "2025-04-15 10:00"]),
)
int_text_st = st.one_of(
    st.none(), st.integers(-5000, 5000).map(str), st.integers(0, 99).map(lambda v: f" {v} "),
    st.integers(0, 99).map(lambda v: f"{v}.0"), st.sampled_from(["71.5", "", "n/a", "seven", "1e3", "+4"]),
)


def ts_from_text(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?", v):
        return None
    try:
        return _dt.datetime.fromisoformat(v.replace("T", " "))
    except ValueError:
        return None


def long_from_text(v):
    if v is None or not re.fullmatch(r"\s*[+-]?\d+(\.0+)?\s*", v):
        return None
    return int(Decimal(v.strip()))


@SETTINGS
@given(rows=st.lists(st.tuples(ts_text_st, int_text_st), min_size=1, max_size=40))
def test_lake_text_conversion_matches_plain_python(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, a string, b string")
    got = {r.i: (r.t, r.n) for r in df.select(
        "i", timestamp_from_text(F.col("a")).alias("t"), whole_number_from_text(F.col("b")).alias("n")).collect()}
    assert got == {i: (ts_from_text(a), long_from_text(b)) for i, (a, b) in enumerate(rows)}
