"""Type families, schema evolution DDL, location files, planning, fetching and plan shapes."""

import datetime as dt
import glob

import pytest

from stratus.operators import collect as C
from stratus.plans import reports
from stratus.session import fresh_work_dir
from stratus.sources.locations import read_locations, write_locations

FAMILIES = [
    ("VARCHAR(16777216)", "text"), ("text", "text"), ("STRING", "text"), ("varchar(64)", "text"),
    ("FLOAT", "float"), ("DOUBLE PRECISION", "float"), ("REAL", "float"), ("FLOAT8", "float"),
    ("NUMBER(5,2)", "float"), ("DECIMAL(10,3)", "float"), ("NUMBER(38,0)", "integer"), ("NUMBER", "integer"),
    ("INTEGER", "integer"), ("BIGINT", "integer"), ("SMALLINT", "integer"), ("INT", "integer"),
    ("TIMESTAMP_NTZ(9)", "timestamp"), ("DATETIME", "timestamp"), ("TIMESTAMP", "timestamp"),
    ("VARIANT", "variant"), ("OBJECT", "variant"), ("BOOLEAN", "boolean"), ("DATE", "date"),
]


def specs(spark):
    rows = [
        ("db.s.t", "current", 1, "JOB_ID", "TEXT", False, None),
        ("db.s.t", "current", 2, "Temp", "NUMBER(38,0)", True, None),
        ("db.s.t", "current", 3, "extra", "DATE", True, None),
        ("db.s.t", "expected", 1, "job_id", "VARCHAR", False, None),
        ("db.s.t", "expected", 2, "temp", "FLOAT", True, None),
        ("db.s.t", "expected", 3, "source", "STRING", True, "api"),
        ("db.s.t", "expected", 4, "snow", "REAL", True, "0"),
        ("db.s.t", "expected", 5, "must", "INTEGER", False, None),
        ("db.s.new", "expected", 1, "job_id", "STRING", False, None),
        ("db.s.new", "expected", 1, "job_id", "STRING", False, None),
    ]
    return spark.createDataFrame(rows, "table_name string, side string, position int, column_name string, "
                                       "type_name string, nullable boolean, default_value string")


def test_location_files_with_either_header(spark):
    # Place names and coordinates are made up for the test.
    rows = [("Münster", 51.9625, 7.6251), ("Bad Neuenahr (Ahr)", 50.5447, 7.1133),
            ("São Paulo", -23.55052, -46.633308), ("Long", 52.520006599999995, 13.404954), ("Münster", 1.0, 2.0),
            (" padded ", 0.1, -0.2), ('Quote "q", comma', 3.0, 4.0)]
    df = spark.createDataFrame(rows, "name string, lat double, lon double")
    work = fresh_work_dir(spark, "t-loc")
    for header in ("lon", "long"):
        write_locations(df, f"{work}/{header}", header)
        files = glob.glob(f"{work}/{header}/*.csv".replace("file:", ""))
        text = b"".join(open(f, "rb").read() for f in files)
        assert b"\r\n" in text and text.startswith(f"name,lat,{header}".encode())
        got = sorted(tuple(r) for r in read_locations(spark, f"{work}/{header}").collect())
        assert got == sorted(rows)


def test_plan_jobs_keys(spark):
    locs = spark.createDataFrame([("Münster", 51.9, 7.6), ("Münster", 1.0, 2.0)], "name string, lat double, lon double")
    jobs = C.plan_jobs(locs, C.hours_of_day("2025-04-15")).collect()
    assert len(jobs) == 48
    assert sorted({j.job_id for j in jobs})[0] == "20250415_00_Münster"
    assert all(j.exec_time.hour == int(j.job_id[9:11]) for j in jobs)


class FlakyFetcher:
    """Fails a job's first ``n`` attempts (made-up failures)."""

    def __init__(self, fails):
        self.fails, self.calls = fails, {}

    def __call__(self, job, timeout):
        k = job["job_id"]
        self.calls[k] = self.calls.get(k, 0) + 1
        if self.calls[k] <= self.fails[k]:
            raise ConnectionError(f"ConnectionError: attempt {self.calls[k]} refused")
        return '{"cod": 200}'


def test_fetch_retries_then_keeps_failures(spark):
    t = dt.datetime(2025, 4, 15, 10)
    jobs = spark.createDataFrame([("a", "A", 1.0, 2.0, t), ("b", "B", 1.0, 2.0, t), ("c", "C", 1.0, 2.0, t)],
                                 "job_id string, location_name string, lat double, lon double, exec_time timestamp_ntz")
    out = {r.job_id: r for r in C.fetch_observations(jobs, FlakyFetcher({"a": 0, "b": 2, "c": 3}), delay=0.0, workers=2).collect()}
    assert (out["a"].attempts, out["a"].error) == (1, None)
    assert (out["b"].attempts, out["b"].body) == (3, '{"cod": 200}')
    assert out["c"].attempts == 3 and out["c"].body is None and "refused" in out["c"].error


def test_collection_stats_of_empty_run(spark):
    from stratus import schemas

    empty = spark.createDataFrame([], schemas.RESPONSE_SCHEMA)
    assert [tuple(r) for r in C.collection_stats(empty).collect()] == [(None, 0, 0, 0)]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan_and_reply_text_is_pruned(spark, small):
    plan = plan_text(reports.daily_summary(spark, small))
    assert "PushedFilters: [IsNotNull(api_timestamp), GreaterThanOrEqual(api_timestamp" in plan
    assert "raw_response" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("query", ["daily_insights", "rolling_weekly_mean", "dedupe_readings", "temperature_forecast"])
def test_no_python_in_analytic_plans(spark, small, query):
    plan = plan_text(getattr(reports, query)(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_http_fetcher_keeps_the_key_out_of_errors(monkeypatch):
    import urllib.request

    def failing_urlopen(url, timeout):
        raise OSError(f"could not reach {url}")  # a failure that echoes the full request URL

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    fetch = C.HttpFetcher("made-up-key-123", "https://weather.invalid/current")
    with pytest.raises(RuntimeError) as err:
        fetch({"lat": 1.0, "lon": 2.0}, timeout=1.0)
    assert "made-up-key-123" not in str(err.value) and "***" in str(err.value)
