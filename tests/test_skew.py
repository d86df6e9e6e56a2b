"""A key holding a third of all rows: results stay exact and winners are combined map-side."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import ledger, warehouse

HOT = "Hot Place (made up)"


def skewed_readings(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        loc = HOT if i % 3 == 0 else f"place {rnd.randrange(60)}"
        job = f"20250415_{i % 24:02d}_{loc}" if loc == HOT else f"2025041{rnd.randrange(5)}_{rnd.randrange(24):02d}_{loc}"
        r = {c: None for c in schemas.OBSERVATION_COLUMNS}
        r.update(
            job_id=job, location_name=loc,
            api_timestamp=dt.datetime(2025, 4, 15) + dt.timedelta(minutes=rnd.randrange(60 * 24 * 5)),
            processed_at=dt.datetime(2025, 4, 16) + dt.timedelta(seconds=rnd.randrange(3)),
            temperature=round(rnd.gauss(12, 4), 2) if rnd.random() > 0.05 else None,
            raw_response=f'{{"n": {rnd.randrange(4)}}}',
        )
        rows.append(tuple(r[c] for c in schemas.OBSERVATION_COLUMNS))
    rows += rows[:200]  # exact repeats
    return spark.createDataFrame(rows, schemas.OBSERVATION_SCHEMA).repartition(7), rows


def test_dedupe_under_skew_matches_brute_force(spark):
    df, rows = skewed_readings(spark)
    idx = {c: i for i, c in enumerate(schemas.OBSERVATION_COLUMNS)}

    def rank(r):
        return (r[idx["processed_at"]], r[idx["raw_response"]] or "", tuple("" if v is None else str(v) for v in r))

    best = {}
    for r in rows:
        k = r[idx["job_id"]]
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    got = {r.job_id: (r.processed_at, r.raw_response) for r in warehouse.dedupe_readings(df).collect()}
    assert got == {k: (v[idx["processed_at"]], v[idx["raw_response"]]) for k, v in best.items()}
    plan = warehouse.dedupe_readings(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan  # winners are combined before the shuffle


def test_job_status_with_a_hot_job(spark):
    rnd = random.Random(5)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for seq in range(1, 4001):
        job = "hot" if seq % 3 == 0 else f"j{rnd.randrange(300)}"
        rows.append((seq, job, rnd.choice(["requested", "staged", "exported", "purged"]), base + dt.timedelta(minutes=seq)))
    df = spark.createDataFrame(rows, "seq bigint, job_id string, status string, logged_at timestamp_ntz").repartition(9)
    last = {}
    for r in rows:
        last[r[1]] = r
    got = {r.job_id: (r.status, r.last_seq) for r in ledger.job_status(df).collect()}
    assert got == {k: (v[2], v[0]) for k, v in last.items()}
    checks = ledger.ledger_transition_check(df, block=50).where(F.col("job_id") == "hot").count()
    prev, bad = None, 0
    for r in rows:
        if r[1] == "hot":
            if r[2] not in ledger.ALLOWED_MOVES[prev]:
                bad += 1
            prev = r[2]
    assert checks == bad
