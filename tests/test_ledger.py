"""Job status, neighbour lookups, backlog history and transition checks against brute force."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.functions.keyed import latest_per_key, with_neighbours
from stratus.functions.ranking import with_position
from stratus.operators import ledger as L

STAGES = ["requested", "staged", "exported", "purged", "fetch_failed", "export_failed"]


def random_ledger(spark, n=600, jobs=25, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    t = base
    rows = []
    for seq in range(1, n + 1):
        t += dt.timedelta(minutes=rnd.choice([0, 7, 40, 95]))
        rows.append((seq, f"j{rnd.randrange(jobs)}", rnd.choice(STAGES), t))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "seq bigint, job_id string, status string, logged_at timestamp_ntz").repartition(5)


def test_job_status_takes_largest_seq(spark):
    rows = [(1, "a", "requested"), (2, "a", "staged"), (3, "a", "export_failed"), (4, "a", "staged"), (5, "a", "staged"),
            (6, "b", "requested"), (7, "b", "requested")]
    df = spark.createDataFrame([(s, j, st, dt.datetime(2025, 3, 1, s)) for s, j, st in rows],
                               "seq bigint, job_id string, status string, logged_at timestamp_ntz")
    out = {r.job_id: r for r in L.job_status(df).collect()}
    assert out["a"].status == "staged" and out["a"].last_seq == 5 and out["a"].requested_count == 1
    assert out["b"].requested_count == 2


def test_neighbours_match_plain_windows_across_buckets(spark):
    led = random_ledger(spark)
    nb = with_neighbours(led, ["job_id"], ["seq"], F.floor(F.col("seq") / 13), ["status", "logged_at"])
    w = Window.partitionBy("job_id").orderBy("seq")
    ref = led.select("seq", F.lag("status").over(w).alias("ps"), F.lead("logged_at").over(w).alias("nl"),
                     F.lag("seq").over(w).isNotNull().alias("hp"))
    got = {r.seq: (r.prev_status if r.has_prev else None, r.next_logged_at if r.has_next else None, r.has_prev)
           for r in nb.collect()}
    want = {r.seq: (r.ps, r.nl, r.hp) for r in ref.collect()}
    assert got == want


def test_backlog_history_matches_brute_force(spark):
    led = random_ledger(spark, n=300, jobs=12)
    first, last = "2025-03-01 01:00:00", "2025-03-06 00:00:00"
    got = {r.as_of: tuple(r[1:]) for r in L.backlog_history(led, first, last, block=17).collect()}
    rows = led.collect()
    t, end = dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last)
    assert len(got) == (end - t) // dt.timedelta(hours=1) + 1
    while t <= end:
        state = {}
        for r in sorted(rows, key=lambda r: r.seq):
            if r.logged_at <= t:
                state[r.job_id] = r.status
        counts = tuple(sum(1 for s in state.values() if s == st) for st in ["requested", "staged", "exported", "export_failed"])
        assert got[t] == counts, t
        t += dt.timedelta(hours=1)


def test_transition_check_flags_only_disallowed_moves(spark):
    rows = [(1, "a", "requested"), (2, "a", "staged"), (3, "a", "purged"), (4, "b", "staged"), (5, "b", "exported"),
            (6, "b", "purged"), (7, "b", "requested"), (8, "c", "fetch_failed"), (9, "a", "requested")]
    df = spark.createDataFrame([(s, j, st, dt.datetime(2025, 3, 1, s)) for s, j, st in rows],
                               "seq bigint, job_id string, status string, logged_at timestamp_ntz")
    out = sorted(map(tuple, L.ledger_transition_check(df, block=2).collect()))
    assert out == [("a", 3, "staged", "purged"), ("b", 4, None, "staged"), ("c", 8, None, "fetch_failed")]


def test_export_batches_are_ordered_and_sized(spark):
    rows = [(i + 1, f"k{i:03d}", "staged", dt.datetime(2025, 3, 1)) for i in range(250)]
    led = spark.createDataFrame(rows, "seq bigint, job_id string, status string, logged_at timestamp_ntz").repartition(7)
    staged = spark.createDataFrame([("x", "k000"), ("y", "k249")], "_id string, job_id string")
    out = {r.job_id: r for r in L.export_batches(led, staged, 100).collect()}
    assert out["k000"].batch_no == 1 and out["k099"].batch_no == 1 and out["k100"].batch_no == 2
    assert out["k249"].batch_no == 3 and out["k249"].outcome == "exported" and out["k100"].outcome == "export_failed"


def test_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=9).select(((F.col("id") * 7919) % 5000).alias("v"))
    out = with_position(df, [F.col("v").desc()], "p").collect()
    assert sorted((r.p, r.v) for r in out) == [(i + 1, 4999 - i) for i in range(5000)]


def test_latest_per_key_breaks_ties_deterministically(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("a", 2, "y"), ("b", None, "z")], "k string, o int, p string")
    out = {r.k: r for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert (out["a"].o, out["a"].p) == (2, "y") and out["b"].p == "z"
