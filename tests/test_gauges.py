"""Gauge series: latest values, slots, rollups and false zeros on small built series."""

import datetime as dt

from stratus.operators import gauges as G

T0 = dt.datetime(2025, 4, 15, 5, 0)


def series(spark, rows):
    return spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=s), "host", m, v) for s, m, v in rows], "ts timestamp_ntz, instance string, metric string, value double"
    )


def test_latest_skips_nulls_and_prefers_larger_value_on_ties(spark):
    g = series(spark, [(0, "q", 5.0), (30, "q", 7.0), (60, "q", None), (0, "r", 1.0), (0, "r", 3.0), (3600 * 30, "r", 9.0)])
    out = {r.metric: (r.ts, r.value) for r in G.gauge_latest(g, "2025-04-15 06:00:00").collect()}
    assert out == {"q": (T0 + dt.timedelta(seconds=30), 7.0), "r": (T0, 3.0)}


def test_history_slots_keep_gaps_and_nulls(spark):
    g = series(spark, [(-3600 * 6, "q", 1.0), (1, "q", 2.0), (29, "q", None), (31, "q", 4.0), (31, "q", 5.0), (3600, "q", 6.0)])
    out = sorted((r.slot_start, r.value) for r in G.gauge_history(g, "2025-04-15 06:00:00").collect())
    assert out == [(T0, None), (T0 + dt.timedelta(seconds=30), 5.0), (T0 + dt.timedelta(hours=1), 6.0)]


def test_hourly_rollup(spark):
    g = series(spark, [(0, "q", 1.0), (10, "q", None), (20, "q", 3.0), (20, "q", 3.0), (3600, "q", 2.0)])
    r = {x.hour_start: x for x in G.gauge_hourly_rollup(g).collect()}[T0]
    assert (r.samples, r.min_value, r.max_value, r.avg_value, r.last_value) == (4, 1.0, 3.0, 7.0 / 3, 3.0)


def test_false_zeros_need_positive_neighbours(spark):
    rows = [(0, "staging_docs", 5.0), (30, "staging_docs", 0.0), (60, "staging_docs", 6.0),
            (90, "staging_docs", 0.0), (120, "staging_docs", 0.0), (150, "staging_docs", 4.0),
            (180, "staging_docs", None), (210, "staging_docs", 0.0),
            (0, "queue_upload", 5.0), (30, "queue_upload", 0.0), (60, "queue_upload", 5.0)]
    g = series(spark, rows + rows[:3])
    out = sorted(r.ts for r in G.gauge_false_zeros(g).collect())
    assert out == [T0 + dt.timedelta(seconds=30)]
