"""Upserts, merges, purges and outcome routing."""

import datetime as dt

from pyspark.sql import types as T

from stratus.operators import keyed as K
from stratus.operators import ledger as L

DOC = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("job_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("city", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])
t1, t2 = dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 2)


def store(spark):
    return spark.createDataFrame(
        [("1", "a", 10.0, "A", t1), ("2", "a", 11.0, "A2", t1), ("3", "b", 12.0, "B", t1), ("4", None, 13.0, "N", t1)], DOC
    )


def test_field_level_upsert_overwrites_supplied_fields_with_nulls(spark):
    docs = spark.createDataFrame(
        [("a", None, t2), ("a", 5.0, t1), ("c", 7.0, t2)],
        "job_id string, temperature double, processed_at timestamp_ntz",
    )
    out = {(r._id, r.job_id): r for r in K.upsert_documents(store(spark), docs, "job_id", ["processed_at"]).collect()}
    assert out[("1", "a")].temperature is None and out[("1", "a")].city == "A"  # NULL overwrites, absent column kept
    assert out[("2", "a")].temperature is None and out[("2", "a")].processed_at == t2
    assert out[("3", "b")].temperature == 12.0 and out[("4", None)].temperature == 13.0
    assert out[(None, "c")].temperature == 7.0 and out[(None, "c")].city is None
    assert len(out) == 5


def test_upsert_twice_equals_once(spark):
    docs = spark.createDataFrame([("a", 1.0, t2), ("z", 2.0, t2)], "job_id string, temperature double, processed_at timestamp_ntz")
    once = K.upsert_documents(store(spark), docs, "job_id", ["processed_at"])
    twice = K.upsert_documents(once, docs, "job_id", ["processed_at"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_update_without_insert_touches_every_match(spark):
    upd = spark.createDataFrame([("a", "X"), ("q", "Q")], "job_id string, city string")
    out = K.update_documents(store(spark), upd, "job_id").collect()
    assert sorted((r._id, r.city) for r in out) == [("1", "X"), ("2", "X"), ("3", "B"), ("4", "N")]


def test_row_level_merge_and_its_counts(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 2.5)], "job_id string, v double")
    source = spark.createDataFrame([("b", None, 1), ("c", 3.0, 1), ("c", 4.0, 2)], "job_id string, v double, o int")
    merged = K.merge_upsert(target, source, "job_id", ["o"])
    assert sorted(map(tuple, merged.collect()), key=str) == [("a", 1.0), ("b", None), ("b", None), ("c", 4.0)]
    again = K.merge_upsert(merged, source, "job_id", ["o"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    s = K.merge_stats(target, source, "job_id").first()
    assert (s.staging_rows, s.new_records, s.updated_records, s.total_records, s.duplicates_dropped, s.status) == (
        3, 1, 2, 4, 1, "success")
    empty = K.merge_stats(target, source.limit(0), "job_id").first()
    assert (empty.staging_rows, empty.new_records, empty.total_records, empty.status) == (0, 0, 3, "skipped")


def test_filter_and_select_pending(spark):
    s = store(spark)
    assert sorted(r._id for r in K.filter_documents(s, s.job_id.isin("a")).collect()) == ["1", "2"]
    keys = spark.createDataFrame([("a",), ("a",), ("zz",)], "job_id string")
    assert sorted(r._id for r in K.select_pending(s, keys).collect()) == ["1", "2"]


def test_append_keeps_everything(spark):
    docs = spark.createDataFrame([("a", 1.0, "extra")], "job_id string, temperature double, note string")
    out = K.append_documents(store(spark), docs)
    assert out.count() == 5 and out.columns[-1] == "note"
    assert K.append_documents(store(spark), docs.limit(0)).count() == 4


def ledger(spark, rows):
    base = dt.datetime(2025, 3, 1)
    return spark.createDataFrame(
        [(i + 1, j, s, base + dt.timedelta(hours=i)) for i, (j, s) in enumerate(rows)],
        "seq bigint, job_id string, status string, logged_at timestamp_ntz",
    )


def test_route_outcomes_and_missing_keys(spark):
    led = ledger(spark, [("a", "requested"), ("a", "staged"), ("b", "requested"), ("b", "staged")])
    staged = spark.createDataFrame([("x1", "a"), ("x2", "a")], "_id string, job_id string")
    missing = L.find_missing(led, staged)
    assert [r.job_id for r in missing.collect()] == ["b"]
    attempted = spark.createDataFrame([("a",), ("a",), ("b",)], "job_id string")
    out = sorted(map(tuple, L.route_outcomes(attempted, missing).collect()))
    assert out == [("a", "exported"), ("b", "export_failed")]


def test_purge_removes_only_exported_jobs(spark):
    led = ledger(spark, [("a", "staged"), ("a", "exported"), ("b", "staged"), ("c", "exported"), ("c", "requested")])
    staged = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "b"), ("4", None), ("5", "c")], "_id string, job_id string")
    kept, deleted = L.purge_exported(led, staged)
    assert sorted(r._id for r in kept.collect()) == ["3", "4", "5"]
    assert sorted(r._id for r in deleted.collect()) == ["1", "2"]
    nothing = ledger(spark, [("a", "staged")])
    assert L.purge_exported(nothing, staged)[0].count() == 5


def test_merge_counts_for_two_overlapping_keys(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "job_id string, v double")
    source = spark.createDataFrame([("b", 3.0), ("c", 4.0)], "job_id string, v double")
    s = K.merge_stats(target, source, "job_id").first()
    assert (s.staging_rows, s.new_records, s.updated_records, s.total_records) == (2, 1, 1, 3)
    merged = sorted(map(tuple, K.merge_upsert(target, source, "job_id", ["v"]).collect()))
    assert merged == [("a", 1.0), ("b", 3.0), ("c", 4.0)]


def test_upsert_finds_winners_once(spark):
    store = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 3, "z")], "k string, v int, kept string")
    source = spark.createDataFrame([("a", 7), ("a", 8), ("b", 9), (None, 5)], "k string, v int")
    merged = K.apply_upsert(store, K.pick_winners(source, "k", ["v"]), "k", ["k", "v"])
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("max(struct(") == 1
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([("a", 8, "x"), ("a", 8, "y"), (None, 3, "z"), ("b", 9, None)], key=str)


def test_updates_without_a_key_are_inserted_only(spark):
    store = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    updates = spark.createDataFrame([("a", 7, True), (None, 8, False), ("b", 9, True)], "k string, v int, added boolean")
    rows = K.update_documents(store, updates, "k", upsert=True).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("a", 7, True), (None, 2, None), (None, 8, False), ("b", 9, True)], key=str)
