"""Keyed changes to stored tables: appends, field-level and row-level upserts, merges.

Spark's Parquet tables have no MERGE, so a change is computed as a new table: target rows
left-joined to one winner per key, plus winners whose key the target lacks. Winners come from
a partial aggregate; the target side keeps its skew, which adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.keyed import latest_per_key


def append_documents(store: DataFrame, docs: DataFrame) -> DataFrame:
    """Store rows followed by new documents, matched by name; missing columns are NULL.

    Nothing is deduplicated. Columns only the new documents have are added at the end.
    """
    return store.unionByName(docs, allowMissingColumns=True)


def filter_documents(store: DataFrame, predicate: Column) -> DataFrame:
    """Documents matching ``predicate``; a NULL predicate result does not match."""
    return store.where(F.coalesce(predicate, F.lit(False)))


def select_pending(store: DataFrame, keys: DataFrame, key: str = "job_id") -> DataFrame:
    """Documents whose key is among ``keys`` (a semi-join: keys repeated or not, each document once)."""
    return store.join(keys.select(key), key, "left_semi")


def pick_winners(source: DataFrame, key: str, order: Sequence[str | Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One source row per non-NULL key: the largest ``order`` tuple (NULL lowest)."""
    return latest_per_key(source.where(F.col(key).isNotNull()), [key], order, columns)


def apply_upsert(
    target: DataFrame,
    winners: DataFrame,
    key: str,
    columns: Sequence[str],
    insert: bool = True,
) -> DataFrame:
    """Replace ``columns`` of every target row whose key has a winner, NULLs included.

    Target columns not in ``columns`` keep their values. With ``insert``, winners whose key the
    target lacks become new rows holding only the supplied columns. Target rows with a NULL or
    unmatched key are unchanged. ``winners`` must have one row per key, which is never NULL.
    """
    cols = [c for c in columns if c != key]
    w = winners.select(F.col(key), F.lit(True).alias("__hit"), *[F.col(c).alias(f"__w_{c}") for c in cols])
    out = list(target.columns)
    if insert:
        # New keys join as rows without values, so that the winners' wide rows are found and moved only once.
        target_keys = target.select(key).where(F.col(key).isNotNull()).distinct()
        target = target.unionByName(winners.select(key).distinct().join(target_keys, key, "left_anti"), allowMissingColumns=True)
        out += [c for c in cols if c not in out]
        target = target.select("*", *[F.lit(None).cast(winners.schema[c].dataType).alias(c) for c in out if c not in target.columns])
    joined = target.join(w, key, "left")
    out_cols = []
    for c in out:
        if c in cols:
            out_cols.append(F.when(F.col("__hit"), F.col(f"__w_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)


def upsert_documents(store: DataFrame, docs: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """Field-level upsert: the last document per key overwrites only the fields it supplies."""
    winners = pick_winners(docs, key, order)
    return apply_upsert(store, winners, key, docs.columns, insert=True)


def update_documents(store: DataFrame, updates: DataFrame, on: str, upsert: bool = False) -> DataFrame:
    """Apply one update row per key to every matching document; optionally insert unmatched."""
    known = apply_upsert(store, updates.where(F.col(on).isNotNull()), on, updates.columns, insert=upsert)
    return known.unionByName(updates.where(F.col(on).isNull()), allowMissingColumns=True) if upsert else known


def merge_upsert(target: DataFrame, source: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """Row-level upsert: a matched key takes the winner's value in every target column."""
    shared = [c for c in target.columns if c in source.columns]
    winners = pick_winners(source, key, order, shared)
    return apply_upsert(target, winners, key, shared, insert=True).select(*target.columns)


def merge_stats(target: DataFrame, source: DataFrame, key: str, rows_before: int | None = None) -> DataFrame:
    """Counts a row-level merge of ``source`` into ``target`` reports, from per-key counts.

    staging_rows: source rows; new_records: source keys absent from the target; total_records:
    rows after the merge; updated_records: staging_rows - new_records; duplicates_dropped:
    staging_rows - distinct source keys; status: skipped for an empty source.

    ``target`` may be just the part of the table that can hold the source's keys (for a table
    partitioned by a function of the key); ``rows_before`` then gives the whole table's count.
    """
    src = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("s"))
    tgt = target.groupBy(key).agg(F.count(F.lit(1)).alias("t"))
    both = src.join(tgt, key, "full_outer")
    agg = both.agg(
        F.coalesce(F.sum("s"), F.lit(0)).alias("staging_rows"),
        F.count_if(F.col("s").isNotNull() & F.col("t").isNull()).alias("new_records"),
        F.coalesce(F.sum("t"), F.lit(0)).alias("before"),
        F.count("s").alias("src_keys"),
    )
    return agg.select(
        F.col("staging_rows").cast("bigint"),
        F.col("new_records").cast("bigint"),
        (F.col("staging_rows") - F.col("new_records")).cast("bigint").alias("updated_records"),
        ((F.lit(rows_before) if rows_before is not None else F.col("before")) + F.col("new_records"))
        .cast("bigint").alias("total_records"),
        (F.col("staging_rows") - F.col("src_keys")).cast("bigint").alias("duplicates_dropped"),
        F.when(F.col("staging_rows") > 0, "success").otherwise("skipped").alias("status"),
    )
