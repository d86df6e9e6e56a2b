"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str, sql: str, tables: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    for name, path in (tables or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, digits: int):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.{digits}g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.{digits}g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, _dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, digits: int = 10, tables: dict | None = None):
    """Spark rows equal DuckDB rows as multisets, with doubles compared to ``digits`` figures."""
    cols, expected = duck(root, sql, tables)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(tuple(_norm(v, digits) for v in r) for r in rows_of(df))
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]} n={sum(got.values())}/{sum(want.values())}"
