"""Bag comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("payments", "chargebacks", "feed_lines", "dim_members")


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(tables_dir: str, statement: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(statement)
    return list(rel.columns), [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, tables_dir: str, statement: str):
    cols, rows = duck(tables_dir, statement)
    assert list(df.columns) == cols
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(rows)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert got == want, f"missing {missing} extra {extra}"
