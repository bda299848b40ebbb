"""Comparison helpers for DataFrames against DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01"))) if value.as_tuple().exponent < 0 else str(value)
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalize(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(normalize(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(normalize(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df, con, sql, columns=None):
    cols = columns or df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows only in oracle: {list(missing.items())[:5]}; rows only in Spark: {list(extra.items())[:5]}"
    )
