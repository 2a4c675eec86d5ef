"""Helpers that compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ["members", "dependents", "claims", "claim_details", "transactions", "feed_lines"]


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{data_dir}/{feed}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = Counter(tuple(normalize(v) for v in r) for r in rel.fetchall())
    con.close()
    return names, rows


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(normalize(v) for v in r) for r in df.collect())


def assert_same(df, data_dir: str, sql: str) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(data_dir, sql)
    assert s_names == d_names
    missing, extra = d_rows - s_rows, s_rows - d_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
