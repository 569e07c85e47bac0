"""Compare a Spark DataFrame with equivalent SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits=9):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of_spark(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_sql(folder: str, sql: str):
    con = duck(folder)
    try:
        return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(df, folder: str, sql: str):
    got = Counter(rows_of_spark(df))
    want = Counter(rows_of_sql(folder, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
    return sum(want.values())
