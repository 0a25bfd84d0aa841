"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ("landing_files", "archive_lines", "station_registry")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df: DataFrame, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_rows(df: DataFrame, con, sql: str, columns=None, ignore=()) -> None:
    cols = [c for c in (columns or df.columns) if c not in ignore]
    got, want = rows_of_spark(df, cols), rows_of_sql(con, sql, cols)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
