"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from matchday.sources.tables import table_path

TABLES = ("leagues", "listing_pages", "match_pages", "ledger", "raw_files")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return f"only in spark: {only_s}\nonly in duckdb: {only_d}"
