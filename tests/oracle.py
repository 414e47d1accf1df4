"""Helpers to compare Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ["export_files", "order_lines", "kpi_requests"]


def duck(source_dir: str, threads: int | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    if threads:
        con.execute(f"SET threads TO {threads}")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    _SOURCES[id(con)] = source_dir
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    try:
        rel = con.sql(sql)
        rows = rel.fetchall()
    except duckdb.InternalException:
        # DuckDB's parallel executor can trip an internal assertion on some
        # wide plans; the same statement single-threaded is unaffected.
        rel = _single_threaded(con).sql(sql)
        rows = rel.fetchall()
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in r) for r in rows]


_SOURCES: dict[int, str] = {}


def _single_threaded(con):
    fresh = duck(_SOURCES[id(con)], threads=1)
    _SOURCES[id(fresh)] = _SOURCES[id(con)]
    return fresh


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same columns and the same multiset of rows."""
    sc, sr = rows_of_spark(spark_df)
    dc, dr = rows_of_duck(con, sql)
    if sc != dc:
        return f"columns differ: spark={sc} duck={dc}"
    key = repr
    a, b = sorted(sr, key=key), sorted(dr, key=key)
    if a == b:
        return None
    only_s = [r for r in a if r not in b][:limit]
    only_d = [r for r in b if r not in a][:limit]
    return f"rows differ ({len(a)} vs {len(b)}): spark-only={only_s} duck-only={only_d}"
