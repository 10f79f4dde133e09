"""Shared helpers: DuckDB over the stored tables, and multiset comparison."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

from civispark import tables

LIBRARY = Path(__file__).resolve().parents[1] / "civispark"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables.TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def reference_sql(relative: str) -> str:
    return (LIBRARY / relative).read_text(encoding="utf-8")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
