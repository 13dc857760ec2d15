"""Where the test tables lie, and comparisons of Spark results with DuckDB statements over them."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def duckdb_result(tables_dir: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the named tables as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_matches_sql(spark_df, tables_dir: str, sql: str, tables: list[str]) -> None:
    """Same column names and the same multiset of rows as the DuckDB statement."""
    names, rows = duckdb_result(tables_dir, sql, tables)
    assert sorted(spark_df.columns) == sorted(names)
    assert_same_rows(spark_df.select(*names), rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def assert_same_rows(spark_df, expected_rows) -> None:
    """Same multiset of rows; floats agree after rounding to 6 decimals, give or take one unit in the last."""
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(expected_rows)
    missing = list((want - got).elements())
    extra = list((got - want).elements())
    unmatched = []
    for row in missing:
        hit = next((i for i, e in enumerate(extra) if len(e) == len(row) and all(map(_close, row, e))), None)
        if hit is None:
            unmatched.append(row)
        else:
            extra.pop(hit)
    assert not unmatched and not extra, f"missing {unmatched[:5]} extra {extra[:5]}"
