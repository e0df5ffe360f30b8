"""Compare a Spark result with a expected-result SQL query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "sales_rows", "workbook_cells", "datasets", "accounts", "analysis_results",
    "purge_requests", "holiday_calendar", "ramadan_periods",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) if abs(v) < 1e12 else float(f"{v:.{places + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, sql: str, source_dir: str, places: int = 6, rel: float = 1e-9):
    """Both sides hold the same multiset of rows (floats compared after rounding)."""
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    con = duck(source_dir)
    want_rel = con.sql(sql)
    assert [c.lower() for c in want_rel.columns] == [c.lower() for c in columns], (
        want_rel.columns, columns)
    want = [tuple(r) for r in want_rel.fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    g = sorted((tuple(_norm(v, places) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v, places) for v in r) for r in want), key=_sort_key)
    mismatches = []
    for a, b in zip(g, w):
        if a != b and not _close(a, b, rel):
            mismatches.append((a, b))
    assert not mismatches, mismatches[:5]


def _sort_key(row):
    exact = tuple("" if isinstance(x, float) else repr(x) for x in row)
    return exact, tuple(round(x, 2) if isinstance(x, float) else 0 for x in row)


def _close(a, b, rel):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
