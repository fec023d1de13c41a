"""Comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "card_txns",
    "subscription_feed",
    "ledger_corrections",
    "company_ref",
    "merchant_ref",
    "cashback_policy",
    "tool_prices",
    "tool_assignments",
    "card_batches",
    "billing_runs",
)


def run_reference(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, float)):
        return float(value)
    return value


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 4):.4f}"))
        else:
            key.append((1, str(v)))
    return tuple(key)


def _close(a, b, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
        isinstance(a, bool) or isinstance(b, bool)
    ):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=abs_tol)
    return a == b


def assert_same_rows(
    actual_cols, actual_rows, expected_cols, expected_rows, ordered=False, abs_tol=1e-6
):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    actual = [tuple(_norm(v) for v in r) for r in actual_rows]
    expected = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for col, x, y in zip(actual_cols, a, e):
            assert _close(x, y, abs_tol), f"row {i} column {col}: {x!r} != {y!r}\n{a}\n{e}"


def check_query(spark, fn, sql, tables_dir, ordered=False, abs_tol=1e-6):
    df = fn(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = run_reference(sql, tables_dir)
    assert_same_rows(df.columns, rows, cols, expected, ordered=ordered, abs_tol=abs_tol)
