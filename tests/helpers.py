"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ["dim_site", "dim_customer", "dim_carrier", "dim_product", "dim_category", "fact_jobs",
              "fact_comms", "fact_incidents", "fact_automation_events", "automations",
              "api_requests", "feedback"]


def duckdb_result(raw_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.strftime("%Y-%m-%d") if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if len(v.isoformat()) == 10 else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if v is pd.NA:
        return None
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x)
                                            for x in r))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a, e = normalized_rows(actual, cols), normalized_rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, tol) for x, y in zip(ra, re_)), f"{ra} != {re_}"
