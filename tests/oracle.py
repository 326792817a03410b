"""Comparison of a Spark result with a DuckDB statement over the same store."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "activity_feed", "lap_feed", "seen_ids", "device_activities", "device_splits", "activity_fixes", "plan_aliases",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, pd.Timestamp):
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            f = float(v)
            return (1, str(int(f)) if f.is_integer() else f"{f:.6g}")
        return (1, str(v))
    return tuple(one(v) for v in t)


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert that a Spark DataFrame and a DuckDB statement return the same bag of rows."""
    columns = columns or spark_df.columns
    got = rows(spark_df.toPandas(), columns)
    want = rows(duckdb_result(root, sql), columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(same(x, y) for x, y in zip(g, w)):
            raise AssertionError(f"row differs:\n spark  {g}\n duckdb {w}")
    return len(got)
