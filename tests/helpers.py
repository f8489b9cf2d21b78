"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ("text_lines", "staff_lines", "staff", "point_lines", "points", "seed_centroids")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _norm_value(v, digits: int):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, datetime.date):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).isoformat()
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    return v


def rows(frame: pd.DataFrame, digits: int = 9) -> list[tuple]:
    """Rows of a pandas frame as sorted, normalised tuples (order-free comparison)."""
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_frame: pd.DataFrame, digits: int = 9) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_frame.columns)
    a, b = rows(got, digits), rows(duck_frame, digits)
    assert len(a) == len(b)
    if a != b:
        diff_a = [r for r in a if r not in set(b)][:3]
        diff_b = [r for r in b if r not in set(a)][:3]
        raise AssertionError(f"rows differ: spark-only {diff_a}, reference-only {diff_b}")


def close_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> bool:
    if len(got) != len(want):
        return False
    for g, w in zip(got, want):
        for x, y in zip(g, w):
            if isinstance(x, tuple):
                if not all(math.isclose(a, b, rel_tol=rel, abs_tol=1e-9) for a, b in zip(x, y)):
                    return False
            elif isinstance(x, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
