"""Comparing a Spark result with rows from DuckDB or from hand-made expectations."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "gauge_readings", "lab_results", "series_catalog", "station_sites", "structures", "rating_curves",
    "reach_forecasts", "reach_history", "weather_grid", "packed_et", "drought_index",
    "lakes", "farm_canal_flows", "operations_history", "lab_deliveries", "model_files",
)


def duckdb_rows(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _cell_key(x):
    if x is None:
        return (0, 0.0, "")
    if isinstance(x, (bool, int, float)):
        return (1, float(x), "")
    return (2, 0.0, str(x))


def _key(row):
    return tuple(_cell_key(x) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, absolute: float = 1e-9):
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = sorted(rows(actual, cols), key=_key)
    e = sorted(rows(expected, cols), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(x, y, rel_tol=rel, abs_tol=absolute)
            else:
                ok = x == y
            if not ok:
                bad.append((c, ra, re_))
                break
        if len(bad) > 5:
            break
    assert not bad, f"{len(bad)}+ mismatching rows, first: {bad[:3]}"
