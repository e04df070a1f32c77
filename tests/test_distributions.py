"""Monthly flow distributions and quantile mapping against a brute-force pandas version.

The brute force builds each curve straight from the written rule (edges by
repeated addition of the bin width, shares by counting, plateaus smoothed by
walking the points) and maps values with a sorted search, over the whole
landed tables, so the Spark plans' keys, joins and de-duplication are checked
row by row.
"""

import math

import numpy as np
import pandas as pd
import pytest
from limnoflow.plans import jobs
from tests.conftest import data_dir


def brute_cdf(values: np.ndarray) -> list[tuple[int, float, float]]:
    """(bin, edge, prob) of the smoothed histogram CDF of ``values``."""
    n = len(values)
    hi, lo = float(math.ceil(values.max())), float(math.floor(values.min()))
    if hi == lo:
        hi += 0.1
    h = (hi - lo) / math.ceil(1 + 3.322 * math.log10(n))
    edges = []
    k = 0
    while -h + k * h < hi + 2 * h:
        edges.append(-h + k * h)
        k += 1
    raw = [float(((values >= edges[0]) & (values < e)).sum()) / n for e in edges[1:]]
    prob = list(raw)
    start = 0
    for i in range(1, len(raw) + 1):
        if i == len(raw) or raw[i] != raw[start]:
            if start > 0:
                p, c = raw[start - 1], raw[start]
                for j in range(1, i - start):
                    prob[start + j - 1] = c - (c - p) / 2 ** j
            start = i
    return [(b, edges[b + 1], prob[b]) for b in range(len(raw))]


def brute_lookup(xs: np.ndarray, ys: np.ndarray, q: float) -> float | None:
    """Linear y at q on segments (x_i, x_i+1]; null outside the curve or on a zero-width segment."""
    i = int(np.searchsorted(xs, q, side="left"))
    if i == 0 or i == len(xs):
        return None
    x0, x1, y0, y1 = xs[i - 1], xs[i], ys[i - 1], ys[i]
    if x1 == x0:
        return None
    return y0 + (y1 - y0) * (q - x0) / (x1 - x0)


def monthly_curves(df: pd.DataFrame, key: str, time: str, value: str) -> dict:
    out = {}
    v = df[df[value].notna()]
    for (k, m), g in v.groupby([v[key], pd.to_datetime(v[time]).dt.month]):
        out[(k, m)] = brute_cdf(g[value].to_numpy(dtype=float))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_histogram_cdf_matches_brute_force(spark, sf):
    root = data_dir(sf)
    hist = pd.read_parquet(f"{root}/reach_history.parquet").drop_duplicates(["reach_id", "sim_date"])
    expected = monthly_curves(hist, "reach_id", "sim_date", "flow_cms")
    got = jobs.histogram_cdf(spark, root).toPandas()
    assert len(got) == sum(len(c) for c in expected.values())
    for (reach, month), g in got.groupby(["reach_id", "month"]):
        pts = sorted(expected[(reach, month)])
        g = g.sort_values("bin")
        assert list(g["bin"]) == [p[0] for p in pts]
        assert np.allclose(g["edge"], [p[1] for p in pts], rtol=1e-9, atol=1e-9)
        assert np.allclose(g["prob"], [p[2] for p in pts], rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bias_correct_history_matches_brute_force(spark, sf):
    root = data_dir(sf)
    hist = pd.read_parquet(f"{root}/reach_history.parquet").drop_duplicates(["reach_id", "sim_date"])
    structures = pd.read_parquet(f"{root}/structures.parquet")
    gauges = structures[structures["reach_id"].notna()].groupby("reach_id")["station"].min()
    observed = jobs.impute_same_day(spark, root).toPandas()
    observed = observed.merge(gauges.rename("station").reset_index(), on="station")
    s_curves = monthly_curves(hist, "reach_id", "sim_date", "flow_cms")
    o_curves = monthly_curves(observed, "reach_id", "date", "flow_cms")

    rows = {}
    for r in hist[hist["flow_cms"].notna()].itertuples(index=False):
        key = (r.reach_id, pd.Timestamp(r.sim_date).month)
        corrected = None
        if key in s_curves and key in o_curves:
            s = sorted(s_curves[key], key=lambda p: (p[1], p[0]))
            p = brute_lookup(np.array([x[1] for x in s]), np.array([x[2] for x in s]), r.flow_cms)
            if p is not None:
                o = sorted(o_curves[key], key=lambda p: (p[2], p[0]))
                corrected = brute_lookup(np.array([x[2] for x in o]), np.array([x[1] for x in o]), p)
        rows[(r.reach_id, pd.Timestamp(r.sim_date).date())] = (r.flow_cms, corrected)

    got = jobs.bias_correct_history(spark, root).toPandas()
    assert len(got) == len(rows)
    n_mapped = 0
    for r in got.itertuples(index=False):
        simulated, corrected = rows[(r.reach_id, r.date)]
        assert r.simulated == pytest.approx(simulated)
        if corrected is None:
            assert r.corrected is None or pd.isna(r.corrected)
        else:
            n_mapped += 1
            assert r.corrected == pytest.approx(corrected, rel=1e-9, abs=1e-9)
    assert n_mapped > 0
