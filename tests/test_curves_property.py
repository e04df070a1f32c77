"""Piecewise-linear lookup against numpy's sorted search, on random curves with repeated x."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from limnoflow.operators.curves import piecewise_linear

xs_ = st.lists(st.integers(-20, 20), min_size=1, max_size=40)
qs_ = st.lists(st.one_of(st.none(), st.floats(-25, 25, allow_nan=False)), min_size=1, max_size=30)


def brute(points: list, q, extrapolate: bool):
    if q is None or len(points) < 2:
        return None
    pts = sorted(points)  # by x, then order
    x = np.array([p[0] for p in pts], dtype=float)
    n = len(pts)
    i = int(np.searchsorted(x, q, side="left"))
    if extrapolate:
        lo, hi = (0, 1) if i == 0 else (n - 2, n - 1) if i == n else (i - 1, i)
    else:
        if i == 0 or i == n:
            return None
        lo, hi = i - 1, i
    (x0, _, y0), (x1, _, y1) = pts[lo], pts[hi]
    if x1 == x0:
        return None
    return y0 + (y1 - y0) * (q - x0) / (x1 - x0)


@settings(max_examples=12, deadline=None)
@given(xs_, qs_, st.booleans())
def test_lookup_matches_sorted_search(spark, xs, qs, extrapolate):
    points = [(float(x), float(k), float(3 * x + k % 5)) for k, x in enumerate(xs)]
    curve = spark.createDataFrame([("c", x, o, y) for x, o, y in points], "key string, x double, o double, y double")
    queries = spark.createDataFrame([("c", i, q) for i, q in enumerate(qs)], "key string, qid int, q double")
    got = piecewise_linear(curve, queries, ["key"], "x", "y", "q", "out", extrapolate, order="o").toPandas()
    got = got.sort_values("qid")
    for q, have in zip(qs, got["out"]):
        want = brute(points, q, extrapolate)
        if want is None:
            assert have is None or have != have
        else:
            assert abs(have - want) <= 1e-9 * max(1.0, abs(want))
