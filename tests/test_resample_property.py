"""Dense resampling on random sparse series: every bucket from first to last, empty ones included."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from limnoflow.operators.calendar import resample_dense

day_offsets = st.lists(st.integers(0, 1200), min_size=1, max_size=25, unique=True)


def label(kind: str, d: dt.date) -> dt.date:
    if kind == "week":
        return d + dt.timedelta(days=(4 - d.weekday()) % 7)  # the Friday ending a Saturday-to-Friday week
    if kind == "month":
        return (pd.Timestamp(d) + pd.offsets.MonthEnd(0)).date()
    return dt.date(d.year, 12, 31)


def next_label(kind: str, b: dt.date) -> dt.date:
    if kind == "week":
        return b + dt.timedelta(days=7)
    if kind == "month":
        return (pd.Timestamp(b) + pd.offsets.MonthEnd(1)).date()
    return dt.date(b.year + 1, 12, 31)


@settings(max_examples=10, deadline=None)
@given(day_offsets, st.sampled_from(["week", "month", "year"]))
def test_resample_dense_matches_python(spark, offsets, kind):
    start = dt.date(2019, 12, 27)
    rows = [("s", start + dt.timedelta(days=o), float(o % 7) if o % 5 else None) for o in offsets]
    df = spark.createDataFrame(rows, "station string, date date, value double")
    got = resample_dense(df, ["station"], kind, "bucket").toPandas().sort_values("bucket")

    by_bucket: dict = {}
    for _, d, v in rows:
        by_bucket.setdefault(label(kind, d), []).append(v)
    expected = []
    b, last = min(by_bucket), max(by_bucket)
    while b <= last:
        vs = [v for v in by_bucket.get(b, []) if v is not None]
        expected.append((b, sum(vs), sum(vs) / len(vs) if vs else None, len(vs)))
        b = next_label(kind, b)

    assert list(got["bucket"]) == [e[0] for e in expected]
    assert list(got["n_days"]) == [e[3] for e in expected]
    for s, m, e in zip(got["sum"], got["mean"], expected):
        assert abs(s - e[1]) < 1e-9
        assert (m is None or m != m) if e[2] is None else abs(m - e[2]) < 1e-9
