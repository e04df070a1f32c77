"""Boundary cases with hand-computed expectations, on small rows built here."""

import math
import datetime as dt

import pytest
from limnoflow.functions.dates import leap_slot, parse_lab_timestamp, week_end_friday
from limnoflow.functions.quality import is_counted, parse_plain_decimal
from limnoflow.operators.calendar import resample_dense
from limnoflow.operators.curves import piecewise_linear
from limnoflow.operators.samples import interpolate_daily


def D(s):
    return dt.date.fromisoformat(s)


def one(df, col):
    return [r[col] for r in df.collect()]


def test_missing_reading_mask(spark):
    df = spark.createDataFrame(
        [(0.0, "M"), (-99999.9, None), (-99998.0, None), (5.0, None), (7.0, "N"), (None, "A"), (3.0, "E")],
        "value double, qualifier string",
    )
    got = [r.c for r in df.select(is_counted("value", "qualifier").alias("c")).collect()]
    assert got == [False, False, True, True, False, False, True]


def test_lab_text_parsing(spark):
    df = spark.createDataFrame(
        [("2017-10-15 14:54:00", " 0.153 "), ("23-Dec-2018 13:32", "<0.004"), ("05-Jan-85", "ND"),
         ("07-Jun-15", ""), ("N/A", "0,042"), ("2020-02-30 10:00:00", "-0.002")],
        "c string, v string",
    )
    rows = df.select(parse_lab_timestamp("c").alias("t"), parse_plain_decimal("v").alias("x")).collect()
    assert rows[0].t == dt.datetime(2017, 10, 15, 14, 54) and rows[0].x == 0.153
    assert rows[1].t == dt.datetime(2018, 12, 23, 13, 32) and rows[1].x is None
    assert rows[2].t == dt.datetime(1985, 1, 5)
    assert rows[3].t == dt.datetime(2015, 6, 7)
    assert rows[4].t is None and rows[4].x is None
    assert rows[5].t is None and rows[5].x == -0.002


def test_interpolation_linear_in_days_and_skips_negative(spark):
    rows = [("S", 25, D("2024-01-01"), 1.0), ("S", 25, D("2024-01-03"), -9.0), ("S", 25, D("2024-01-05"), 3.0)]
    rows += [("S", 25, D(f"2024-02-{d:02d}"), None) for d in range(1, 9)]  # null days count toward the minimum
    df = spark.createDataFrame(rows, "station string, test_number int, date date, value double")
    out = interpolate_daily(df).orderBy("date").collect()
    assert [r.date for r in out] == [D(f"2024-01-0{i}") for i in range(1, 6)]
    assert [r.value for r in out] == pytest.approx([1, 1.5, 2, 2.5, 3])
    assert [r.is_observed for r in out] == [True, False, False, False, True]


def test_interpolation_skips_short_series(spark):
    df = spark.createDataFrame([("S", 25, D("2024-01-01"), 1.0), ("S", 25, D("2024-01-05"), 2.0)],
                               "station string, test_number int, date date, value double")
    assert interpolate_daily(df).count() == 0


def test_weekly_buckets_saturday_to_friday(spark):
    df = spark.createDataFrame([("s", "p", D("2024-01-05"), 1.0), ("s", "p", D("2024-01-06"), 2.0),
                                ("s", "p", D("2024-01-26"), 4.0)],
                               "station string, parameter string, date date, value double")
    out = resample_dense(df, ["station", "parameter"], "week", "week_end").orderBy("week_end").collect()
    assert [r.week_end for r in out] == [D("2024-01-05"), D("2024-01-12"), D("2024-01-19"), D("2024-01-26")]
    assert [r.sum for r in out] == [1, 2, 0, 4]
    assert [r.mean for r in out] == [1, 2, None, 4]
    assert [r.n_days for r in out] == [1, 1, 0, 1]


def test_week_label_and_leap_slot(spark):
    df = spark.createDataFrame([(D("2024-01-06"),), (D("2023-03-01"),), (D("2024-03-01"),), (D("2024-02-29"),)],
                               "d date")
    rows = df.select(week_end_friday("d").alias("w"), leap_slot("d").alias("s")).collect()
    assert rows[0].w == D("2024-01-12")
    assert [r.s for r in rows[1:]] == [61, 61, 60]


def test_curve_extrapolates_both_ends(spark):
    pts = spark.createDataFrame([("L", 14.0, 400.0), ("L", 10.0, 100.0), ("L", 12.0, 200.0)],
                                "lake string, x double, y double")
    q = spark.createDataFrame([("L", 9.0), ("L", 12.0), ("L", 13.0), ("L", 15.0), ("L", None)],
                              "lake string, stage double")
    out = piecewise_linear(pts, q, ["lake"], "x", "y", "stage", "v", extrapolate=True)
    got = {r.stage: r.v for r in out.collect()}
    assert got == {9.0: 50.0, 12.0: 200.0, 13.0: 300.0, 15.0: 500.0, None: None}
    strict = piecewise_linear(pts, q, ["lake"], "x", "y", "stage", "v", extrapolate=False)
    got = {r.stage: r.v for r in strict.collect()}
    assert got[9.0] is None and got[15.0] is None and got[13.0] == 300.0
