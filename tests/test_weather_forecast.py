"""Weather forecasts of one made-up lake with a single grid cell, worked out by hand."""

import datetime as dt

import pytest

from limnoflow.functions import units as U
from limnoflow.plans.forecast import forecast_tributary_conditions

RUN = dt.date(2025, 6, 10)
AT = [dt.datetime(2025, 6, 10, h) for h in (0, 3, 6)]


@pytest.fixture(scope="module")
def tables(spark):
    steps = {"u10": (3.0, 6.0, 0.0), "v10": (4.0, 8.0, 0.0), "t2m": (290.0, 292.0, 294.0), "tp": (0.0, 0.002, 0.005), "ssrd": (0.0, 5.4e6, 1.62e7)}
    grid = [(RUN, t, 26.0, -81.0, name, v) for name, values in steps.items() for t, v in zip(AT, values, strict=True)]
    sites = [("WX0_A", "x", "weather"), ("WX1_B", "x", "weather")]
    packed = [(s, 26.0, -81.0, AT[0], dt.datetime(2025, 6, 10, 4), 3600, [v, v, v, v]) for s, v in (("WX0_A", 0.01), ("WX1_B", 0.03))]
    return {
        "sites": spark.createDataFrame(sites, "station string, lake string, kind string"),
        "coordinates": spark.createDataFrame([("WX0_A", 26.0, -81.0), ("WX1_B", 26.1, -81.0)], "station string, lat double, lon double"),
        "grid": spark.createDataFrame(grid, "run_date date, valid_time timestamp_ntz, lat double, lon double, variable string, value double"),
        "packed": spark.createDataFrame(packed, "site string, lat double, lon double, start_time timestamp_ntz, end_time timestamp_ntz, step_seconds int, et_values array<double>"),
    }


def expected():
    (wa, wb), (ra, rb), (sa, sb) = U.WIND_CALIBRATION, U.RAIN_CALIBRATION, U.RADIATION_CALIBRATION
    return {
        "wind": sum(wa + wb * s for s in (5, 10, 0)) / 3, "rain": (ra + rb * 5.0) * U.MM_TO_IN,
        "radiation": sum(max(0.0, sa + sb * kw) for kw in (0.5, 1.0)) / 2,
        "point_rain": (ra + rb * 2.0) * U.MM_TO_IN, "point_wind": wa + wb * 10,
    }


def test_weekly_tributary_forecast(spark):
    days = [RUN + dt.timedelta(k) for k in range(3)]  # Tuesday to Thursday
    balance = spark.createDataFrame([("x", RUN, 1, d, 1233.48 * k) for k, d in enumerate(days, 1)], "lake string, run_date date, member int, date date, netflow_cmd double")
    members = spark.createDataFrame([(RUN, 7, 1, d, U.CFS_TO_CMD * k) for k, d in enumerate(days, 1)], "run_date date, reach_id long, member int, date date, flow_cmd double")
    structures = spark.createDataFrame([("x", "G65-A", 7)], "lake string, structure string, reach_id long")
    weather = spark.createDataFrame([("x", RUN, d, 0.5, 0.2) for d in days], "lake string, run_date date, date date, rain_in double, et_in double")
    index = spark.createDataFrame([(RUN, dt.date(2025, 6, 13), -1.5)], "run_date date, week_end date, pi double")
    (r,) = forecast_tributary_conditions(balance, members, structures, weather, index).collect()
    assert (r["net_rain_in"], r["net_inflow_cfd"], r["main_cfs"], r["pi"]) == pytest.approx((0.9, 2 * 43560, 2, -1.5))
    assert r["week_end"] == dt.date(2025, 6, 13)
