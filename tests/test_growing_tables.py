"""Steps whose memory must not grow with the tables: what is broadcast, and how many rows one task takes."""

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from limnoflow.operators import readings as R
from limnoflow.plans import jobs
from limnoflow.plans.forecast import extend_with_climatology, forecast_nitrate_loads, forecast_runoff, missing_forecast_dates
from limnoflow.plans.history import dense_daily_flow, structure_flow_panel


def plan(df):
    with redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def joins(df):
    return set(re.findall(r"\w+Join\b", plan(df)))


def interpolated(spark):
    """One series with a value on every day of 2024: a single row until its days are made."""
    days = F.explode(F.sequence(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 12, 31)))).alias("date")
    return spark.createDataFrame([("S", 25, 2.0)], "station string, test_number int, value double").select("*", days)


def test_measured_days_are_found_without_broadcasting_the_calendar(spark):
    structures = spark.createDataFrame([("G1", "L")], "station string, lake string")
    daily = spark.createDataFrame([("G1", "FLOW", dt.date(2024, 1, 2), 1.0)], "station string, parameter string, date date, value double")
    measured = dense_daily_flow(daily, structures).where("flow_cmd is not null")
    assert joins(measured) == {"SortMergeJoin"}
    assert [r.date for r in measured.collect()] == [dt.date(2024, 1, 2)]


def test_gauges_are_matched_with_their_flows_by_month_and_not_by_day(spark):
    structures = spark.createDataFrame([("G1", "L"), ("G2", "L")], "station string, lake string")
    flows = [("G1", "FLOW", dt.date(2024, 1, 31), 1.0), ("G1", "FLOW", dt.date(2024, 2, 29), 2.0), ("G1", "FLOW", dt.date(2024, 3, 2), 3.0),
             ("G1", "STG", dt.date(2024, 2, 1), 4.0), ("G3", "FLOW", dt.date(2024, 2, 1), 5.0)]
    daily = spark.createDataFrame(flows, "station string, parameter string, date date, value double")
    panel = structure_flow_panel(daily, structures, dt.date(2024, 1, 30), dt.date(2024, 3, 1))
    assert not re.search(r"hashpartitioning\(station#\d+, date#\d+", plan(panel))
    rows = panel.collect()
    days = [dt.date(2024, 1, 30) + dt.timedelta(k) for k in range(32)]
    assert sorted((r.station, r.date) for r in rows) == [(g, d) for g in ("G1", "G2") for d in days]
    assert {(r.station, r.date): r.d for r in rows if r.d is not None} == {("G1", dt.date(2024, 1, 31)): 1.0, ("G1", dt.date(2024, 2, 29)): 2.0}


def test_more_gauges_are_spread_over_more_tasks(spark, monkeypatch):
    structures = spark.createDataFrame([(f"G{k}",) for k in range(50)], "station string")
    days = spark.createDataFrame([("G1", dt.date(2024, 1, 1))], "station string, date date")
    assert jobs.by_gauge(days, structures) is days
    monkeypatch.setattr(R, "READINGS_A_TASK", 6025)
    assert jobs.by_gauge(days, structures).rdd.getNumPartitions() == 50


def test_uncovered_horizon_dates_are_found_without_broadcasting_the_series(spark):
    runs = spark.createDataFrame([(dt.date(2024, 12, 20),), (dt.date(2023, 12, 20),)], "run_date date")
    missing = missing_forecast_dates(interpolated(spark), runs)
    assert joins(missing) == {"SortMergeJoin"}
    early = [dt.date(2023, 12, 20) + dt.timedelta(k) for k in range(12)]
    late = [dt.date(2025, 1, 1) + dt.timedelta(k) for k in range(4)]
    assert sorted(r.date for r in missing.collect()) == early + late


def test_series_are_extended_without_broadcasting_them(spark):
    runs = spark.createDataFrame([(dt.date(2024, 12, 20),)], "run_date date")
    extended = extend_with_climatology(interpolated(spark), runs)
    assert joins(extended) == {"SortMergeJoin"}
    rows = extended.orderBy("date").collect()
    assert [r.source for r in rows] == ["observed"] * 12 + ["climatology"] * 4
    assert {r.value for r in rows} == {2.0}


def test_forecast_flows_are_matched_without_broadcasting_them(spark, tmp_path):
    day = dt.date(2024, 12, 20)
    spark.createDataFrame([(day, 1, 1, day, 2.0), (day, 2, 1, day, 3.0)], "run_date date, reach_id long, member int, date date, flow_cmd double") \
        .write.parquet(f"{tmp_path}/members")
    members = spark.read.parquet(f"{tmp_path}/members")
    structures = spark.createDataFrame(
        [("L", "G79-1", "G79-1", 1, "S"), ("L", "G77-1", "G77-1", 2, None)],
        "lake string, station string, structure string, reach_id long, sampler string")
    nitrate = spark.createDataFrame([("S", day, day, 0.5)], "station string, run_date date, date date, value double")
    loads = forecast_nitrate_loads(members, structures, nitrate, members.select("run_date").distinct())
    assert "BroadcastHashJoin" not in joins(loads)
    assert [r.load_mg for r in loads.where("station = 'G79-1' and load_mg is not null").collect()] == [1000 * 2.0 * 0.5]
    runoff = forecast_runoff(members, structures)
    assert not re.search(r"BroadcastHashJoin \[reach_id#\d+L\], \[reach_id#\d+L\], Inner, BuildLeft", plan(runoff))
    assert runoff.count() == 1


def test_a_larger_extract_is_cleaned_by_more_tasks(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    rows = [("D", "G1", "FLOW", "cfs", start + dt.timedelta(k), 1.0, None, start + dt.timedelta(k)) for k in range(300)]
    readings = spark.createDataFrame(rows, "dbkey string, site_code string, parameter_code string, unit_code string, "
                                     "reading_time timestamp_ntz, value double, qualifier string, received_at timestamp_ntz")
    catalog = spark.createDataFrame([("D", "G1")], "dbkey string, station string")
    assert R.cleaning_tasks(readings) is None
    monkeypatch.setattr(R, "READINGS_A_TASK", 1)
    daily = R.station_daily_values(readings, catalog, ["FLOW"])
    assert re.search(r"hashpartitioning\(dbkey#\d+, date#\d+, 300\)", plan(daily))
    assert re.search(r"hashpartitioning\(station#\d+, date#\d+, 300\)", plan(daily))
    assert daily.count() == 300
