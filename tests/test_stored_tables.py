"""Jobs that store their tables: what lies in the folder afterwards, and calls that resume."""

import datetime as dt

import pytest

from limnoflow.plans import jobs
from limnoflow.plans.forecast import forecast_steps
from limnoflow.sources.tables import read_table
from tests.conftest import data_dir

ODD = "odd"


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (jobs.clean_readings, ""), (jobs.ingest_lab_results, "/samples"), (jobs.interpolate_lab_series, ""),
        (jobs.audit_completeness, ""), (jobs.daily_ensemble_flows, ""), (jobs.parse_drought_index, "/weeks"),
    ],
)
def test_result_is_the_stored_table(spark, tmp_path, job, folder):
    out = str(tmp_path / "out")
    rows = job(spark, data_dir(ODD), out).count()
    assert rows > 0 and spark.read.parquet(out + folder).count() == rows


def test_readings_are_pruned_by_parameter(spark, tmp_path):
    daily = jobs.clean_readings(spark, data_dir(ODD), str(tmp_path / "out")).where("parameter = 'STG'")
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(parameter" in plan and daily.count() > 0


def test_rows_that_do_not_parse_are_quarantined(spark, tmp_path):
    lab = str(tmp_path / "lab")
    jobs.ingest_lab_results(spark, data_dir(ODD), lab)
    bad = spark.read.parquet(f"{lab}/quarantine")
    assert bad.count() > 0 and bad.columns == read_table(spark, data_dir(ODD), "lab_results").columns
    weeks = str(tmp_path / "weeks")
    good = jobs.parse_drought_index(spark, data_dir(ODD), weeks).count()
    assert good + spark.read.parquet(f"{weeks}/quarantine").count() == read_table(spark, data_dir(ODD), "drought_index").count()


def test_second_refresh_of_a_store_adds_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.refresh_stage_series(spark, data_dir("sf0.001"), store).count()
    assert first > 0 and jobs.refresh_stage_series(spark, data_dir("sf0.001"), store).count() == first


def test_steps_with_nan_members_are_left_out(spark):
    time, stats = dt.datetime(2025, 6, 10, 3), ["flow_max", "flow_75p", "flow_avg", "flow_med", "flow_25p", "flow_min"]
    row = lambda reach, member, stat: (time.date(), reach, time, [member, *[1.0] * 51], *[stat] * 6)
    schema = "run_date date, reach_id long, valid_time timestamp, member_flows array<double>, " + ", ".join(f"{s} double" for s in stats)
    steps = forecast_steps(spark.createDataFrame([row(1, 1.0, 2.0), row(2, float("nan"), float("nan"))], schema))
    assert {r["reach_id"] for r in steps.collect()} == {1} and steps.count() == 57
