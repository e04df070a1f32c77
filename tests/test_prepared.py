"""The prepared tables: what they read, and forecasts followed by hand from steps to loads."""

import datetime as dt
import math

import pytest
from limnoflow.functions.units import ATMOSPHERIC_P_LOAD_MG
from limnoflow.plans import prepare
from limnoflow.plans.forecast import verify_flows
from limnoflow.sources.tables import read_table
from tests.conftest import data_dir

RUN = dt.date(2025, 6, 10)


def test_history_cleans_the_readings_once_and_prunes_them_by_parameter(spark, tmp_path):
    out = str(tmp_path / "out")
    history = prepare.prepare_history(spark, data_dir("sf0.001"), out)
    lakes = read_table(spark, data_dir("sf0.001"), "structures").select("lake").distinct().count()
    assert history.count() == lakes * 6025 == spark.read.parquet(f"{out}/history").count()
    stored = {f.name for f in (tmp_path / "out" / "station_days").iterdir()}
    assert {"parameter=FLOW", "parameter=STG", "parameter=RAIN"} <= stored
    winds = spark.read.parquet(f"{out}/station_days").where("parameter = 'WNDS'")
    assert "PartitionFilters: [isnotnull(parameter" in winds._jdf.queryExecution().executedPlan().toString()


def test_a_second_reconciliation_finds_nothing(spark, tmp_path):
    base = str(tmp_path / "stream")
    assert prepare.reconcile_readings(spark, data_dir("sf0.001"), base).count() > 0
    assert prepare.reconcile_readings(spark, data_dir("sf0.001"), base).count() == 0


def test_flows_are_judged_on_the_same_cases(spark):
    member = "run_date date, reach_id long, member int, date date, flow_cmd double"
    days = [RUN + dt.timedelta(k) for k in range(3)]
    corrected = spark.createDataFrame([(RUN, 1, m, d, v) for d in days[:2] for m, v in ((1, 10.0), (2, 20.0))], member)
    raw = spark.createDataFrame([(RUN, 1, m, d, v) for d in days for m, v in ((1, 30.0), (2, 50.0))], member)
    observed = spark.createDataFrame([(1, days[0], 20.0), (1, days[2], 1.0)], "reach_id long, date date, flow_cmd double")
    found = {r["flows"]: tuple(r)[2:] for r in verify_flows(corrected, raw, observed).collect()}
    assert found == {"corrected": (0, 1, -5.0, 5.0, 1.0), "raw": (0, 1, 20.0, 20.0, 0.0)}


@pytest.fixture(scope="module")
def forecast(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("forecast"))
    return prepare.prepare_forecast(spark, data_dir("sf0.001"), out).toPandas(), spark.read.parquet(f"{out}/flows").toPandas()


def test_forecast_follows_from_the_stored_flows(spark, forecast):
    rows, flows = forecast
    structures = read_table(spark, data_dir("sf0.001"), "structures").toPandas()
    members = flows[~flows["series"].str.startswith("flow_")]
    flow = {(str(r.run_date), r.reach_id, int(r.series), str(r.date)): r.flow_cmd for r in members.itertuples()}
    assert not rows.duplicated(["lake", "run_date", "member", "date"]).any() and flows["corrected"].any()
    picked = rows.sort_values(["lake", "run_date", "date", "member"]).iloc[::397]
    assert len(picked) > 5
    for r in picked.itertuples():
        own = structures[(structures["lake"] == r.lake) & structures["reach_id"].notna()]
        at = lambda reach: flow.get((str(r.run_date), int(reach), r.member, str(r.date)), math.nan)
        total = lambda roles: sum(q for q in map(at, own[own["role"].isin(roles)]["reach_id"].unique()) if not math.isnan(q))
        assert r.inflow_cmd == pytest.approx(total(["direct", "culvert"]))
        assert r.outflow_cmd == pytest.approx(total(["reversible", "withdrawal"]))
        loads = [math.exp(s.p_a * math.log(q + 1e-8) ** s.p_b) for s in own[own["p_a"].notna()].itertuples() if (q := at(s.reach_id)) >= 1]
        if not math.isnan(r.phosphorus_load):
            assert r.phosphorus_load == pytest.approx(sum(loads) + ATMOSPHERIC_P_LOAD_MG)


def test_input_gaps_make_up_the_span(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(k) for k in range(6)]
    values = {"a": [None, 1.0, None, None, 0.0, None], "b": [None] * 6, "c": [1.0] * 6}
    rows = [("x", d, *(values[c][k] for c in values)) for k, d in enumerate(days)]
    gaps = prepare.missing_stretches(spark.createDataFrame(rows, "lake string, date date, a double, b double, c double"))
    found = sorted((r["input"], r["start_date"].day, r["end_date"].day, r["n_days"], r["place"]) for r in gaps.collect())
    assert found == [("a", 1, 1, 1, "start"), ("a", 3, 4, 2, "inside"), ("a", 6, 6, 1, "end"), ("b", 1, 6, 6, "empty")]
