"""Jobs: each product as a function of a Spark session and the folder of landed tables.

Every job reads only the tables and columns it needs and pushes parameter and
test filters into the scans.  Most return a lazy DataFrame.  Jobs with an
``out`` or ``store`` argument write their tables there at once (by default to a
new folder below the shared checkpoint folder) and return them as read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoflow.operators import ensemble as E
from limnoflow.operators import readings as R
from limnoflow.operators import samples as S
from limnoflow.operators.calendar import STUDY_END, STUDY_START, resample_dense
from limnoflow.operators.gapfill import fill_by_position, impute_same_day as impute_op
from limnoflow.plans import forecast as P
from limnoflow.plans import history as H
from limnoflow.plans import refresh as RF
from limnoflow.plans import weather as W
from limnoflow.session import checkpoint_root, materialize
from limnoflow.sources import catalog as C
from limnoflow.sources.catalog import parse_drought_index as parse_pi
from limnoflow.sources.catalog import station_coordinates as coords
from limnoflow.sources.sinks import stored
from limnoflow.sources.tables import Tables


# ------------------------------------------------------------------ shared inputs

#: Stored station-days, interpolated laboratory series and member flows by the folder they were made from.
_STORED: ContextVar[dict[str, tuple[DataFrame, DataFrame, DataFrame | None]]] = ContextVar("stored_inputs", default={})


@contextmanager
def reading_stored(root: str, days: DataFrame, lab: DataFrame, members: DataFrame | None = None) -> Iterator[None]:
    """Products of ``root`` made in this block read these tables instead of cleaning the extracts again.

    ``days`` are the pooled station-days, stored by parameter, and ``lab`` the
    interpolated laboratory series (``plans.prepare.store_inputs``).
    ``members`` are the daily member flows, where given.
    """
    token = _STORED.set({**_STORED.get(), root: (days, lab, members)})
    try:
        yield
    finally:
        _STORED.reset(token)


def daily_values(t: Tables, parameters: list[str] | None = None) -> DataFrame:
    """D(station, parameter, date, value) for the given parameter codes."""
    if parameters and t.root in _STORED.get():
        return counted_values(station_days(t, parameters))
    return R.station_daily_values(t.gauge_readings, t.series_catalog, parameters)


def station_days(t: Tables, parameters: list[str]) -> DataFrame:
    """Pooled station-days including those without a counted reading (``n_rows``)."""
    if t.root in _STORED.get():
        return _STORED.get()[t.root][0].where(F.col("parameter").isin(*parameters))
    extract = t.gauge_readings
    tasks = R.cleaning_tasks(extract)
    latest = R.latest_readings(R.readings_for(extract, parameters), t.series_catalog, tasks=tasks)
    return R.station_daily(latest.where(F.col("parameter").isin(*parameters)), tasks)


def counted_values(days: DataFrame) -> DataFrame:
    """D(station, parameter, date, value) from pooled station-days: days with a counted reading."""
    return days.where(F.col("n_counted") > 0).select("station", "parameter", "date", "value")


def lab_daily(t: Tables, tests: tuple[int, ...] | None = None) -> DataFrame:
    lab = t.lab_results
    if tests is not None:
        lab = lab.where(F.col("test_number").isin(*tests))
    good, _ = S.split_unparsable(S.parse_lab_results(lab))
    return S.daily_samples(good)


def interpolated(t: Tables, tests: tuple[int, ...] | None = None) -> DataFrame:
    """I(station, test_number, date, value, is_observed) for the given tests."""
    if t.root in _STORED.get():
        lab = _STORED.get()[t.root][1]
        return lab if tests is None else lab.where(F.col("test_number").isin(*tests))
    return S.interpolate_daily(lab_daily(t, tests))


# ------------------------------------------------------------------ ingest

def clean_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily values per series, stored by parameter."""
    t = Tables(spark, root)
    extract = t.gauge_readings
    daily = R.series_daily(R.latest_readings(extract, t.series_catalog, tasks=R.cleaning_tasks(extract)))
    return stored(daily, out or scratch_path(spark, "readings"), ["parameter"])


def ingest_lab_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily samples, stored in ``samples``; results whose collection time does not parse go to ``quarantine``."""
    out = out or scratch_path(spark, "laboratory")
    good, bad = S.split_unparsable(S.parse_lab_results(Tables(spark, root).lab_results))
    stored(bad, f"{out}/quarantine")
    return stored(S.daily_samples(good), f"{out}/samples")


def interpolate_lab_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily interpolated chemistry, stored."""
    return stored(interpolated(Tables(spark, root)), out or scratch_path(spark, "interpolated"))


# ------------------------------------------------------------------ resampling

def _resample(spark, root, kind, label):
    d = daily_values(Tables(spark, root))
    return resample_dense(d, ["station", "parameter"], kind, label)


def weekly_series(spark: SparkSession, root: str) -> DataFrame:
    return _resample(spark, root, "week", "week_end")


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return _resample(spark, root, "month", "month_end")


def annual_series(spark: SparkSession, root: str) -> DataFrame:
    return _resample(spark, root, "year", "year_end")


def series_climatology(spark: SparkSession, root: str) -> DataFrame:
    d = daily_values(Tables(spark, root))
    return d.groupBy("station", "parameter", F.month("date").alias("month"), F.dayofmonth("date").alias("day")).agg(
        F.avg("value").alias("mean"), F.count("value").alias("n_years")
    )


def seasonal_window_mean(spark: SparkSession, root: str, start=(11, 15), end=(2, 15)) -> DataFrame:
    from limnoflow.functions.dates import in_month_day_window

    d = daily_values(Tables(spark, root))
    return d.where(in_month_day_window("date", start, end)).groupBy("station", "parameter").agg(
        F.avg("value").alias("mean"), F.count("value").alias("n_days")
    )


# ------------------------------------------------------------------ flows and budget

def dense_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.dense_daily_flow(daily_values(t, ["FLOW"]), t.structures)


def water_balance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.water_balance(daily_values(t, ["FLOW"]), t.structures)


def structure_total_flow(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.structure_total_flow(daily_values(t, ["FLOW"]), t.structures)


def regulatory_releases(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.regulatory_releases(daily_values(t, ["FLOW"]), t.structures)


def canal_runoff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.canal_runoff(daily_values(t, ["FLOW"]), t.structures)


def canal_runoff_monthly(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_mean(canal_runoff(spark, root), ["lake", "canal"], "runoff_cfs").select(
        "lake", "canal", "month_end", "runoff_cfs", "n_days"
    )


def basin_runoff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.basin_runoff(daily_values(t, ["FLOW"]), t.structures)


def basin_runoff_monthly(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_mean(basin_runoff(spark, root), ["lake"], "basin_cfs").select(
        "lake", "month_end", "basin_cfs", "n_days"
    )


def farm_runoff_inputs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.farm_runoff_inputs(daily_values(t, ["FLOW"]), t.structures, t.farm_canal_flows)


def phosphorus_loads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.phosphorus_loads(daily_values(t, ["FLOW"]), t.structures, interpolated(t, (25,)))


def nitrate_loads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.nitrate_loads(daily_values(t, ["FLOW"]), t.structures, interpolated(t, (18,)))


def chlorophyll_loads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    bal = H.water_balance(daily_values(t, ["FLOW"]), t.structures)
    return H.chlorophyll_loads(bal, interpolated(t, (61, 179)), t.structures)


def merged_inflow_chlorophyll(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    samplers = t.structures.where(F.col("sampler").isNotNull()).select(F.col("sampler").alias("station"))
    return H.preferred_chlorophyll(interpolated(t, (61, 179)), samplers)


def by_gauge(days: DataFrame, structures: DataFrame) -> DataFrame:
    """``days`` of the study span with each gauge's in one task, and more tasks the more gauges there are."""
    tasks = R.cleaning_tasks(structures, each=(STUDY_END - STUDY_START).days + 1)
    return days.repartition(tasks, "station") if tasks else days


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    dense = by_gauge(H.dense_daily_flow(daily_values(t, ["FLOW"]), t.structures), t.structures)
    f = fill_by_position(dense, ["station"], "date", "flow_cmd", "filled_cmd", leading="first")
    return f.select("station", "date", F.col("filled_cmd").alias("flow_cmd"), "filled")


def impute_same_day(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    dense = H.dense_daily_flow(daily_values(t, ["FLOW"]), t.structures)
    obs = by_gauge(H.observed_flow_cms(dense, t.structures), t.structures)
    f = impute_op(obs, ["station"], "date", "flow_cms", "filled_cms")
    return f.select("station", "date", F.col("filled_cms").alias("flow_cms"), "imputed")


# ------------------------------------------------------------------ lake geometry and weather

def lake_storage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.lake_storage(daily_values(t, ["STG"]), t.station_sites, t.rating_curves)


def areal_rain_et(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.areal_rain_et(station_days(t, ["RAIN", "ETPI"]), t.station_sites)


def rain_et_volume(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    days = station_days(t, ["RAIN", "ETPI", "STG"])
    storage = H.lake_storage(counted_values(days.where(F.col("parameter") == "STG")), t.station_sites, t.rating_curves)
    areal = H.areal_rain_et(days.where(F.col("parameter").isin("RAIN", "ETPI")), t.station_sites)
    return H.rain_et_volume(areal, storage)


def tributary_conditions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    days = materialize(station_days(t, ["RAIN", "ETPI", "FLOW"]))
    areal = H.areal_rain_et(days.where(F.col("parameter").isin("RAIN", "ETPI")), t.station_sites)
    flows = counted_values(days.where(F.col("parameter") == "FLOW"))
    bal = H.water_balance(flows, t.structures)
    pi, _ = parse_pi(t.drought_index)
    return H.tributary_conditions(areal, bal, flows, t.structures, pi)


def lake_wind(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.lake_wind(daily_values(t, ["WNDS"]), t.station_sites)


def lake_radiation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.lake_radiation(daily_values(t, ["RADT", "RADP"]), t.station_sites)


def marsh_stages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.marsh_stages(daily_values(t, ["STG"]), t.station_sites)


def water_temperature(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.water_temperature(daily_values(t, ["H2OT", "AIRT"]), t.station_sites)


def kinematic_viscosity(spark: SparkSession, root: str) -> DataFrame:
    return H.kinematic_viscosity(water_temperature(spark, root))


def wave_shear_stress(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    daily = daily_values(t, ["WNDS", "STG"])
    wind = H.lake_wind(daily, t.station_sites)
    storage = H.lake_storage(daily, t.station_sites, t.rating_curves)
    return H.wave_shear_stress(wind, storage)


def wind_current_stress(spark: SparkSession, root: str) -> DataFrame:
    return H.wind_current_stress(lake_wind(spark, root))


def log_law_stress(spark: SparkSession, root: str) -> DataFrame:
    return H.log_law_stress(lake_storage(spark, root))


def photoperiod(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.photoperiod(coords(t.station_sites))


def stage_datum_backfill(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.stage_datum_backfill(station_days(t, ["STG", "GAGHT"]), t.station_sites)


# ------------------------------------------------------------------ chemistry

def lake_sample_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.lake_sample_monthly(lab_daily(t, (25,)), t.station_sites)


def lake_chemistry(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.lake_chemistry(interpolated(t, H.LAKE_TESTS), t.station_sites)


def lake_chemistry_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    interp = interpolated(t, H.LAKE_TESTS)
    chem = H.lake_chemistry(interp, t.station_sites)
    return H.lake_chemistry_monthly(interp, chem, t.station_sites)


def zone_phosphate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.zone_phosphate(interpolated(t, (23,)), t.station_sites)


def inorganic_nitrogen(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return H.inorganic_nitrogen(interpolated(t, (20, 18)), t.station_sites)


def chlorophyll_record(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    chem = H.lake_chemistry(interpolated(t, (61, 179)), t.station_sites, tests=(61, 179))
    return H.chlorophyll_record(chem)


# ------------------------------------------------------------------ sources and catalog

AS_OF = _dt.date(2025, 6, 30)


def parse_drought_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The weekly index, stored in ``weeks``; rows whose week does not parse go to ``quarantine``."""
    out = out or scratch_path(spark, "drought")
    good, bad = parse_pi(Tables(spark, root).drought_index)
    stored(bad, f"{out}/quarantine")
    return stored(good, f"{out}/weeks")


def expand_packed_et(spark: SparkSession, root: str) -> DataFrame:
    return W.expand_et(Tables(spark, root).packed_et)


def station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return coords(Tables(spark, root).station_sites)


def period_of_record(spark: SparkSession, root: str) -> DataFrame:
    return C.period_of_record(Tables(spark, root).series_catalog)


def catalog_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean flow series (preferred and derived recorders) of every structures station."""
    t = Tables(spark, root)
    return C.catalog_lookup(t.series_catalog, stations=t.structures, category="SW", parameter="FLOW",
                            statistic="MEAN", recorders=["PREF", "DRV"], frequency="DA")


def series_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return RF.last_reading_dates(Tables(spark, root).gauge_readings)


def audit_completeness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Status of every series, stored."""
    t = Tables(spark, root)
    return stored(RF.audit_completeness(t.series_catalog, t.gauge_readings, AS_OF, 3), out or scratch_path(spark, "audit"))


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return RF.check_freshness(t.series_catalog, t.gauge_readings, AS_OF)


# ------------------------------------------------------------------ incremental refresh

def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder for a job's stored tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/limnoflow/{name}-{_uuid.uuid4().hex}"


def _refresh_store(spark: SparkSession, root: str, parameters: list[str], path: str | None) -> DataFrame:
    """Append to the store at ``path`` what its marks do not cover yet; without a path the store is new."""
    t = Tables(spark, root)
    store = RF.IncrementalStore(spark, path or scratch_path(spark, "refresh"))
    store.append(RF.refresh_rows(t.gauge_readings, t.series_catalog, parameters), write_id=store.next_id())
    return store.read()


def refresh_flow_series(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return RF.shape_flow(_refresh_store(spark, root, RF.FLOW, store))


def refresh_stage_series(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return RF.shape_stage(_refresh_store(spark, root, RF.STAGE, store))


def refresh_weather_series(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    units = RF.most_frequent_unit(t.gauge_readings, t.series_catalog, RF.WEATHER)
    return RF.shape_weather(_refresh_store(spark, root, RF.WEATHER, store), units)


def refresh_lab_series(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the laboratory deliveries that came after the store's last one; each series keeps its first day counter.

    Results whose collection time does not parse go to ``_quarantine`` in the store.
    """
    t = Tables(spark, root)
    stored_days = RF.IncrementalStore(spark, store or scratch_path(spark, "laboratory-refresh"), S.SERIES)
    arrived = RF.delivered_results(t.lab_results, t.lab_deliveries, after=stored_days.last_id())
    last = arrived.agg(F.max(RF.BATCH)).first()[0]
    if last is not None:
        good, bad = S.split_unparsable(S.parse_lab_results(arrived))
        bad.write.mode("overwrite").parquet(f"{stored_days.path}/_quarantine/write_id={last}")
        stored_days.append(S.sample_days(good, RF.BATCH), write_id=last)
    return RF.shape_lab(stored_days.read(), stored_days.marks())


def stream_refresh_readings(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stream the extract into a store; a call with the same ``base`` resumes from its checkpoint."""
    from limnoflow.streaming.refresh_stream import run_refresh_stream

    t = Tables(spark, root)
    base = base or scratch_path(spark, "stream")
    source = f"{root.rstrip('/')}/gauge_readings.parquet"
    store = run_refresh_stream(spark, source, t.gauge_readings.schema, t.series_catalog,
                               f"{base}/store", f"{base}/checkpoint", f"{base}/open")
    return store.select("dbkey", "station", "parameter", "date", "value")


# ------------------------------------------------------------------ ensembles and forecasts

def runs(t: Tables) -> DataFrame:
    return t.reach_forecasts.select("run_date").distinct()


def member_flows(t: Tables) -> DataFrame:
    """M(run_date, reach_id, member, date, flow_cmd)."""
    members = _STORED.get()[t.root][2] if t.root in _STORED.get() else None
    return E.daily_member_flows(t.reach_forecasts) if members is None else members


def daily_ensemble_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily flow per member, stored as one dataset per run and reach."""
    flows = E.daily_ensemble_flows(Tables(spark, root).reach_forecasts)
    return stored(flows, out or scratch_path(spark, "ensembles"), ["run_date", "reach_id"])


def ensemble_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.ensemble_summary(member_flows(Tables(spark, root)))


def _observed_cms(t: Tables) -> DataFrame:
    """Gap-filled daily flow of the gauged stations, computed once.

    The distributions read it twice (extent, then bin counts); materializing
    the reduced station-days scans and de-duplicates the readings once.
    """
    dense = H.dense_daily_flow(daily_values(t, ["FLOW"]), t.structures)
    obs = H.observed_flow_cms(dense, t.structures)
    return materialize(impute_op(obs, ["station"], "date", "flow_cms", "filled").select(
        "station", "date", F.col("filled").alias("flow_cms")
    ))


def histogram_cdf(spark: SparkSession, root: str) -> DataFrame:
    from limnoflow.operators.histogram import histogram_cdf as cdf

    h = Tables(spark, root).reach_history.dropDuplicates(["reach_id", "sim_date"])
    v = h.select("reach_id", F.month("sim_date").alias("month"), "flow_cms")
    return cdf(v, ["reach_id", "month"], "flow_cms").select("reach_id", "month", "bin", "edge", "prob")


def bias_correct_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.bias_correct_history(t.reach_history, _observed_cms(t), t.structures)


def corrected_ensembles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    hist = t.reach_history.dropDuplicates(["reach_id", "sim_date"])
    return P.corrected_ensembles(t.reach_forecasts, hist, _observed_cms(t), t.structures)


def forecast_water_balance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.forecast_water_balance(member_flows(t), t.structures)


def nutrient_rating(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.nutrient_rating(member_flows(t), t.structures).drop("lake")


def forecast_phosphorus_loads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.forecast_phosphorus_loads(P.nutrient_rating(member_flows(t), t.structures))


def forecast_runoff(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.forecast_runoff(member_flows(t), t.structures)


def extend_with_climatology(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.extend_with_climatology(interpolated(t), runs(t))


def missing_forecast_dates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.missing_forecast_dates(interpolated(t), runs(t))


def forecast_nitrate_loads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ext = P.extend_with_climatology(interpolated(t, (18,)), runs(t))
    return P.forecast_nitrate_loads(member_flows(t), t.structures, ext, runs(t))


def forecast_chlorophyll_loads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    samplers = H.main_tributary_samplers(t.structures).select("station")
    interp = interpolated(t, (61, 179)).join(samplers, "station", "left_semi")
    ext = P.extend_with_climatology(interp, runs(t))
    return P.forecast_chlorophyll_loads(P.forecast_water_balance(member_flows(t), t.structures), ext, t.structures)


def forecast_chlorophyll(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lake_st = t.station_sites.where(F.col("kind") == "lake_wq").select("station")
    interp = interpolated(t, (61, 179)).join(lake_st, "station", "left_semi")
    ext = P.extend_with_climatology(interp, runs(t))
    return P.forecast_chlorophyll(ext, H.area_members(t.station_sites))


def climatology_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stations = t.station_sites.where(F.col("kind").isin("stage", "marsh_stage"))
    return P.climatology_forecast(daily_values(t, ["STG"]).where(F.col("parameter") == "STG"), stations, runs(t))


def extend_drought_index(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pi, _ = parse_pi(t.drought_index)
    return P.extend_drought_index(pi, runs(t))


def lake_area_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    storage = H.lake_storage(daily_values(t, ["STG"]), t.station_sites, t.rating_curves)
    return P.lake_area_as_of(storage, runs(t))


def forecast_tributary_conditions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    m = member_flows(t)
    bal = P.forecast_water_balance(m, t.structures)
    wx = W.station_weather_forecast(t.station_sites, coords(t.station_sites), t.weather_grid, t.packed_et)
    lake_wx = wx.where(F.col("station") == "lake").select("lake", "run_date", "date", "rain_in", "et_in")
    pi, _ = parse_pi(t.drought_index)
    return P.forecast_tributary_conditions(bal, m, t.structures, lake_wx, P.extend_drought_index(pi, runs(t)))


# ------------------------------------------------------------------ weather grid

def deaccumulate_grid(spark: SparkSession, root: str) -> DataFrame:
    return W.deaccumulate_grid(Tables(spark, root).weather_grid)


def radiation_rate(spark: SparkSession, root: str) -> DataFrame:
    return W.radiation_rate(Tables(spark, root).weather_grid)


def grid_wind_speed(spark: SparkSession, root: str) -> DataFrame:
    return W.grid_wind_speed(Tables(spark, root).weather_grid)


def nearest_grid_cell(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return W.nearest_grid_cell(coords(t.station_sites), t.weather_grid)


def forecast_air_temperature(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return W.forecast_air_temperature(t.station_sites, coords(t.station_sites), t.weather_grid)


def forecast_daily_rain(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return W.forecast_daily_rain(t.station_sites, coords(t.station_sites), t.weather_grid)


def point_weather_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return W.point_weather_forecast(t.station_sites, t.lakes, t.weather_grid, t.packed_et)


def station_weather_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecasts per weather station and lake; ``et_hours`` holds the hourly ET of each day."""
    t = Tables(spark, root)
    days = W.station_weather_forecast(t.station_sites, coords(t.station_sites), t.weather_grid, t.packed_et)
    hours = W.hourly_et(t.station_sites, t.weather_grid, t.packed_et)
    return days.join(hours, ["station", "lake", "run_date", "date"], "left")


def forecast_lake_forcing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    storage = H.lake_storage(daily_values(t, ["STG"]), t.station_sites, t.rating_curves)
    area = P.lake_area_as_of(storage, runs(t))
    return W.forecast_lake_forcing(t.station_sites, coords(t.station_sites), t.weather_grid, t.packed_et, area)
