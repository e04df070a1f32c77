"""Preparing the lake model's inputs: one history table, one forecast table, and checks of both.

The jobs here clean the raw extracts once, store the daily values and read
them from there for every part, so that each part scans only its parameters.
Parts are stacked and reduced by lake and date in one shuffle instead of being
joined one by one; a part without a value leaves null and removes no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoflow.functions.units import ACFT_TO_M3, CFS_DAY_TO_ACFT, SECONDS_PER_DAY, TEST_CHLA_CORRECTED, TEST_CHLA_LC
from limnoflow.operators import ensemble as E
from limnoflow.operators import readings as R
from limnoflow.operators import samples as S
from limnoflow.operators.calendar import STUDY_END, STUDY_START, dense_days
from limnoflow.operators.climatology import horizon_means
from limnoflow.operators.rating import fit_ratings
from limnoflow.plans import forecast as P
from limnoflow.plans import history as H
from limnoflow.plans import jobs
from limnoflow.plans import refresh as RF
from limnoflow.sources.operations import parse_operations
from limnoflow.sources.sinks import stored
from limnoflow.sources.tables import Tables


def side_by_side(rows: DataFrame, keys: list[str], parts: list[DataFrame]) -> DataFrame:
    """``rows`` with the value columns of all parts, matched by ``keys``; a part has at most one row per key.

    Only the keys of ``rows`` are kept.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [rows.withColumn("_kept", F.lit(True)), *parts])
    values = [c for c in stacked.columns if c not in (*keys, "_kept")]
    merged = stacked.groupBy(*keys).agg(F.max("_kept").alias("_kept"), *(F.max(c).alias(c) for c in values))
    return merged.where("_kept").drop("_kept")


# ------------------------------------------------------------------ history

def store_inputs(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Store the pooled station-days by parameter and the interpolated laboratory series, and return both.

    Laboratory rows whose collection time does not parse go to ``quarantine``.
    """
    t = Tables(spark, root)
    tasks = R.cleaning_tasks(t.gauge_readings)
    latest = R.latest_readings(t.gauge_readings, t.series_catalog, tasks=tasks)
    days = stored(R.station_daily(latest, tasks), f"{out}/station_days", ["parameter"])
    good, bad = S.split_unparsable(S.parse_lab_results(t.lab_results))
    stored(bad, f"{out}/quarantine")
    return days, stored(S.interpolate_daily(S.daily_samples(good)), f"{out}/laboratory", ["test_number"])


def prepare_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every lake's daily model history in one table, stored in ``history``: one row per lake and day of the study span."""
    t, out = Tables(spark, root), out or jobs.scratch_path(spark, "prepared-history")
    days, lab = store_inputs(spark, root, out)
    values = jobs.counted_values(days)
    of = lambda *parameters: values.where(F.col("parameter").isin(*parameters))
    flow, key = of("FLOW"), ["lake", "date"]
    storage = H.lake_storage(of("STG"), t.station_sites, t.rating_curves)
    balance = H.water_balance(flow, t.structures)
    volumes = H.rain_et_volume(H.areal_rain_et(days.where(F.col("parameter").isin("RAIN", "ETPI")), t.station_sites), storage)
    canals = H.canal_runoff(flow, t.structures)
    chemistry = H.lake_chemistry(lab, t.station_sites, tests=(TEST_CHLA_CORRECTED, TEST_CHLA_LC))
    parts = [
        storage.select(*key, "stage_ft", "storage_m3", "area_acres"),
        balance.select(*key, "inflow_cmd", "outflow_cmd", "netflow_cmd"),
        volumes.select(*key, _one("parameter", "RAIN", "volume_acft", "rain_acft"), _one("parameter", "ETPI", "volume_acft", "et_acft")),
        H.lake_wind(of("WNDS"), t.station_sites).select(*key, F.col("mean_mph").alias("wind_mph")),
        H.water_temperature(of("H2OT", "AIRT"), t.station_sites).select(*key, "water_c"),
        _total(H.phosphorus_loads(flow, t.structures, lab)).select(*key, F.col("load_mg").alias("phosphorus_mg")),
        _total(H.nitrate_loads(flow, t.structures, lab)).select(*key, F.col("load_mg").alias("nitrate_mg")),
        H.chlorophyll_loads(balance, lab, t.structures).select(*key, F.col("load").alias("chla_load")),
        canals.select(*key, _one("canal", "west", "runoff_cfs", "west_cfs"), _one("canal", "east", "runoff_cfs", "east_cfs")),
        H.chlorophyll_record(chemistry).select(*key, "chla"),
        H.inorganic_nitrogen(lab, t.station_sites).where("area = 'lake'").select(*key, "din_mgm3"),
    ]
    calendar = dense_days(t.structures.select("lake").distinct(), STUDY_START, STUDY_END)
    return stored(side_by_side(calendar, key, parts), f"{out}/history")


def _one(column: str, value: str, source: str, name: str) -> Column:
    return F.when(F.col(column) == value, F.col(source)).alias(name)


def _total(loads: DataFrame) -> DataFrame:
    return loads.where("station = 'total'")


def missing_stretches(history: DataFrame) -> DataFrame:
    """Every longest run of days on which an input of a lake is null, and where in the span it lies."""
    inputs = [c for c in history.columns if c not in ("lake", "date")]
    long = history.unpivot(["lake", "date"], inputs, "input", "value")
    ends = long.groupBy("lake", "input").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    number = F.row_number().over(Window.partitionBy("lake", "input").orderBy("date"))
    runs = long.where(F.col("value").isNull()).withColumn("run", F.date_sub("date", number))
    gaps = runs.groupBy("lake", "input", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days")
    ).join(ends, ["lake", "input"])
    starts, stops = F.col("start_date") == F.col("first"), F.col("end_date") == F.col("last")
    place = F.when(starts & stops, "empty").when(starts, "start").when(stops, "end").otherwise("inside")
    return gaps.select("lake", "input", "start_date", "end_date", "n_days", place.alias("place"))


def check_model_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gaps of every lake's prepared history."""
    return missing_stretches(prepare_history(spark, root, out))


def water_balance_closure(spark: SparkSession, root: str) -> DataFrame:
    """Storage change of every lake and month against its flows, rain and ET, and what they leave unexplained."""
    t = Tables(spark, root)
    days = jobs.station_days(t, ["FLOW", "RAIN", "ETPI", "STG"])
    values = jobs.counted_values(days)
    storage = H.lake_storage(values.where("parameter = 'STG'"), t.station_sites, t.rating_curves)
    balance = H.water_balance(values.where("parameter = 'FLOW'"), t.structures)
    volumes = H.rain_et_volume(H.areal_rain_et(days.where("parameter in ('RAIN', 'ETPI')"), t.station_sites), storage)
    return monthly_closure(storage, balance, volumes)


def monthly_closure(storage: DataFrame, balance: DataFrame, volumes: DataFrame) -> DataFrame:
    """One row per lake and month with a storage on its last day and on that of the month before."""
    key, month = ["lake", "month_end"], F.last_day("date").alias("month_end")
    ends = storage.where(F.col("date") == F.last_day("date")).select("lake", month, "storage_m3")
    before = ends.select("lake", F.last_day(F.add_months("month_end", 1)).alias("month_end"), F.col("storage_m3").alias("earlier"))
    change = ends.join(before, key).select(*key, (F.col("storage_m3") - F.col("earlier")).alias("storage_change_m3"))
    flows = balance.groupBy("lake", month).agg(F.sum("inflow_cmd").alias("inflow_m3"), F.sum("outflow_cmd").alias("outflow_m3"))
    depths = volumes.groupBy("lake", month).agg(*(
        (F.sum(F.when(F.col("parameter") == p, F.col("volume_acft"))) * ACFT_TO_M3).alias(name)
        for p, name in (("RAIN", "rain_m3"), ("ETPI", "et_m3"))
    ))
    explained = F.col("inflow_m3") - F.col("outflow_m3") + F.col("rain_m3") - F.col("et_m3")
    return side_by_side(change, key, [flows, depths]).withColumn("residual_m3", F.col("storage_change_m3") - explained)


def basin_runoff_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of the tributary runoff (acre-feet a day) and both estuary canals (cubic feet a day)."""
    t, key = Tables(spark, root), ["lake", "month_end"]
    flow = jobs.daily_values(t, ["FLOW"])
    basin = H.monthly_mean(H.basin_runoff(flow, t.structures), ["lake"], "basin_cfs")
    canals = H.monthly_mean(H.canal_runoff(flow, t.structures), ["lake", "canal"], "runoff_cfs")
    canals = canals.withColumn("cf", F.col("runoff_cfs") * SECONDS_PER_DAY)
    basin = basin.select(*key, (F.col("basin_cfs") * CFS_DAY_TO_ACFT).alias("tributary_acft"))
    return side_by_side(basin, key, [canals.select(*key, _one("canal", "west", "cf", "west_cf"), _one("canal", "east", "cf", "east_cf"))])


def fit_nutrient_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Phosphorus and nitrogen ratings of every sampled structure, fitted to its own flows and samples."""
    t = Tables(spark, root)
    pairs = H.sampled_loads(jobs.daily_values(t, ["FLOW"]), t.structures, jobs.lab_daily(t, (25, 18)), {25: "P", 18: "N"})
    return fit_ratings(pairs, ["nutrient", "station"])


def reconcile_readings(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Repair the store of the refresh stream below ``base`` with late and revised readings; returns this run's changes.

    The store's rows stay as they are.  Every run adds its changes to the log
    ``changes``, and the latest change of a date stands in for its row, so a
    repair costs what changed and not the history.
    """
    base = base or jobs.scratch_path(spark, "stream")
    jobs.stream_refresh_readings(spark, root, base)
    log = RF.ChangeLog(spark, f"{base}/changes")
    t = Tables(spark, root)
    latest = R.latest_readings(t.gauge_readings, t.series_catalog, tasks=R.cleaning_tasks(t.gauge_readings))
    truth = R.series_daily(latest)
    return log.append(RF.differences(log.applied(RF.IncrementalStore(spark, f"{base}/store").read()), truth))


# ------------------------------------------------------------------ forecasts

def forecast_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily flow of every run, reach and series, stored as one dataset per run and reach.

    A run and reach with bias-corrected steps takes all its days from them;
    any other takes them from the raw ensemble.
    """
    steps = jobs.corrected_ensembles(spark, root)
    return stored(
        E.choose_flows(E.daily_ensemble_flows(Tables(spark, root).reach_forecasts), steps),
        out or jobs.scratch_path(spark, "forecast-flows"), ["run_date", "reach_id"],
    )


def members_of(flows: DataFrame) -> DataFrame:
    """M(run_date, reach_id, member, date, flow_cmd): the members among daily ensemble flows."""
    member = F.col("series").try_cast("int")
    return flows.where(member.isNotNull()).select("run_date", "reach_id", member.alias("member"), "date", "flow_cmd")


def prepare_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every lake's forecast inputs per run, member and day from corrected flows, stored in ``forecast``."""
    t, out = Tables(spark, root), out or jobs.scratch_path(spark, "prepared-forecast")
    members = members_of(forecast_flows(spark, root, f"{out}/flows"))
    runs, key = jobs.runs(t), ["lake", "run_date", "member", "date"]
    lab = P.extend_with_climatology(jobs.interpolated(t, (18, TEST_CHLA_CORRECTED, TEST_CHLA_LC)), runs)
    lab = stored(lab, f"{out}/laboratory", ["test_number"])
    balance = P.forecast_water_balance(members, t.structures).select(*key, "inflow_cmd", "outflow_cmd")
    phosphorus = P.forecast_phosphorus_loads(P.nutrient_rating(members, t.structures))
    nitrate = P.forecast_nitrate_loads(members, t.structures, lab.where("test_number = 18"), runs)
    canals = P.forecast_runoff(members, t.structures)
    main = H.first_main_sampler(t.structures)
    chla = H.preferred_chlorophyll(lab, main, ("run_date", "date")).join(main, "station").select("lake", "run_date", "date", "chla")
    rows = side_by_side(balance, key, [
        phosphorus.select(*key, F.col("total").alias("phosphorus_load")),
        _total(nitrate).select(*key, F.col("load_mg").alias("nitrate_mg")),
        canals.select(*key, _one("canal", "west", "runoff_cfs", "west_cfs"), _one("canal", "east", "runoff_cfs", "east_cfs")),
    ]).join(chla, ["lake", "run_date", "date"], "left")
    return stored(rows.select(
        *key, "inflow_cmd", "outflow_cmd", "phosphorus_load", "nitrate_mg",
        (F.col("inflow_cmd") * F.col("chla")).alias("chla_load"), "west_cfs", "east_cfs",
    ), f"{out}/forecast")


def verify_forecast_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How raw and corrected forecast flows compare with what the gauges measured later, by reach and lead day."""
    t = Tables(spark, root)
    corrected = forecast_flows(spark, root, out).where("corrected").drop("corrected")
    observed = H.dense_daily_flow(jobs.daily_values(t, ["FLOW"]), t.structures).where(F.col("flow_cmd").isNotNull())
    gauges = P.reach_gauges(t.structures)
    return P.verify_flows(members_of(corrected), jobs.member_flows(t), observed.join(gauges, "station"))


def forecast_operations(spark: SparkSession, root: str) -> DataFrame:
    """Daily demands and runoff, yes/no flags and monthly outlooks of every lake, forecast from their own past."""
    t = Tables(spark, root)
    return P.forecast_operations(parse_operations(t.operations_history), jobs.runs(t))


def forecast_chemistry(spark: SparkSession, root: str) -> DataFrame:
    """Zone phosphate and nitrogen and lake oxygen over each run's horizon, as calendar-day means of their history."""
    t = Tables(spark, root)
    lab = jobs.interpolated(t, (23, 20, 18, 8))
    series = lambda name, zone: F.concat(F.lit(f"{name}_"), F.col(zone)).alias("series")
    phosphate = H.zone_phosphate(lab, t.station_sites).select("lake", series("phosphate", "zone"), "date", F.col("op_mgm3").alias("value"))
    nitrogen = H.inorganic_nitrogen(lab, t.station_sites).where("area != 'lake'")
    nitrogen = nitrogen.select("lake", series("nitrogen", "area"), "date", F.col("din_mgm3").alias("value"))
    oxygen = H.lake_chemistry(lab, t.station_sites, tests=(8,)).select("lake", F.lit("oxygen").alias("series"), "date", "value")
    history = phosphate.unionByName(nitrogen).unionByName(oxygen)
    return horizon_means(history, ["lake", "series"], jobs.runs(t), 0, 15).withColumnRenamed("mean", "value")
