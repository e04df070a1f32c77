"""Historical products: water budget, loads, runoff, weather and lake summaries.

Inputs are long tables:

* ``daily``  -- D(station, parameter, date, value): pooled daily means of counted
  readings (``operators.readings.station_daily_values``)
* ``interp`` -- I(station, test_number, date, value): interpolated lab series
  (``operators.samples.interpolate_daily``)
* ``structures`` and ``station_sites`` -- small site configuration tables.

Everything is keyed by lake, so one plan covers any number of lakes.  Role,
zone and group memberships are rows of the configuration tables, joined
(and broadcast by the optimizer when small), never loops over stations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoflow.functions import physics
from limnoflow.functions.dates import month_end, to_date_lit, week_end_friday
from limnoflow.functions.quality import masked_value
from limnoflow.functions.units import (
    ACFT_TO_M3, AIR_TO_WATER, ATMOSPHERIC_P_LOAD_MG, CFS_DAY_TO_ACFT, CFS_TO_CMD,
    CMD_TO_CFS_RELEASE, FT_TO_M, MGL_TO_MGM3, MPH_TO_MS, TEST_CHLA_CORRECTED, TEST_CHLA_LC,
)
from limnoflow.operators.calendar import STUDY_END, STUDY_START, dense_days
from limnoflow.operators.curves import piecewise_linear


def _starts(col: str | Column, prefixes: tuple[str, ...]) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def _flow(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("parameter") == "FLOW").select("station", "date", F.col("value").alias("d"))


def structure_flow_panel(daily: DataFrame, structures: DataFrame, start: dt.date = STUDY_START,
                         end: dt.date = STUDY_END, where: Column | None = None) -> DataFrame:
    """Every structures station (optionally filtered) on every day of the span.

    ``d`` is the station's pooled daily FLOW (cfs) or null; ``q`` is ``d`` or 0.
    Stations are matched with their flows by month and only then spread over
    days, so that no calendar of days is shuffled or sorted.  The months are
    marked for a merge join: Spark takes them for as small as the structures table.
    """
    s = structures if where is None else structures.where(where)
    first, last, month = to_date_lit(start), to_date_lit(end), F.trunc("date", "month").alias("_month")
    flow = _flow(daily).where(F.col("date").between(first, last)).join(s.select("station"), "station", "left_semi")
    flow = flow.groupBy("station", month).agg(F.map_from_entries(F.collect_list(F.struct("date", "d"))).alias("_days"))
    months = s.select("*", F.explode(F.sequence(F.trunc(first, "month"), last, F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    days = F.sequence(F.greatest("_month", first), F.least(F.last_day("_month"), last))
    panel = months.hint("merge").join(flow, ["station", "_month"], "left").select("*", F.explode(days).alias("date"))
    return panel.withColumn("d", F.col("_days")[F.col("date")]).drop("_month", "_days").withColumn("q", F.coalesce("d", F.lit(0.0)))


def dense_daily_flow(daily: DataFrame, structures: DataFrame, start=STUDY_START, end=STUDY_END) -> DataFrame:
    p = structure_flow_panel(daily, structures, start, end)
    return p.select("lake", "station", "date", (F.col("d") * CFS_TO_CMD).alias("flow_cmd"))


def _inflow_cfs(role: Column, q: Column) -> Column:
    return (
        F.when(role == "direct", q)
        .when(role == "culvert", F.greatest(q, F.lit(0.0)))
        .when(role == "reversible", F.greatest(-q, F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )


def _outflow_cfs(role: Column, q: Column) -> Column:
    return F.when(role.isin("reversible", "withdrawal"), F.greatest(q, F.lit(0.0))).otherwise(F.lit(0.0))


def water_balance(daily: DataFrame, structures: DataFrame, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Daily lake inflow, outflow, withdrawal and net flow (m3/day) from structure roles.

    Net flow is inflow minus the withdrawal, not minus the outflow.
    """
    p = structure_flow_panel(daily, structures, start, end)
    role, q = F.col("role"), F.col("q")
    wd = F.when(role == "withdrawal", F.greatest(q, F.lit(0.0))).otherwise(F.lit(0.0))
    agg = p.groupBy("lake", "date").agg(
        (F.sum(_inflow_cfs(role, q)) * CFS_TO_CMD).alias("inflow_cmd"),
        (F.sum(_outflow_cfs(role, q)) * CFS_TO_CMD).alias("outflow_cmd"),
        (F.sum(wd) * CFS_TO_CMD).alias("withdrawal_cmd"),
    )
    net = F.col("inflow_cmd") - F.col("withdrawal_cmd")
    return agg.select(
        "lake", "date", "inflow_cmd", "outflow_cmd", "withdrawal_cmd",
        net.alias("netflow_cmd"), (net / ACFT_TO_M3).alias("netflow_acft"),
    )


def external_loads(daily: DataFrame, structures: DataFrame, interp: DataFrame, test_number: int,
                   exclude_prefixes: tuple[str, ...] = (), atmospheric: float | None = None,
                   start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Daily load (mg/day) per inflow structure with a sampler, the lake total and an atmospheric term.

    load = inflow contribution (m3/day) x interpolated concentration (mg/L) x 1000,
    null when the sampler has no value that day.  The total sums non-null loads.
    """
    cond = F.col("sampler").isNotNull()
    if exclude_prefixes:
        cond = cond & ~_starts("structure", exclude_prefixes)
    p = structure_flow_panel(daily, structures, start, end, where=cond)
    conc = interp.where(F.col("test_number") == test_number).select(
        F.col("station").alias("sampler"), "date", F.col("value").alias("conc")
    )
    loads = p.join(conc, ["sampler", "date"], "left").select(
        "lake", "station", "date",
        (_inflow_cfs(F.col("role"), F.col("q")) * CFS_TO_CMD * F.col("conc") * 1000.0).alias("load_mg"),
    )
    total = loads.groupBy("lake", "date").agg(F.coalesce(F.sum("load_mg"), F.lit(0.0)).alias("load_mg"))
    parts = [loads, total.select("lake", F.lit("total").alias("station"), "date", "load_mg")]
    if atmospheric is not None:
        parts.append(total.select("lake", F.lit("atmospheric").alias("station"), "date",
                                  F.lit(atmospheric).alias("load_mg")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def phosphorus_loads(daily, structures, interp, start=STUDY_START, end=STUDY_END):
    return external_loads(daily, structures, interp, 25, atmospheric=ATMOSPHERIC_P_LOAD_MG, start=start, end=end)


def nitrate_loads(daily, structures, interp, start=STUDY_START, end=STUDY_END):
    return external_loads(daily, structures, interp, 18, exclude_prefixes=("G135-",), start=start, end=end)


def sampled_loads(daily: DataFrame, structures: DataFrame, samples: DataFrame, tests: dict[int, str],
                  start=STUDY_START, end=STUDY_END) -> DataFrame:
    """(nutrient, station, flow, load): inflow (m3/day) and load (mg/day) of every structure on its sampler's sample days.

    ``tests`` names the nutrient of each test number.  Days count where the
    sample is above 0 and the inflow above 1 m3/day.
    """
    s = structures.where(F.col("sampler").isNotNull()).select("station", "role", "sampler")
    in_span = F.col("date").between(to_date_lit(start), to_date_lit(end))
    flow = s.join(_flow(daily).where(in_span), "station").select(
        "station", "sampler", "date", (_inflow_cfs(F.col("role"), F.col("d")) * CFS_TO_CMD).alias("flow")
    ).where("flow > 1")
    nutrient = F.create_map(*(F.lit(x) for pair in tests.items() for x in pair))[F.col("test_number")]
    values = samples.where(F.col("test_number").isin(*tests) & (F.col("value") > 0)).select(
        F.col("station").alias("sampler"), "date", nutrient.alias("nutrient"), "value"
    )
    return flow.join(values, ["sampler", "date"]).select("nutrient", "station", "flow", (F.col("flow") * F.col("value") * 1000).alias("load"))


def structure_total_flow(daily: DataFrame, structures: DataFrame) -> DataFrame:
    """Total daily flow of each structure over its gauges that reported (m3/day)."""
    j = structures.select("lake", "structure", "station").join(_flow(daily), "station")
    return j.groupBy("lake", "structure", "date").agg(
        (F.sum("d") * CFS_TO_CMD).alias("flow_cmd"), F.count("d").alias("n_gauges")
    )


def curve_points(rating_curves: DataFrame) -> DataFrame:
    return rating_curves.dropDuplicates(["lake", "curve", "stage_ft"]).select("lake", "curve", "stage_ft", "value")


def lake_storage(daily: DataFrame, station_sites: DataFrame, rating_curves: DataFrame) -> DataFrame:
    """Daily mean stage of a lake's stage gauges, with storage and area from its rating curves.

    Curves are piecewise linear in stage and extrapolated past both ends.
    """
    gauges = station_sites.where(F.col("kind") == "stage").select("station", "lake")
    stg = daily.where(F.col("parameter") == "STG").join(gauges, "station")
    stage = stg.groupBy("lake", "date").agg(F.avg("value").alias("stage_ft"))
    pts = curve_points(rating_curves)
    sto = piecewise_linear(pts.where(F.col("curve") == "storage_acft").drop("curve"), stage, ["lake"],
                           "stage_ft", "value", "stage_ft", "storage_acft", extrapolate=True)
    area = piecewise_linear(pts.where(F.col("curve") == "area_acres").drop("curve"), sto, ["lake"],
                            "stage_ft", "value", "stage_ft", "area_acres", extrapolate=True)
    return area.select(
        "lake", "date", "stage_ft", (F.col("stage_ft") * FT_TO_M).alias("stage_m"),
        "storage_acft", (F.col("storage_acft") * ACFT_TO_M3).alias("storage_m3"), "area_acres",
    )


RELEASE_GROUPS = {"marsh": ("G351-", "G354-"), "canal": ("G352-", "K8.441-")}


def _group_col(mapping: dict[str, tuple[str, ...]], col: str = "structure") -> Column:
    expr = None
    for name, prefixes in mapping.items():
        expr = (F.when(_starts(col, prefixes), F.lit(name)) if expr is None
                else expr.when(_starts(col, prefixes), F.lit(name)))
    return expr


def regulatory_releases(daily, structures, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Daily outflow of the marsh and canal release groups, cfs and acre-feet."""
    s = structures.withColumn("grp", _group_col(RELEASE_GROUPS)).where(F.col("grp").isNotNull())
    p = structure_flow_panel(daily, s, start, end)
    agg = p.groupBy("lake", "grp", "date").agg(F.sum(F.greatest("q", F.lit(0.0))).alias("out_cfs"))
    cfs = F.col("out_cfs") * CFS_TO_CMD * CMD_TO_CFS_RELEASE
    return agg.select("lake", "grp", "date", cfs.alias("release_cfs"), (cfs * CFS_DAY_TO_ACFT).alias("release_acft"))


CANALS = {
    "west": {"down": ("G79-",), "lake": ("G77-",)},
    "east": {"down": ("G80-",), "lake": ("G308.C-",)},
}


def _canal_members(structures: DataFrame) -> DataFrame:
    canal = None
    side = None
    for name, sides in CANALS.items():
        for sname, prefixes in sides.items():
            cond = _starts("structure", prefixes)
            canal = F.when(cond, F.lit(name)) if canal is None else canal.when(cond, F.lit(name))
            side = F.when(cond, F.lit(sname)) if side is None else side.when(cond, F.lit(sname))
    m = structures.select("lake", "station", "structure", canal.alias("canal"), side.alias("side")).where(
        F.col("canal").isNotNull()
    )
    both = m.groupBy("lake", "canal").agg(F.countDistinct("side").alias("ns")).where(F.col("ns") == 2)
    return m.join(both.select("lake", "canal"), ["lake", "canal"])


def canal_runoff(daily, structures, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Daily estuary canal runoff (cfs): max(0, down - max(lake, 0) + max(-lake, 0))."""
    p = structure_flow_panel(daily, _canal_members(structures), start, end)
    agg = p.groupBy("lake", "canal", "date").agg(
        F.sum(F.when(F.col("side") == "down", F.col("q"))).alias("down"),
        F.sum(F.when(F.col("side") == "lake", F.col("q"))).alias("lk"),
    )
    down = F.coalesce("down", F.lit(0.0))
    lk = F.coalesce("lk", F.lit(0.0))
    runoff = F.greatest(F.lit(0.0), down - F.greatest(lk, F.lit(0.0)) + F.greatest(-lk, F.lit(0.0)))
    return agg.select("lake", "canal", "date", runoff.alias("runoff_cfs"))


def monthly_mean(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean of non-null values per key and month (labelled by its last day), with their count."""
    return df.groupBy(*keys, month_end("date").alias("month_end")).agg(
        F.avg(value).alias(value), F.count(value).alias("n_days")
    )


def basin_runoff(daily, structures, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Daily basin runoff: the two basin gauges' flows summed, null if either is missing."""
    members = structures.select(
        "lake", "station", "structure",
        F.when(_starts("structure", ("G72-",)), F.lit("a")).when(_starts("structure", ("G191-",)), F.lit("b")).alias("g"),
    ).where(F.col("g").isNotNull())
    both = members.groupBy("lake").agg(F.countDistinct("g").alias("ng")).where(F.col("ng") == 2)
    p = structure_flow_panel(daily, members.join(both.select("lake"), "lake"), start, end)
    agg = p.groupBy("lake", "date").agg(
        F.sum(F.when(F.col("g") == "a", F.col("d"))).alias("a"),
        F.sum(F.when(F.col("g") == "b", F.col("d"))).alias("b"),
    )
    return agg.select("lake", "date", (F.col("a") + F.col("b")).alias("basin_cfs"))


FARM_STRUCTURES = {"pump2_cfs": ("G2-",), "pump3_cfs": ("G3-",), "release_cfs": ("G352-",)}


def farm_runoff_inputs(daily, structures, canal_flows: DataFrame, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Daily flows (cfs) of the farm area, side by side: its two canals, its pumps and the release structure.

    ``south_cfs`` and ``central_cfs`` are the canals' signed flows, null where
    not measured.  Pumps give their flow (0 where missing); the release
    structure its outflow ``max(q, 0)``.  One row per lake and day of the span.
    """
    s = structures.withColumn("slot", _group_col(FARM_STRUCTURES)).where(F.col("slot").isNotNull())
    p = structure_flow_panel(daily, s, start, end)
    flow = F.when(F.col("slot") == "release_cfs", F.greatest("q", F.lit(0.0))).otherwise(F.col("q"))
    own = p.select("lake", "date", "slot", flow.alias("flow"))
    canals = canal_flows.where(F.col("flow_date").between(to_date_lit(start), to_date_lit(end))).select(
        "lake", F.col("flow_date").alias("date"), F.concat("canal", F.lit("_cfs")).alias("slot"),
        masked_value("flow_cfs").alias("flow"),
    )
    slots = ["south_cfs", "central_cfs", "release_cfs", "pump2_cfs", "pump3_cfs"]
    return own.unionByName(canals).groupBy("lake", "date").agg(
        *[F.sum(F.when(F.col("slot") == name, F.col("flow"))).alias(name) for name in slots]
    )


def areal_rain_et(station_days: DataFrame, station_sites: DataFrame) -> DataFrame:
    """Lake-wide daily RAIN and ETPI (inches): mean over weather stations that reported.

    ``station_days`` is the pooled daily table with ``n_rows``; a station that
    reported without a counted reading contributes 0, one without rows is skipped.
    """
    wx = station_sites.where(F.col("kind") == "weather").select("station", "lake")
    d = station_days.where(F.col("parameter").isin("RAIN", "ETPI") & (F.col("n_rows") > 0)).join(wx, "station")
    return d.groupBy("lake", "parameter", "date").agg(
        F.avg(F.coalesce("value", F.lit(0.0))).alias("value_in"), F.count(F.lit(1)).alias("n_stations")
    )


def rain_et_volume(areal: DataFrame, storage: DataFrame) -> DataFrame:
    """Rain and ET volumes (acre-feet) on the day's lake area, with two zero days in front."""
    j = areal.join(storage.select("lake", "date", "area_acres"), ["lake", "date"]).select(
        "lake", "parameter", "date", (F.col("value_in") / 12.0 * F.col("area_acres")).alias("volume_acft")
    )
    first = j.groupBy("lake", "parameter").agg(F.min("date").alias("d0"))
    pad = first.select(
        "lake", "parameter",
        F.explode(F.array(F.date_sub("d0", 2), F.date_sub("d0", 1))).alias("date"),
        F.lit(0.0).alias("volume_acft"),
    )
    return j.unionByName(pad)


def tributary_conditions(areal: DataFrame, balance: DataFrame, daily: DataFrame, structures: DataFrame,
                         drought: DataFrame) -> DataFrame:
    """Weekly inputs per lake (Saturday to Friday, labelled by the Friday).

    net rain = sum of RAIN - ETPI over days having both; net inflow = mean
    netflow in cfs; main tributary = mean daily flow of the G65 gauge; pi =
    mean drought index of weeks dated in the week.  All joins are by week.
    """
    wide = areal.groupBy("lake", "date").agg(
        F.max(F.when(F.col("parameter") == "RAIN", F.col("value_in"))).alias("rain"),
        F.max(F.when(F.col("parameter") == "ETPI", F.col("value_in"))).alias("et"),
    ).where(F.col("rain").isNotNull() & F.col("et").isNotNull())
    rain = wide.groupBy("lake", week_end_friday("date").alias("week_end")).agg(
        F.sum(F.col("rain") - F.col("et")).alias("net_rain_in")
    )
    inflow = balance.groupBy("lake", week_end_friday("date").alias("week_end")).agg(
        F.avg(F.col("netflow_cmd") / CFS_TO_CMD).alias("net_inflow_cfs")
    )
    main = structures.where(_starts("structure", ("G65-",))).select("lake", "station").join(_flow(daily), "station")
    main = main.groupBy("lake", week_end_friday("date").alias("week_end")).agg(F.avg("d").alias("main_cfs"))
    pi = drought.where(F.col("pi_value").isNotNull()).groupBy(week_end_friday("week_date").alias("week_end")).agg(
        F.avg("pi_value").alias("pi")
    )
    span = rain.groupBy("lake").agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    weeks = span.select("lake", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return (
        weeks.join(rain, ["lake", "week_end"], "left")
        .join(inflow, ["lake", "week_end"], "left")
        .join(main, ["lake", "week_end"], "left")
        .join(pi, "week_end", "left")
        .select("lake", "week_end", "net_rain_in", "net_inflow_cfs", "main_cfs", "pi")
    )


def _anchor_mean(values: DataFrame, members: DataFrame, anchor_prefix: str, keys: list[str]) -> DataFrame:
    """Mean of values over member stations on dates where the lake's anchor station has a value.

    ``values``: station, keys..., date, value (non-null).  ``members``: station, lake.
    A station assigned to no lake belongs to no lake mean.
    """
    j = values.join(members.where(F.col("lake").isNotNull()), "station")
    agg = j.groupBy("lake", *keys, "date").agg(
        F.avg("value").alias("value"),
        F.count("value").alias("n_stations"),
        F.max(F.col("station").startswith(anchor_prefix).cast("int")).alias("has_anchor"),
    )
    return agg.where(F.col("has_anchor") == 1).drop("has_anchor")


def lake_wind(daily: DataFrame, station_sites: DataFrame) -> DataFrame:
    """Daily lake wind (mph): mean over weather stations, on the anchor station's dates."""
    wx = station_sites.where(F.col("kind") == "weather").select("station", "lake")
    v = daily.where(F.col("parameter") == "WNDS").select("station", "date", "value")
    return _anchor_mean(v, wx, "WX0_", []).select("lake", "date", F.col("value").alias("mean_mph"), "n_stations")


def lake_radiation(daily: DataFrame, station_sites: DataFrame, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Daily lake-mean RADT and RADP on the anchor station's dates within the span."""
    wx = station_sites.where(F.col("kind") == "weather").select("station", "lake")
    v = daily.where(
        F.col("parameter").isin("RADT", "RADP") & F.col("date").between(to_date_lit(start), to_date_lit(end))
    ).select("station", "parameter", "date", "value")
    return _anchor_mean(v, wx, "WX0_", ["parameter"]).select("lake", "parameter", "date", "value")


def marsh_stages(daily: DataFrame, station_sites: DataFrame, start=STUDY_START, end=STUDY_END) -> DataFrame:
    g = station_sites.where(F.col("kind") == "marsh_stage").select("station", "lake")
    v = daily.where((F.col("parameter") == "STG") & F.col("date").between(to_date_lit(start), to_date_lit(end)))
    return v.join(g, "station").select("lake", "station", "date", F.col("value").alias("stage_ft"))


WATER_T_CUTOVER = dt.date(2020, 8, 25)


def _air_to_water(station: Column, air: Column) -> Column:
    expr = None
    for k, (a, b) in enumerate(AIR_TO_WATER):
        cond = station.startswith(f"WX{k}_")
        expr = F.when(cond, a + b * air) if expr is None else expr.when(cond, a + b * air)
    return expr


def water_temperature(daily: DataFrame, station_sites: DataFrame, cutover: dt.date = WATER_T_CUTOVER) -> DataFrame:
    """Daily lake water temperature: observed mean through the cutover, else predicted from air.

    Observed is the mean H2OT of the lake's water-quality stations; predicted
    the mean of each weather station's calibrated air temperature.
    """
    sites = station_sites.select("station", "lake", "kind")
    obs = daily.where(F.col("parameter") == "H2OT").join(sites.where(F.col("kind") == "lake_wq"), "station") \
        .groupBy("lake", "date").agg(F.avg("value").alias("obs"))
    air = daily.where(F.col("parameter") == "AIRT").join(sites.where(F.col("kind") == "weather"), "station")
    pred = air.select("lake", "date", _air_to_water(F.col("station"), F.col("value")).alias("p")) \
        .groupBy("lake", "date").agg(F.avg("p").alias("pred"))
    j = obs.join(pred, ["lake", "date"], "full")
    use_obs = (F.col("date") <= to_date_lit(cutover)) & F.col("obs").isNotNull()
    return j.select(
        "lake", "date",
        F.when(use_obs, F.col("obs")).otherwise(F.col("pred")).alias("water_c"),
        F.when(use_obs, F.lit("obs")).otherwise(F.lit("pred")).alias("source"),
    ).where(F.col("water_c").isNotNull())


def kinematic_viscosity(temperature: DataFrame) -> DataFrame:
    return temperature.select("lake", "date", "water_c", physics.kinematic_viscosity("water_c").alias("nu_m2s"))


def wave_shear_stress(wind: DataFrame, storage: DataFrame, linear_theory: bool = False) -> DataFrame:
    """Daily wind-wave height, period, length and bed stress on dates with wind and stage."""
    j = wind.join(storage.select("lake", "date", "stage_m"), ["lake", "date"])
    w = physics.wind_waves(F.col("mean_mph") * MPH_TO_MS, F.col("stage_m") - 0.5, linear_theory=linear_theory)
    return j.select("lake", "date", w.alias("w")).select("lake", "date", "w.*")


def wind_current_stress(wind: DataFrame) -> DataFrame:
    s = physics.wind_current_stress(F.col("mean_mph") * MPH_TO_MS)
    return wind.select("lake", "date", s.alias("s")).select("lake", "date", "s.*")


def log_law_stress(storage: DataFrame) -> DataFrame:
    s = physics.log_law_stress(F.col("stage_m") - 0.5)
    return storage.select("lake", "date", s.alias("s")).select("lake", "date", "s.*")


def photoperiod(coordinates: DataFrame, first_doy: int = 1, last_doy: int = 364) -> DataFrame:
    days = coordinates.select("station", "lat", F.explode(F.sequence(F.lit(first_doy), F.lit(last_doy))).alias("doy"))
    return days.select("station", "doy", physics.photoperiod_hours("lat", "doy").alias("hours"))


def stage_datum_backfill(station_days: DataFrame, station_sites: DataFrame, successor_suffix: str = " X") -> DataFrame:
    """Fill a stage gauge's missing days from its successor gauge in the other datum.

    On dates where both gauges reported, a missing STG value becomes the
    successor's GAGHT plus the datum offset (metres converted to feet).
    """
    gauges = station_sites.where(F.col("kind") == "stage").select("station", "navd_to_ngvd_m")
    is_a = F.col("parameter") == "STG"
    is_b = (F.col("parameter") == "GAGHT") & F.col("station").endswith(successor_suffix)
    base = F.when(is_b, F.expr(f"left(station, length(station) - {len(successor_suffix)})")).otherwise(F.col("station"))
    pair = station_days.where(is_a | is_b).groupBy(base.alias("station"), "date").agg(
        F.max(F.when(is_a, F.col("value"))).alias("a"),
        F.max(F.when(is_a, F.col("n_rows"))).alias("a_rows"),
        F.max(F.when(is_b, F.col("value"))).alias("b"),
        F.max(F.when(is_b, F.col("n_rows"))).alias("b_rows"),
    )
    j = pair.where(F.col("a_rows").isNotNull()).join(gauges, "station")
    both = (F.col("a_rows") > 0) & F.coalesce(F.col("b_rows") > 0, F.lit(False))
    fill = F.when(both, F.col("b") + F.col("navd_to_ngvd_m") / FT_TO_M)
    return j.select(
        "station", "date",
        F.coalesce(F.col("a"), fill).alias("stage_ft"),
        (F.col("a").isNull() & fill.isNotNull()).alias("filled"),
    ).where(F.col("stage_ft").isNotNull())


# ----------------------------------------------------------------- chemistry

def lake_members(station_sites: DataFrame) -> DataFrame:
    return station_sites.where(F.col("kind") == "lake_wq").select("station", "lake")


def area_members(station_sites: DataFrame) -> DataFrame:
    """(lake, area, station): every lake_wq station in area ``lake`` and in each zone it lists.

    A station assigned to no lake belongs to no area.
    """
    wq = station_sites.where((F.col("kind") == "lake_wq") & F.col("lake").isNotNull())
    whole = wq.select("lake", F.lit("lake").alias("area"), "station")
    zones = wq.select("lake", F.explode("zones").alias("area"), "station").where(F.col("area").isNotNull())
    return whole.unionByName(zones).distinct()


LAKE_TESTS = (25, 23, 20, 18, 8, 61, 179)
SPAN_CUT_TESTS = (23, 8)


def lake_chemistry(interp: DataFrame, station_sites: DataFrame, tests=LAKE_TESTS,
                   cut_tests=SPAN_CUT_TESTS, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Daily lake mean of interpolated chemistry per test, on the anchor station's dates."""
    v = interp.where(F.col("test_number").isin(*tests)).select("station", "test_number", "date", "value")
    out = _anchor_mean(v, lake_members(station_sites), "LW00-", ["test_number"])
    keep = ~F.col("test_number").isin(*cut_tests) | F.col("date").between(to_date_lit(start), to_date_lit(end))
    return out.where(keep).select("lake", "test_number", "date", "value", "n_stations")


MONTHLY_TESTS = (25, 20, 18, 8, 61, 179)


def lake_chemistry_monthly(interp: DataFrame, chemistry: DataFrame, station_sites: DataFrame,
                           tests=MONTHLY_TESTS) -> DataFrame:
    """Monthly lake means with the envelope of station and lake monthly means."""
    lm = chemistry.where(F.col("test_number").isin(*tests)).groupBy(
        "lake", "test_number", month_end("date").alias("month_end")
    ).agg(F.avg("value").alias("mean"))
    sm = interp.where(F.col("test_number").isin(*tests)).join(lake_members(station_sites), "station").groupBy(
        "lake", "station", "test_number", month_end("date").alias("month_end")
    ).agg(F.avg("value").alias("sm"))
    env = sm.groupBy("lake", "test_number", "month_end").agg(F.min("sm").alias("smin"), F.max("sm").alias("smax"))
    j = lm.join(env, ["lake", "test_number", "month_end"], "left")
    return j.select(
        "lake", "test_number", "month_end", "mean",
        F.least("mean", "smin").alias("env_min"), F.greatest("mean", "smax").alias("env_max"),
    )


def zone_phosphate(interp: DataFrame, station_sites: DataFrame) -> DataFrame:
    """Daily zone mean ortho-phosphate in mg/m3 (a station in both zones counts in both)."""
    zones = area_members(station_sites).where(F.col("area") != "lake").withColumnRenamed("area", "zone")
    v = interp.where(F.col("test_number") == 23).join(zones, "station")
    return v.groupBy("lake", "zone", "date").agg((F.avg("value") * MGL_TO_MGM3).alias("op_mgm3"))


def inorganic_nitrogen(interp: DataFrame, station_sites: DataFrame) -> DataFrame:
    """Daily dissolved inorganic nitrogen (mg/m3) for the lake and each zone.

    (mean NH4 + mean NO) x 1000, a missing term counting 0; NO is scaled once.
    """
    v = interp.where(F.col("test_number").isin(20, 18)).join(area_members(station_sites), "station")
    agg = v.groupBy("lake", "area", "date").agg(
        F.avg(F.when(F.col("test_number") == 20, F.col("value"))).alias("nh4"),
        F.avg(F.when(F.col("test_number") == 18, F.col("value"))).alias("no"),
    ).where(F.col("nh4").isNotNull() | F.col("no").isNotNull())
    din = (F.coalesce("nh4", F.lit(0.0)) + F.coalesce("no", F.lit(0.0))) * MGL_TO_MGM3
    return agg.select("lake", "area", "date", din.alias("din_mgm3"))


CHLA_CUTOVER = dt.date(2010, 10, 19)


def chlorophyll_record(chemistry: DataFrame, cutover: dt.date = CHLA_CUTOVER) -> DataFrame:
    """Lake chlorophyll: the corrected method through the cutover, the LC method after."""
    c = to_date_lit(cutover)
    keep = ((F.col("test_number") == TEST_CHLA_CORRECTED) & (F.col("date") <= c)) | (
        (F.col("test_number") == TEST_CHLA_LC) & (F.col("date") > c)
    )
    return chemistry.where(keep).select(
        "lake", "date", F.col("value").alias("chla"), F.col("test_number").alias("method")
    )


def preferred_chlorophyll(interp: DataFrame, stations: DataFrame, keys: tuple[str, ...] = ("date",)) -> DataFrame:
    """Per station and ``keys``: corrected chlorophyll if present, else the LC method; ``source`` names it.

    ``stations`` holds the column ``station``; repeated stations count once.
    ``keys`` are the columns besides the station that identify one value,
    such as ``("run_date", "date")`` for a forecast horizon.
    """
    s = stations.select("station").distinct()
    v = interp.where(
        F.col("test_number").isin(TEST_CHLA_CORRECTED, TEST_CHLA_LC) & F.col("value").isNotNull()
    ).join(s, "station")
    pref = v.groupBy("station", *keys).agg(
        F.min_by(F.struct(F.col("value").alias("chla"), F.col("test_number").alias("source")),
                 F.when(F.col("test_number") == TEST_CHLA_CORRECTED, 0).otherwise(1)).alias("p")
    )
    return pref.select("station", *keys, "p.chla", "p.source")


def main_tributary_samplers(structures: DataFrame) -> DataFrame:
    """(lake, station): the sampler of each lake's main tributary structure."""
    return structures.where(_starts("structure", ("G65-",)) & F.col("sampler").isNotNull()).select(
        "lake", F.col("sampler").alias("station")
    ).distinct()


def first_main_sampler(structures: DataFrame) -> DataFrame:
    """(lake, station): the sampler of each lake's main tributary structure, that of the smallest gauge name."""
    return structures.where(_starts("structure", ("G65-",)) & F.col("sampler").isNotNull()).groupBy("lake").agg(
        F.min_by("sampler", "station").alias("station")
    )


def chlorophyll_loads(balance: DataFrame, interp: DataFrame, structures: DataFrame) -> DataFrame:
    """Daily chlorophyll load: total lake inflow times the main tributary's preferred chlorophyll."""
    main = main_tributary_samplers(structures)
    chla = preferred_chlorophyll(interp, main).join(main, "station").select("lake", "date", "chla")
    j = balance.select("lake", "date", "inflow_cmd").join(chla, ["lake", "date"])
    return j.select("lake", "date", "inflow_cmd", "chla", (F.col("inflow_cmd") * F.col("chla")).alias("load"))


def lake_sample_monthly(samples: DataFrame, station_sites: DataFrame, test_number: int = 25) -> DataFrame:
    """Monthly mean of lake-mean raw samples on the anchor station's sample dates.

    Only sample values are averaged, never the day counters.
    """
    v = samples.where((F.col("test_number") == test_number) & F.col("value").isNotNull()).select(
        "station", "date", "value"
    )
    daily = _anchor_mean(v, lake_members(station_sites), "LW00-", [])
    return daily.groupBy("lake", month_end("date").alias("month_end")).agg(
        F.avg("value").alias("tp_mgl"), F.count("value").alias("n_dates")
    )


def observed_flow_cms(dense_flow: DataFrame, structures: DataFrame) -> DataFrame:
    """Observed daily flow in m3/s of structures stations that stand for a forecast reach."""
    gauged = structures.where(F.col("reach_id").isNotNull()).select("station")
    return dense_flow.join(gauged, "station").select("station", "date", (F.col("flow_cmd") / 86400.0).alias("flow_cms"))

