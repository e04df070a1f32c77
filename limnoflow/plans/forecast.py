"""Forecast products: ensemble flows, bias correction, loads, runoff and climatology extensions.

Ensemble members, reaches and forecast runs are key columns, so all members
of all runs are computed in one plan.  M(run_date, reach_id, member, date)
is the daily member flow in m3/day (``operators.ensemble.daily_member_flows``).

Rows "per series and run" are made by exploding the run dates (a small set,
one per forecast issue, read through a scalar subquery) into each series row,
not by a join without keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnoflow.functions.dates import week_end_friday
from limnoflow.functions.quality import finite_or_null
from limnoflow.functions.units import ACFT_TO_CF, ACFT_TO_M3, ATMOSPHERIC_P_LOAD_MG, CFS_TO_CMD
from limnoflow.operators.calendar import runs_array
from limnoflow.operators.climatology import horizon_means
from limnoflow.operators.ensemble import N_MEMBERS, STATISTICS, summarize_members
from limnoflow.operators.gapfill import fill_by_position
from limnoflow.operators.histogram import histogram_cdf, quantile_map
from limnoflow.plans.history import _canal_members, _starts, main_tributary_samplers, preferred_chlorophyll
from limnoflow.session import materialize


def _horizon_days(run: Column, first: int, last: int) -> Column:
    return F.sequence(F.date_add(run, first), F.date_add(run, last))


def with_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Every row of ``df`` once per forecast run (adds ``run_date``)."""
    return df.select("*", F.explode(runs_array(runs)).alias("run_date"))


def ensemble_summary(members: DataFrame) -> DataFrame:
    """Per run, reach and day: statistics of the daily member flows."""
    return summarize_members(members, ["run_date", "reach_id", "date"])


# ------------------------------------------------------------------ bias correction

def reach_gauges(structures: DataFrame) -> DataFrame:
    """The gauge standing for each reach: its structures station, smallest name first."""
    return structures.where(F.col("reach_id").isNotNull()).groupBy("reach_id").agg(
        F.min("station").alias("station")
    )


def monthly_cdfs(values: DataFrame, key: str, time: str, value: str, only: DataFrame | None = None) -> DataFrame:
    """Histogram CDF points per key and calendar month.

    ``only`` (key, month) restricts the work to the curves a caller needs:
    values of other months are dropped by a semi-join before any shuffle.
    """
    v = values.select(F.col(key), F.month(time).alias("month"), F.col(value).alias("v"))
    if only is not None:
        v = v.join(only.select(key, "month").distinct(), [key, "month"], "left_semi")
    return histogram_cdf(v, [key, "month"], "v", all_bins=False)


def bias_correct_history(history: DataFrame, observed: DataFrame, structures: DataFrame) -> DataFrame:
    """Quantile-map simulated daily reach flow onto its gauge's observed distribution, per month.

    ``history``: reach_id, sim_date, flow_cms.  ``observed``: station, date,
    flow_cms (gap-filled gauge flow).  No extrapolation: out-of-range values or
    probabilities give null.
    """
    obs = observed.join(reach_gauges(structures), "station").where(F.col("flow_cms").isNotNull())
    sim = history.where(F.col("flow_cms").isNotNull()).select(
        "reach_id", F.col("sim_date").alias("date"), F.col("flow_cms").alias("simulated")
    ).dropDuplicates(["reach_id", "date"])
    s_cdf = monthly_cdfs(sim, "reach_id", "date", "simulated").select("reach_id", "month", "bin", "edge", "prob")
    o_cdf = monthly_cdfs(obs, "reach_id", "date", "flow_cms").select("reach_id", "month", "bin", "edge", "prob")
    q = sim.withColumn("month", F.month("date"))
    out = quantile_map(q, ["reach_id", "month"], "simulated", s_cdf, o_cdf, "corrected")
    return out.select("reach_id", "date", "simulated", "corrected")


def forecast_steps(reach_forecasts: DataFrame) -> DataFrame:
    """Long step table (run_date, reach_id, series, valid_time, flow_cms): members 1-51 and statistics.

    A member step is kept only when all 51 members are present, a statistic
    step only when all six statistics are.
    """
    rf = reach_forecasts.dropDuplicates(["run_date", "reach_id", "valid_time"])
    members = F.slice("member_flows", 1, N_MEMBERS)
    complete = (F.size("member_flows") >= N_MEMBERS) & ~F.exists(members, lambda m: m.isNull() | F.isnan(m))
    m = rf.where(complete).select(
        "run_date", "reach_id", "valid_time", F.posexplode(members).alias("pos", "flow_cms")
    ).select("run_date", "reach_id", (F.col("pos") + 1).cast("string").alias("series"), "valid_time", "flow_cms")
    ok = F.lit(True)
    for s in STATISTICS:
        ok = ok & F.col(s).isNotNull() & ~F.isnan(s)
    stack = ", ".join(f"'{s}', {s}" for s in STATISTICS)
    st = rf.where(ok).select(
        "run_date", "reach_id", "valid_time", F.expr(f"stack({len(STATISTICS)}, {stack}) as (series, flow_cms)")
    ).select("run_date", "reach_id", "series", "valid_time", "flow_cms")
    return m.unionByName(st)


def corrected_ensembles(reach_forecasts: DataFrame, history: DataFrame, observed: DataFrame,
                        structures: DataFrame, use_last_step: bool = False) -> DataFrame:
    """Bias-corrected members and statistics of gauged reaches, then gap-filled.

    One calendar month per run and reach (that of its first forecast step, or
    last with ``use_last_step``) selects the simulated and observed CDFs.
    Both curves are extrapolated and the probability clipped to [0, 1]; a
    value the map cannot place keeps its raw flow; infinities become null and
    the remaining gaps are filled by position on both sides.
    """
    gauged = reach_gauges(structures).select("reach_id")
    steps = forecast_steps(reach_forecasts).join(gauged, "reach_id", "left_semi")
    pick = F.max if use_last_step else F.min
    # one row per run and reach: computed once, it both selects each run's curves
    # and limits the distributions to the months some run needs
    month = materialize(steps.groupBy("run_date", "reach_id").agg(F.month(pick("valid_time")).alias("month")))
    steps = steps.join(month, ["run_date", "reach_id"])
    obs = observed.join(reach_gauges(structures), "station").where(F.col("flow_cms").isNotNull())
    s_cdf = monthly_cdfs(history.where(F.col("flow_cms").isNotNull()), "reach_id", "sim_date", "flow_cms", only=month)
    o_cdf = monthly_cdfs(obs, "reach_id", "date", "flow_cms", only=month)
    mapped = quantile_map(
        steps, ["reach_id", "month"], "flow_cms", s_cdf.select("reach_id", "month", "bin", "edge", "prob"),
        o_cdf.select("reach_id", "month", "bin", "edge", "prob"), "mapped",
        extrapolate=True, clip_probability=True,
    )
    c = mapped.withColumn("corr", finite_or_null(F.coalesce("mapped", "flow_cms")))
    filled = fill_by_position(c, ["run_date", "reach_id", "series"], "valid_time", "corr", "corrected_cms",
                              leading="first")
    return filled.select("run_date", "reach_id", "series", "valid_time",
                         F.col("flow_cms").alias("raw_cms"), "corrected_cms")


# ------------------------------------------------------------------ flows, loads, runoff

def lake_reach_sides(structures: DataFrame) -> DataFrame:
    """(lake, reach_id, is_in, is_out): each reach once per lake and side."""
    return structures.where(F.col("reach_id").isNotNull()).groupBy("lake", "reach_id").agg(
        F.max(F.col("role").isin("direct", "culvert").cast("int")).alias("is_in"),
        F.max(F.col("role").isin("reversible", "withdrawal").cast("int")).alias("is_out"),
    )


def forecast_water_balance(members: DataFrame, structures: DataFrame) -> DataFrame:
    """Per lake, run, member and day: inflow and outflow summed over reaches; net equals inflow."""
    sides = lake_reach_sides(structures).where((F.col("is_in") == 1) | (F.col("is_out") == 1))
    j = members.join(sides, "reach_id")
    agg = j.groupBy("lake", "run_date", "member", "date").agg(
        F.coalesce(F.sum(F.when(F.col("is_in") == 1, F.col("flow_cmd"))), F.lit(0.0)).alias("inflow_cmd"),
        F.coalesce(F.sum(F.when(F.col("is_out") == 1, F.col("flow_cmd"))), F.lit(0.0)).alias("outflow_cmd"),
    )
    return agg.withColumn("netflow_cmd", F.col("inflow_cmd"))


def rating_load(q: Column, a: Column, b: Column) -> Column:
    """Power-law rating ``exp(a * ln(Q + 1e-8) ** b)``; null when Q < 1 (log not positive)."""
    return F.when(q >= 1, F.exp(a * F.pow(F.log(q + 1e-8), b)))


def nutrient_rating(members: DataFrame, structures: DataFrame) -> DataFrame:
    """Forecast P and N load per rated station, run, member and day."""
    rated = structures.where(F.col("reach_id").isNotNull()).select(
        "station", "lake", "reach_id",
        F.explode(F.array(
            F.struct(F.lit("P").alias("nutrient"), F.col("p_a").alias("a"), F.col("p_b").alias("b")),
            F.struct(F.lit("N").alias("nutrient"), F.col("n_a").alias("a"), F.col("n_b").alias("b")),
        )).alias("c"),
    ).select("station", "lake", "reach_id", "c.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    j = members.join(rated, "reach_id")
    return j.select(
        "nutrient", "station", "run_date", "member", "date",
        rating_load(F.col("flow_cmd"), F.col("a"), F.col("b")).alias("load"),
        "lake",
    )


def forecast_phosphorus_loads(rating: DataFrame) -> DataFrame:
    p = rating.where(F.col("nutrient") == "P")
    agg = p.groupBy("lake", "run_date", "member", "date").agg(
        F.coalesce(F.sum("load"), F.lit(0.0)).alias("station_total")
    )
    return agg.select(
        "lake", "run_date", "member", "date", "station_total",
        F.lit(ATMOSPHERIC_P_LOAD_MG).alias("atmospheric"),
        (F.col("station_total") + ATMOSPHERIC_P_LOAD_MG).alias("total"),
    )


def forecast_runoff(members: DataFrame, structures: DataFrame) -> DataFrame:
    """Forecast canal runoff (cfs) per lake, canal, run, member and day from reach flows."""
    m = _canal_members(structures).join(structures.select("station", "reach_id"), "station").where(
        F.col("reach_id").isNotNull()
    )
    # a merge join, as in forecast_nitrate_loads
    j = members.hint("merge").join(m.select("lake", "canal", "side", "reach_id").distinct(), "reach_id")
    agg = j.groupBy("lake", "canal", "run_date", "member", "date").agg(
        F.sum(F.when(F.col("side") == "down", F.col("flow_cmd"))).alias("down"),
        F.sum(F.when(F.col("side") == "lake", F.col("flow_cmd"))).alias("lk"),
    )
    down = F.coalesce("down", F.lit(0.0)) / CFS_TO_CMD
    lk = F.coalesce("lk", F.lit(0.0)) / CFS_TO_CMD
    runoff = F.greatest(F.lit(0.0), down - F.greatest(lk, F.lit(0.0)) + F.greatest(-lk, F.lit(0.0)))
    return agg.select("lake", "canal", "run_date", "member", "date", runoff.alias("runoff_cfs"))


# ------------------------------------------------------------------ climatology extensions

def series_keys(interp: DataFrame, keys: list[str]) -> DataFrame:
    return interp.select(*keys).distinct()


def in_horizons(daily: DataFrame, runs: DataFrame, first: int, last: int) -> DataFrame:
    """The rows of ``daily`` from the first horizon day of the earliest run to the last one of the latest run.

    Meant for joins with horizon days.  The rows are marked for a merge join:
    Spark takes interpolated days for as few as the samples they come from,
    and would gather them all in the driver to broadcast them.
    """
    dates = runs_array(runs)
    span = F.col("date").between(F.date_add(F.array_min(dates), first), F.date_add(F.array_max(dates), last))
    return daily.where(span).hint("merge")


def missing_forecast_dates(interp: DataFrame, runs: DataFrame, first: int = 0, last: int = 15) -> DataFrame:
    """Horizon dates of each run that each interpolated series does not cover."""
    keys = ["station", "test_number"]
    skel = with_runs(series_keys(interp, keys), runs)
    skel = skel.select(*keys, "run_date", F.explode(_horizon_days(F.col("run_date"), first, last)).alias("date"))
    covered = in_horizons(interp.select(*keys, "date"), runs, first, last)
    return skel.join(covered, [*keys, "date"], "left_anti").select(
        *keys, "run_date", "date"
    )


def extend_with_climatology(interp: DataFrame, runs: DataFrame, first: int = 0, last: int = 15) -> DataFrame:
    """Each series over each run's horizon: own value, else its calendar-day mean, else filled.

    Remaining gaps are filled by position within the horizon (trailing take the
    last known value; leading stay null).  ``source`` is observed,
    climatology or filled.
    """
    keys = ["station", "test_number"]
    clim = interp.groupBy(*keys, F.month("date").alias("m"), F.dayofmonth("date").alias("d")).agg(
        F.avg("value").alias("clim")
    )
    skel = with_runs(series_keys(interp, keys), runs).select(
        *keys, "run_date", F.explode(_horizon_days(F.col("run_date"), first, last)).alias("date")
    ).withColumn("m", F.month("date")).withColumn("d", F.dayofmonth("date"))
    own = in_horizons(interp.select(*keys, "date", F.col("value").alias("own")), runs, first, last)
    j = (
        skel.join(own, [*keys, "date"], "left")
        .join(clim.hint("merge"), [*keys, "m", "d"], "left")  # as in_horizons
        .withColumn("v0", F.coalesce("own", "clim"))
    )
    f = fill_by_position(j, [*keys, "run_date"], "date", "v0", "value", leading="null")
    source = (
        F.when(F.col("own").isNotNull(), F.lit("observed"))
        .when(F.col("clim").isNotNull(), F.lit("climatology"))
        .when(F.col("value").isNotNull(), F.lit("filled"))
    )
    return f.select(*keys, "run_date", "date", "value", source.alias("source"))


def forecast_nitrate_loads(members: DataFrame, structures: DataFrame, extended_no: DataFrame,
                           runs: DataFrame, first: int = 0, last: int = 15) -> DataFrame:
    """Forecast nitrate load (mg/day) per inflow structure, member and day, and the lake total.

    Flows and nitrate are marked for merge joins: stored in columns they are a
    small part of what they take in the driver's memory to be broadcast.
    """
    s = structures.where(
        F.col("sampler").isNotNull() & F.col("reach_id").isNotNull() & ~_starts("structure", ("G135-",))
    ).select("lake", "station", "reach_id", "sampler")
    skel = with_runs(s, runs).select(
        "lake", "station", "reach_id", "sampler", "run_date",
        F.explode(F.sequence(F.lit(1), F.lit(N_MEMBERS))).alias("member"),
    ).select("*", F.explode(_horizon_days(F.col("run_date"), first, last)).alias("date"))
    no = extended_no.select(F.col("station").alias("sampler"), "run_date", "date", F.col("value").alias("no"))
    j = skel.join(members.hint("merge"), ["reach_id", "run_date", "member", "date"], "left").join(
        no.hint("merge"), ["sampler", "run_date", "date"], "left"
    )
    loads = j.select("lake", "station", "run_date", "member", "date",
                     (F.col("flow_cmd") * F.col("no") * 1000.0).alias("load_mg"))
    total = loads.groupBy("lake", "run_date", "member", "date").agg(
        F.coalesce(F.sum("load_mg"), F.lit(0.0)).alias("load_mg")
    ).select("lake", F.lit("total").alias("station"), "run_date", "member", "date", "load_mg")
    return loads.unionByName(total)


def forecast_chlorophyll_loads(balance: DataFrame, extended: DataFrame, structures: DataFrame) -> DataFrame:
    """Forecast chlorophyll load per lake, run, member and day.

    ``balance`` is the forecast water balance (members' daily inflow in
    m3/day); ``extended`` holds the chlorophyll tests carried over each run's
    horizon.  The main tributary's chlorophyll prefers the corrected method
    and falls back to the LC method per run and day; days where either the
    inflow or the chlorophyll is absent have no row.
    """
    main = main_tributary_samplers(structures)
    chla = preferred_chlorophyll(extended, main, ("run_date", "date")).join(main, "station")
    j = balance.select("lake", "run_date", "member", "date", "inflow_cmd").join(
        chla.select("lake", "run_date", "date", "chla", "source"), ["lake", "run_date", "date"]
    )
    return j.select(
        "lake", "run_date", "member", "date", "inflow_cmd", "chla",
        (F.col("inflow_cmd") * F.col("chla")).alias("load"), F.col("source").alias("method"),
    )


def forecast_chlorophyll(extended: DataFrame, areas: DataFrame) -> DataFrame:
    """Lake and zone chlorophyll per method over the horizon; both methods kept."""
    j = extended.where(F.col("value").isNotNull()).join(areas, "station")
    return j.groupBy("lake", "area", F.col("test_number").alias("method"), "run_date", "date").agg(
        F.avg("value").alias("chla")
    )


def climatology_forecast(daily: DataFrame, stations: DataFrame, runs: DataFrame,
                         first: int = 0, last: int = 15) -> DataFrame:
    """Historical mean of the same calendar day (dates before the run) over each run's horizon."""
    means = horizon_means(daily.join(stations.select("station"), "station"), ["station"], runs, first, last)
    return means.where(F.col("mean").isNotNull()).withColumnRenamed("mean", "stage_ft")


def flag_forecast(flags: DataFrame, runs: DataFrame, first: int = 1, last: int = 16) -> DataFrame:
    """Most frequent historical flag of the same calendar day (before the run); ties give false.

    ``flags``: lake, date, flag.  Null when there is no such date; lakes
    without any flag have no rows.
    """
    values = flags.select("lake", "date", F.col("flag").cast("double").alias("value"))
    means = horizon_means(values, ["lake"], runs, first, last)
    return means.select("lake", "run_date", "date", (F.col("mean") > 0.5).alias("flag"))


def forecast_operations(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Forecast every operating input from its past (``sources.operations.parse_operations``), by kind.

    daily: calendar-day means for days 0 to 16 of each run, where there are
    any.  flag: the most frequent value of the calendar day for days 1 to 16, as
    1 or 0 (a tie gives 0), null without one.  monthly: the means of each month
    over all years, for series that have nothing in the run's year yet.
    """
    keys = ["lake", "series", "kind"]
    daily = horizon_means(history.where("kind = 'daily'"), keys, runs, 0, 16).where(F.col("mean").isNotNull())
    flags = horizon_means(history.where("kind = 'flag'"), keys, runs, 1, 16)
    flags = flags.withColumn("mean", (F.col("mean") > 0.5).cast("double"))
    months = history.where("kind = 'monthly'").groupBy(*keys, F.month("date").alias("month")).agg(
        F.avg("value").alias("mean"), F.collect_set(F.year("date")).alias("years")
    )
    years = F.array_distinct(F.flatten(F.collect_list("years").over(Window.partitionBy(*keys))))
    due = with_runs(months.withColumn("years", years), runs).where(~F.array_contains("years", F.year("run_date")))
    monthly = due.select(*keys, "run_date", F.make_date(F.year("run_date"), "month", F.lit(1)).alias("date"), "mean")
    return daily.unionByName(flags).unionByName(monthly).withColumnRenamed("mean", "value")


def verify_flows(corrected: DataFrame, raw: DataFrame, observed: DataFrame) -> DataFrame:
    """Bias, mean absolute error and coverage of raw and corrected members, by reach and lead day.

    ``corrected`` and ``raw``: member flows.  ``observed``: reach_id, date,
    flow_cmd.  Both are judged on the runs, reaches and dates that have
    corrected members and an observed flow.
    """
    case = ["run_date", "reach_id", "date"]
    both = corrected.withColumn("flows", F.lit("corrected")).unionByName(raw.withColumn("flows", F.lit("raw")))
    members = both.groupBy(*case).agg(*(
        f(F.when(F.col("flows") == kind, F.col("flow_cmd"))).alias(f"{kind}_{name}")
        for kind in ("raw", "corrected") for name, f in (("mean", F.avg), ("low", F.min), ("high", F.max))
    )).where(F.col("corrected_mean").isNotNull())
    cases = members.join(observed.select("reach_id", "date", F.col("flow_cmd").alias("observed")), ["reach_id", "date"])
    kinds = F.array(*(
        F.struct(F.lit(kind).alias("flows"), *(F.col(f"{kind}_{name}").alias(name) for name in ("mean", "low", "high")))
        for kind in ("raw", "corrected")
    ))
    judged = cases.select(*case, "observed", F.inline(kinds)).where(F.col("mean").isNotNull())
    error = F.col("mean") - F.col("observed")
    return judged.groupBy("reach_id", "flows", F.datediff("date", "run_date").alias("lead_day")).agg(
        F.count(F.lit(1)).alias("n_cases"), F.avg(error).alias("bias_cmd"), F.avg(F.abs(error)).alias("mae_cmd"),
        F.avg(F.col("observed").between(F.col("low"), F.col("high")).cast("double")).alias("coverage"),
    )


def append_mean_year(table: DataFrame, keys: list[str], year: int) -> DataFrame:
    """Add ``year`` to a key x year x month table where missing, as each month's mean over the years."""
    have = table.where(F.col("year") == year).select(*keys).distinct()
    means = table.groupBy(*keys, "month").agg(F.avg("value").alias("value"))
    add = means.join(have, keys, "left_anti").select(
        *keys, F.lit(year).alias("year"), "month", "value", F.lit(True).alias("appended")
    )
    return table.select(*keys, "year", "month", "value", F.lit(False).alias("appended")).unionByName(add)


def extend_drought_index(pi: DataFrame, runs: DataFrame, first: int = 0, last: int = 16) -> DataFrame:
    """Weekly drought index per run: history before the run plus calendar-day means over the horizon.

    The index is one row per week and does not grow with the data, so it is
    repeated once per run.
    """
    hist = with_runs(pi.where(F.col("pi_value").isNotNull()), runs).where(F.col("week_date") < F.col("run_date"))
    clim = hist.groupBy("run_date", F.month("week_date").alias("m"), F.dayofmonth("week_date").alias("d")).agg(
        F.avg("pi_value").alias("pi_value")
    )
    h = runs.select("run_date", F.explode(_horizon_days(F.col("run_date"), first, last)).alias("date")).select(
        "run_date", "date", F.month("date").alias("m"), F.dayofmonth("date").alias("d")
    )
    ext = h.join(clim, ["run_date", "m", "d"]).select("run_date", "date", "pi_value")
    pooled = hist.select("run_date", F.col("week_date").alias("date"), "pi_value").unionByName(ext)
    return pooled.groupBy("run_date", week_end_friday("date").alias("week_end")).agg(F.avg("pi_value").alias("pi"))


def lake_area_as_of(storage: DataFrame, runs: DataFrame) -> DataFrame:
    """Latest lake area on or before each run date (as-of join by a sorted sweep per lake).

    A lake contributes at most one storage row per day, so a partition is
    bounded by the calendar of its record, not by the size of the extracts.
    """
    lakes = storage.select("lake").distinct()
    r = with_runs(lakes, runs).select(
        "lake", F.col("run_date").alias("date"), F.lit(1).alias("tag"), F.lit(None).cast("date").alias("as_of_date"),
        F.lit(None).cast("double").alias("area_acres"),
    )
    s = storage.where(F.col("area_acres").isNotNull()).select(
        "lake", "date", F.lit(0).alias("tag"), F.col("date").alias("as_of_date"), "area_acres"
    )
    w = Window.partitionBy("lake").orderBy("date", "tag").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("tag") == 0, F.struct("as_of_date", "area_acres")), ignorenulls=True).over(w)
    u = s.unionByName(r).withColumn("l", last).where((F.col("tag") == 1) & F.col("l").isNotNull())
    return u.select("lake", F.col("date").alias("run_date"), "l.as_of_date", "l.area_acres")


def replicate_year(profile: DataFrame, keys: list[str], years: list[int]) -> DataFrame:
    """Spread a 366-slot profile (keys, slot, value) over the given years.

    A date takes the slot of its month and day in the leap year 2000, so common
    years skip slot 60 (29 February).
    """
    from limnoflow.functions.dates import leap_slot

    k = profile.select(*keys).distinct()
    dates = k.select(*keys, F.explode(F.array(*[F.lit(y) for y in years])).alias("y")).select(
        *keys, F.explode(F.sequence(F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31)))).alias("date")
    ).withColumn("slot", leap_slot("date"))
    return dates.join(profile.select(*keys, "slot", "value"), [*keys, "slot"], "left").select(
        *keys, "date", "slot", "value"
    )



def forecast_tributary_conditions(balance: DataFrame, members: DataFrame, structures: DataFrame,
                                  lake_weather: DataFrame, pi_weekly: DataFrame,
                                  first: int = 0, last: int = 15) -> DataFrame:
    """Weekly forecast tributary inputs per lake, run and member over the horizon.

    net rain = weekly lake rain minus weekly lake ET (inches); net inflow = mean
    forecast net flow in cubic feet a day; main tributary = mean flow (cfs) of the reach of
    the G65 structure; pi = the extended weekly drought index of the run.
    ``lake_weather``: lake, run_date, date, rain_in, et_in (daily lake means).
    """
    in_h = F.col("date").between(F.date_add("run_date", first), F.date_add("run_date", last))
    week = week_end_friday("date").alias("week_end")
    inflow = balance.where(in_h).groupBy("lake", "run_date", "member", week).agg(
        F.avg(F.col("netflow_cmd") / ACFT_TO_M3 * ACFT_TO_CF).alias("net_inflow_cfd")
    )
    main_reach = structures.where(_starts("structure", ("G65-",)) & F.col("reach_id").isNotNull()).select(
        "lake", "reach_id"
    ).distinct()
    main = members.where(in_h).join(main_reach, "reach_id").groupBy("lake", "run_date", "member", week).agg(
        F.avg(F.col("flow_cmd") / CFS_TO_CMD).alias("main_cfs")
    )
    rain = lake_weather.where(in_h).groupBy("lake", "run_date", week).agg(
        (F.sum("rain_in") - F.sum("et_in")).alias("net_rain_in")
    )
    return (
        inflow.join(main, ["lake", "run_date", "member", "week_end"], "full")
        .join(rain, ["lake", "run_date", "week_end"], "left")
        .join(pi_weekly, ["run_date", "week_end"], "left")
        .select("lake", "run_date", "member", "week_end", "net_rain_in", "net_inflow_cfd", "main_cfs", "pi")
    )
