"""Dense calendars, resampling buckets and horizons.

Calendars are generated per key row with ``explode(sequence(..))`` rather than
by joining a key table to a date table, so no Cartesian product is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limnoflow.functions.dates import month_end, to_date_lit, week_end_friday, year_end

STUDY_START = dt.date(2009, 1, 1)
STUDY_END = dt.date(2025, 6, 30)


def dense_days(keys: DataFrame, start: dt.date | str | Column, end: dt.date | str | Column,
               name: str = "date") -> DataFrame:
    """Every row of ``keys`` repeated for each day from ``start`` to ``end`` inclusive."""
    s = start if isinstance(start, Column) else to_date_lit(start)
    e = end if isinstance(end, Column) else to_date_lit(end)
    return keys.select("*", F.explode(F.sequence(s, e)).alias(name))


BUCKETS = {
    "week": (week_end_friday, "7 days"),
    "month": (month_end, None),
    "year": (year_end, None),
}


def bucket_label(kind: str, d: str | Column) -> Column:
    return BUCKETS[kind][0](d)


def _buckets_until_next(kind: str, label: str, nxt: Column) -> Column:
    """The bucket ``label`` and every bucket after it that comes before ``nxt`` (all of them when null)."""
    cur = F.col(label)
    if kind == "week":
        return F.sequence(cur, F.coalesce(F.date_sub(nxt, 7), cur), F.expr("INTERVAL 7 DAYS"))
    if kind == "month":
        n = F.coalesce(F.months_between(nxt, cur).cast("int") - 1, F.lit(0))
        return F.transform(F.sequence(F.lit(0), n), lambda i: F.last_day(F.add_months(cur, i)))
    return F.transform(
        F.sequence(F.year(cur), F.coalesce(F.year(nxt) - 1, F.year(cur))),
        lambda y: F.make_date(y, F.lit(12), F.lit(31)),
    )


def resample_dense(daily: DataFrame, keys: list[str], kind: str, label: str,
                   time: str = "date", value: str = "value") -> DataFrame:
    """Sum, mean and count of ``value`` per key and bucket, emitting every bucket.

    Each series gets every bucket from its first to its last; an empty bucket
    has sum 0, mean null and n_days 0.  ``kind`` is week (Saturday to Friday,
    labelled by the Friday), month (labelled by its last day) or year
    (labelled 31 December).  Empty buckets are emitted by the filled bucket
    before them (one window per series over its buckets, bounded by the
    calendar), so the daily input is read once and never joined back.
    """
    b = daily.withColumn(label, bucket_label(kind, time))
    agg = b.groupBy(*keys, label).agg(
        F.sum(value).alias("s"), F.avg(value).alias("mean"), F.count(value).alias("n_days")
    )
    nxt = F.lead(label).over(Window.partitionBy(*keys).orderBy(label))
    spread = agg.withColumn("_next", nxt).select(
        *keys, "s", "mean", "n_days",
        F.posexplode(_buckets_until_next(kind, label, F.col("_next"))).alias("_pos", "_bucket"),
    )
    filled = F.col("_pos") == 0
    return spread.select(
        *keys, F.col("_bucket").alias(label),
        F.when(filled, F.coalesce("s", F.lit(0.0))).otherwise(F.lit(0.0)).alias("sum"),
        F.when(filled, F.col("mean")).alias("mean"),
        F.when(filled, F.col("n_days")).otherwise(F.lit(0)).cast("long").alias("n_days"),
    )


def horizon(runs: DataFrame, first: int, last: int, keys: list[str] | None = None) -> DataFrame:
    """Rows (keys, run_date, date) for each row of ``runs`` and day offsets ``first..last`` inclusive."""
    return runs.select(
        *(keys or []), "run_date",
        F.explode(F.sequence(F.date_add("run_date", first), F.date_add("run_date", last))).alias("date"),
    )


def distinct_runs(reach_forecasts: DataFrame) -> DataFrame:
    """The forecast runs present: distinct ``run_date`` values."""
    return reach_forecasts.select("run_date").distinct()


def runs_array(runs: DataFrame) -> Column:
    """The sorted run dates as one array value, through a scalar subquery.

    Used to give every series a row per run without a join: the number of
    forecast runs is small (one per issue), so the array is bounded.
    """
    return runs.select(F.sort_array(F.collect_set("run_date"))).scalar()
