"""Laboratory results: daily sample means and daily interpolation.

Shuffle plan: results are hash-partitioned on ``(station, test_number,
date)``; de-duplication by ``result_id`` (copies share every column, hence the
date) and the daily reduction both run inside that partitioning.  The daily
series, at most one row per day, are then re-partitioned by series for the
windowed interpolation, so a station with a very large share of raw results
never lands in one task before it is reduced to days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnoflow.functions.dates import parse_lab_timestamp
from limnoflow.functions.quality import parse_plain_decimal

SERIES = ("station", "test_number")


def parse_lab_results(lab: DataFrame) -> DataFrame:
    """Add ``collected_at`` (parsed time, null if the text does not parse) and ``number``."""
    return lab.withColumn("collected_at", parse_lab_timestamp("collected")).withColumn(
        "number", parse_plain_decimal("sig_fig_value")
    )


def split_unparsable(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a collection time, quarantined rows whose collection text does not parse)."""
    good = parsed.where(F.col("collected_at").isNotNull())
    bad = parsed.where(F.col("collected_at").isNull()).drop("collected_at", "number")
    return good, bad


def sample_days(parsed_good: DataFrame, *batch: str) -> DataFrame:
    """Sample means per station, test and date, and per ``batch`` columns where given.

    A result_id counts once.  ``value`` is the mean of the day's numeric results
    (null if none), ``unit`` the trimmed unit of the day's earliest result (then
    smallest result_id) and ``n_results`` counts results.
    """
    keys = ["station", "test_number", "date", *batch]
    r = (
        parsed_good.select(
            "result_id", "station", "test_number", "collected_at", "number", F.trim("units").alias("unit"), *batch
        )
        .withColumn("date", F.to_date("collected_at"))
        .repartition("station", "test_number", "date")
    )
    one = r.groupBy(*keys, "result_id").agg(
        F.first("collected_at").alias("collected_at"),
        F.first("number").alias("number"),
        F.first("unit").alias("unit"),
    )
    return one.groupBy(*keys).agg(
        F.avg("number").alias("value"),
        F.min_by("unit", F.struct("collected_at", "result_id")).alias("unit"),
        F.count(F.lit(1)).alias("n_results"),
    )


def daily_samples(parsed_good: DataFrame) -> DataFrame:
    """``sample_days`` with the day counter ``days``: days since the series' first date plus that date's day of month."""
    first = F.min("date").over(Window.partitionBy(*SERIES))
    return sample_days(parsed_good).withColumn(
        "days", (F.datediff("date", first) + F.dayofmonth(first)).cast("int")
    ).select("station", "test_number", "date", "value", "unit", "n_results", "days")


def interpolate_daily(daily: DataFrame, min_days: int = 10, keys: tuple[str, ...] = SERIES,
                      drop_partial_month: bool = False) -> DataFrame:
    """Daily series by linear interpolation in calendar days between valid sample days.

    Series with fewer than ``min_days`` daily rows are skipped; days with a
    null or negative mean are dropped; every day from the first to the last
    remaining day gets a value, without extrapolation or gap limit.
    ``drop_partial_month`` reproduces the legacy behaviour of ending at the
    last month end reached by a sample.  Output: keys, date, value, is_observed.
    """
    k = list(keys)
    counted = daily.withColumn("n_days", F.count(F.lit(1)).over(Window.partitionBy(*k)))
    valid = counted.where((F.col("n_days") >= min_days) & F.col("value").isNotNull() & (F.col("value") >= 0))
    w = Window.partitionBy(*k).orderBy("date")
    seg = valid.select(
        *k, "date", "value",
        F.lead("date").over(w).alias("next_date"),
        F.lead("value").over(w).alias("next_value"),
    )
    days = F.when(
        F.col("next_date").isNull(), F.array(F.col("date"))
    ).otherwise(F.sequence(F.col("date"), F.date_sub("next_date", 1)))
    out = seg.select(*k, "date", "value", "next_date", "next_value", F.explode(days).alias("day"))
    span = F.datediff("next_date", "date")
    offset = F.datediff("day", "date")
    interp = F.when(
        offset == 0, F.col("value")
    ).otherwise(F.col("value") + (F.col("next_value") - F.col("value")) * offset / span)
    result = out.select(
        *k, F.col("day").alias("date"), interp.alias("value"), (offset == 0).alias("is_observed")
    )
    if drop_partial_month:
        last = F.max(F.when(F.col("is_observed"), F.col("date"))).over(Window.partitionBy(*k))
        cut = F.when(F.last_day(last) == last, last).otherwise(F.date_sub(F.trunc(last, "month"), 1))
        result = result.where(F.col("date") <= cut)
    return result
