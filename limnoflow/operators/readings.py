"""Cleaning the provider extract of gauge and weather readings.

Raw readings arrive in delivery order with re-deliveries and revisions.  The
cleaning keeps, per series (dbkey) and reading time, only the latest delivery,
resolves the station, masks missing readings and reduces to days.

Shuffle plan: the raw rows are hash-partitioned once on ``(dbkey, date)``.
Revision de-duplication (keyed by ``dbkey, reading_time``, and the date is a
function of the reading time) and the per-series daily reduction are both
satisfied by that partitioning, so the raw table crosses the network once.
Pooling series into station-days shuffles only the daily partial sums.  A hot
site spread over many series and days does not concentrate in one task.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoflow.functions.quality import is_counted

#: Readings that one task cleans on average, however large the extract is.
READINGS_A_TASK = 400_000

READING_COLUMNS = (
    "dbkey", "site_code", "parameter_code", "unit_code",
    "reading_time", "value", "qualifier", "received_at",
)


def series_reporting(readings: DataFrame, parameters: list[str]) -> DataFrame:
    """Series (dbkey) with at least one row of the given parameter codes.

    A narrow scan: two columns, the parameter filter pushed into the Parquet
    reader, and a distinct reduced map-side before its shuffle.
    """
    return readings.where(F.col("parameter_code").isin(*parameters)).select("dbkey").distinct()


def readings_for(readings: DataFrame, parameters: list[str] | None) -> DataFrame:
    """The raw readings a product of ``parameters`` needs, before revisions are resolved.

    The parameter filter itself may only follow revision resolution (a
    revision may carry another code than the row it replaces), but a winning
    row with a wanted code always belongs to a series that has such a row.
    Keeping only those series is therefore exact, and it lets the raw shuffle
    carry the products' series alone instead of the whole extract.
    """
    if parameters is None:
        return readings
    return readings.join(series_reporting(readings, parameters), "dbkey", "left_semi")


def cleaning_tasks(extract: DataFrame, each: int = 1) -> int | None:
    """The number of tasks that clean ``extract``, so that the memory of one doesn't grow with the extract.

    None where the cluster's cores are enough and Spark may choose.  Counting
    a landed table reads only the footers of its files.  ``each`` is the number
    of rows that one row stands for, such as a gauge's days.
    """
    tasks = ceil(extract.count() * each / READINGS_A_TASK)
    return tasks if tasks > extract.sparkSession.sparkContext.defaultParallelism else None


def latest_readings(readings: DataFrame, catalog: DataFrame, within: tuple[str, ...] = (),
                    tasks: int | None = None) -> DataFrame:
    """One row per ``(dbkey, reading_time)``: the latest delivery, then the larger value.

    Remaining ties take the smallest site, parameter and unit text, so the
    choice never depends on row order.  ``within`` names further columns of
    ``readings``, such as a delivery's day, that keep rows apart; they are
    passed on.  ``tasks`` is the number of tasks to spread the readings over
    (``cleaning_tasks``).

    Adds ``station`` (the site code, else the catalog station of the dbkey;
    rows with neither are dropped), ``date``, ``counted`` and ``masked`` (the
    value where the reading counts).  Columns: dbkey, station, parameter, unit,
    reading_time, date, received_at, value, qualifier, counted, masked.
    """
    r = readings.select(*READING_COLUMNS, *within).withColumn("date", F.to_date("reading_time"))
    r = r.repartition(*([tasks] if tasks else []), "dbkey", "date")
    absent = F.col("value").isNull() | F.isnan("value")
    order = F.struct(
        (-F.unix_micros(F.col("received_at").cast("timestamp"))).alias("age"), absent.alias("absent"),
        F.when(~absent, -F.col("value")).alias("size"), F.col("site_code").isNull().alias("no_site"),
        "site_code", "parameter_code", "unit_code", "qualifier", "received_at", "value",
    )
    latest = r.groupBy("dbkey", "date", "reading_time", *within).agg(F.min(order).alias("w")).select(
        "dbkey", "date", "reading_time", *within, "w.*"
    )
    stations = catalog.select("dbkey", F.col("station").alias("catalog_station"))
    out = (
        latest.join(stations, "dbkey", "left")
        .withColumn("station", F.coalesce("site_code", "catalog_station"))
        .where(F.col("station").isNotNull())
        .withColumn("counted", is_counted("value", "qualifier"))
        .withColumn("masked", F.when(F.col("counted"), F.col("value")))
        .select(
            "dbkey", "station",
            F.col("parameter_code").alias("parameter"),
            F.col("unit_code").alias("unit"),
            "reading_time", "date", "received_at", "value", "qualifier", "counted", "masked", *within,
        )
    )
    return out


def series_daily(latest: DataFrame) -> DataFrame:
    """One row per dbkey and date with any reading: mean of counted readings and their count.

    Station, parameter and unit are those of the day's latest delivered reading.
    """
    return latest.groupBy("dbkey", "date").agg(
        F.max_by(F.struct("station", "parameter", "unit"), F.struct("received_at", "reading_time")).alias("a"),
        F.avg("masked").alias("value"),
        F.count("masked").alias("n_readings"),
    ).select("dbkey", "a.station", "a.parameter", "a.unit", "date", "value", "n_readings")


def station_daily(latest: DataFrame, tasks: int | None = None) -> DataFrame:
    """Daily values pooled over all series of a station and parameter, by ``tasks`` tasks (``cleaning_tasks``).

    ``value`` is the mean of the day's counted readings over every dbkey of the
    station (null when none counted); ``n_counted`` counts them and ``n_rows``
    counts readings of any kind, so ``n_rows > 0`` means the station reported.
    Partial sums are formed per series-day first, inside the series partitioning.
    """
    partial = latest.groupBy("dbkey", "date", "station", "parameter").agg(
        F.sum("masked").alias("s"),
        F.count("masked").alias("n"),
        F.count(F.lit(1)).alias("rows"),
    )
    if tasks:
        partial = partial.repartition(tasks, "station", "date")
    return partial.groupBy("station", "parameter", "date").agg(
        F.try_divide(F.sum("s"), F.sum("n")).alias("value"),
        F.sum("n").alias("n_counted"),
        F.sum("rows").alias("n_rows"),
    )


def station_daily_values(readings: DataFrame, catalog: DataFrame, parameters: list[str] | None = None) -> DataFrame:
    """D(station, parameter, date): the pooled daily mean where at least one reading counted.

    ``parameters`` limits the parameter codes kept.  The filter applies after
    revisions are resolved, because a revision may carry another parameter
    code than the row it replaces; only the series reporting one of the codes
    are cleaned (``readings_for``).  Products that run often should read the
    cleaned daily table written partitioned by parameter instead.
    """
    tasks = cleaning_tasks(readings)
    latest = latest_readings(readings_for(readings, parameters), catalog, tasks=tasks)
    if parameters is not None:
        latest = latest.where(F.col("parameter").isin(*parameters))
    d = station_daily(latest, tasks)
    return d.where(F.col("n_counted") > 0).select("station", "parameter", "date", "value")
