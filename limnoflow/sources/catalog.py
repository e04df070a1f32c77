"""Provider metadata and small landed files: catalog, station metadata, drought index, packed ET."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from limnoflow.functions.dates import parse_compact_date

ALL = "ALL"

METADATA_SCHEMA = StructType([
    StructField("features", ArrayType(StructType([
        StructField("attributes", StructType([
            StructField("LAT", DoubleType()),
            StructField("LONG", DoubleType()),
        ])),
    ]))),
])


def station_coordinates(station_sites: DataFrame) -> DataFrame:
    """Latitude and longitude from the first feature of each station's metadata.

    Stations without features, or with a null LAT or LONG in the first one,
    are left out; later features are ignored.
    """
    m = station_sites.select("station", F.from_json("metadata_json", METADATA_SCHEMA).alias("m"))
    first = F.try_element_at(F.col("m.features"), F.lit(1))
    return m.select(
        "station",
        first["attributes"]["LAT"].alias("lat"),
        first["attributes"]["LONG"].alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _match(col: str, wanted) -> F.Column:
    if wanted is None or wanted == ALL:
        return F.lit(True)
    if isinstance(wanted, (list, tuple, set)):
        if ALL in wanted:
            return F.lit(True)
        return F.col(col).isin(*wanted)
    return F.col(col) == wanted


def catalog_lookup(catalog: DataFrame, stations=ALL, category=ALL, parameter=ALL, statistic=ALL,
                   recorders=ALL, frequency=ALL) -> DataFrame:
    """Series ids matching every criterion; ``ALL`` matches anything, null included.

    ``stations`` may also be a DataFrame with a ``station`` column, matched by
    a semi join so that long station lists never pass through the driver.
    """
    c = catalog
    if isinstance(stations, DataFrame):
        c = c.join(stations.select("station").distinct(), "station", "left_semi")
    else:
        c = c.where(_match("station", stations))
    c = c.where(
        _match("category", category) & _match("parameter", parameter) & _match("statistic", statistic)
        & _match("recorder", recorders) & _match("frequency", frequency)
    )
    return c.select("dbkey", "station", "recorder").dropDuplicates(["dbkey"])


def period_of_record(catalog: DataFrame) -> DataFrame:
    """Earliest start and latest end of sampling per station and test (null end: still active)."""
    wq = catalog.where(F.col("category") == "WQ")
    return wq.groupBy("station", "test_number").agg(
        F.min("start_date").alias("start_date"),
        F.when(F.count(F.lit(1)) == F.count("end_date"), F.max("end_date")).alias("end_date"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def parse_drought_index(drought: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(week_date, pi_value) rows, and the quarantined rows whose week text is not ``yyyyMMdd``."""
    parsed = drought.withColumn("week_date", parse_compact_date("week_text"))
    good = parsed.where(F.col("week_date").isNotNull()).select("week_date", "pi_value")
    bad = parsed.where(F.col("week_date").isNull()).select("week_text", "pi_value")
    return good, bad


def expand_packed_series(packed: DataFrame, keys: list[str], values: str = "et_values",
                         out: str = "value") -> DataFrame:
    """One row per array element: ``ts = start_time + position * step_seconds``, end excluded."""
    e = packed.select(*keys, "start_time", "end_time", "step_seconds", F.posexplode(values).alias("pos", out))
    ts = F.expr("timestampadd(SECOND, CAST(pos AS BIGINT) * step_seconds, start_time)")
    return e.withColumn("ts", ts).where(F.col("ts") < F.col("end_time")).select(*keys, "start_time", "ts", out)
