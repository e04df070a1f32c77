"""Reading the landed Parquet tables.

Each table lives at ``{root}/{name}.parquet``.  Reads are lazy; Catalyst prunes
columns and pushes filters into the Parquet scan, so callers select only what
they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "gauge_readings",
    "lab_results",
    "series_catalog",
    "station_sites",
    "structures",
    "rating_curves",
    "reach_forecasts",
    "reach_history",
    "weather_grid",
    "packed_et",
    "drought_index",
    "lakes",
    "farm_canal_flows",
    "operations_history",
    "lab_deliveries",
    "model_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
