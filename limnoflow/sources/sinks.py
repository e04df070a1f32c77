"""Writing products: partitioned Parquet datasets and the model's wide CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks per core that write files of their own for every group of rows.
TASKS_A_CORE = 4


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """One dataset per value of ``partition_by`` (station, parameter, reach, run ...).

    With ``overwrite`` only the partitions present in ``df`` are replaced, so
    refreshing one series never rewrites the others.  Rows of one value go
    to as few tasks as their size allows; a large value is split over several.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a product to ``path`` and return it as read back from there."""
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def to_wide(long: DataFrame, keys: list[str], label: str, value: str, labels: list[str] | None = None) -> DataFrame:
    """Long rows to one column per label (first non-null value per key and label).

    Passing ``labels`` fixes the column set and order and avoids a pass over
    the data to find them.
    """
    g = long.groupBy(*keys)
    p = g.pivot(label, labels) if labels is not None else g.pivot(label)
    return p.agg(F.first(value, ignorenulls=True))


def export_model_csv(wide: DataFrame, path: str, order_by: str = "date", partition_by: list[str] | None = None,
                     null_token: str = "NA", row_number: bool = False, one_file: bool = False) -> None:
    """Write a wide, date-ordered CSV with a header and the model's null token.

    Rows are range-partitioned on ``order_by`` and sorted within partitions,
    so the part files read in order give a date-ordered table without
    funnelling it through one task.  ``row_number`` adds a leading 1-based
    row number per ``partition_by`` group.  ``one_file`` writes a single file
    per group, for groups that the calendar bounds.  Opening files takes most
    of its time, so the groups are spread over all cores however few rows they hold.
    """
    df = wide
    if row_number:
        from pyspark.sql import Window

        w = Window.partitionBy(*(partition_by or [])).orderBy(order_by)
        df = df.select(F.row_number().over(w).alias("row"), *wide.columns)
    if one_file:
        tasks = TASKS_A_CORE * df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(tasks, *partition_by).sortWithinPartitions(*partition_by, order_by)
    elif partition_by:
        df = df.repartitionByRange(*partition_by, order_by).sortWithinPartitions(*partition_by, order_by)
    else:
        df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    writer = df.write.mode("overwrite").option("header", True).option("nullValue", null_token)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
