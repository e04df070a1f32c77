"""Positions of rows in a global order, without passing all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Add ``place`` (from 0) and ``size``: a row's position and the number of rows that share its ``within`` columns.

    Rows are dealt to partitions by ranges of ``within`` and ``order``, so a
    value of ``within`` that fills a third of the table spreads over many.
    They are checkpointed there, because their partition must not change once
    the runs are counted.  Only one row per partition and run is put in order
    in one place.  ``within`` columns must not be null; nulls in ``order`` come
    first, and rows equal in ``order`` are numbered in any order.
    """
    keys = [*within, *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = dealt.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    dealt = dealt.withColumn("_part", F.shiftright("_row", 33))  # the upper bits hold the partition
    runs = dealt.groupBy("_part", *within).agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_part", *within, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("_shift"),
        F.sum("n").over(Window.partitionBy(*within)).alias("size"),
    )
    placed = dealt.join(offsets, ["_part", *within]).withColumn("place", F.col("_row") + F.col("_shift"))
    return placed.drop("_row", "_part", "_shift")
