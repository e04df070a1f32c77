"""Contiguous shards of nearly equal bytes from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnoflow.llm.texts import whole_text


def balanced_shards(docs: DataFrame, shards: int = 24, row_bytes: int = 8) -> DataFrame:
    """Cut the documents, in order of doc_id, into ``shards`` runs at equal targets of total bytes.

    A document's size is the UTF-8 bytes of its text (null: none) plus
    ``row_bytes``.  Rows are dealt to partitions by doc_id; the totals of the
    partitions, a few numbers each, give every partition its global offset.  A
    document goes to the shard in which its middle byte falls, so a shard
    misses its target by half a document at each end at most.  slot counts a
    shard's documents from 0.  Documents without doc_id come first; repeated
    rows stay next to each other.
    """
    raw = whole_text().cast("binary")
    sized = docs.select(F.col("doc_id").cast("long"), (F.length(raw) + row_bytes).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    parts = sized.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size")
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.select("*", F.sum("size").over(running).alias("upto"), F.row_number().over(inside).alias("row")).join(offsets, "part")
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    cut = placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("row") - 1).alias("place"),
        F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"), "part",
    )
    # where each shard starts: one row per partition and shard, then per shard
    starts = cut.groupBy("shard").agg(F.min("place").alias("start"))
    return cut.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("start")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
