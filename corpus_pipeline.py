"""From raw documents to packed training sequences: quality, near copies, repeated passages, packing."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoflow.llm import line_quality, repeated_passages, sequence_packing, similar_texts
from limnoflow.llm.texts import text_digest
from limnoflow.llm.tokenizer_files import tokenizer_file
from limnoflow.session import checkpoint_root
from limnoflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = line_quality.train_line_model(docs, read_table(spark, sf_dir, "labels"))
    return line_quality.quality_rules(docs, model, name="_quality").where("_quality.kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return similar_texts.drop_similar(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere too; a document of nothing else stays, with an empty text.

    A cut inside a character removes that character.
    """

    # the remains of a cut character become U+FFFD, and go
    readable = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    cut = repeated_passages.cut_passages(docs).where("n_removed > 0").select(
        F.col("digest").alias("_digest"), readable.alias("_kept")
    )
    rows = docs.withColumn("_digest", text_digest()).join(cut, "_digest", "left")
    text = F.coalesce("_kept", "text")
    changed = {"text": text} | ({"n_chars": F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long"))} if "n_chars" in docs.columns else {})
    return rows.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return sequence_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
