"""Token counts with a cache keyed by the digests of content and tokenizer."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoflow.llm.texts import distinct_texts, slices, text_digest, whole_text

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def count_tokens(docs: DataFrame, cache: str, model: bytes, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every whole text, for a sentencepiece model.

    ``cache`` is a folder that all executors share.  Texts whose digest it
    holds for this very model are not encoded again; of the others each
    distinct text is encoded once and its count appended.  The only change
    before the digest is that null counts as empty: any other would alter
    counts.  Repeated rows each get their count.
    """
    spark, version = docs.sparkSession, hashlib.sha256(model).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return table.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have added the same text

    @F.arrow_udf("long")
    def encode(texts: pa.Array) -> pa.Array:
        counts: list[int] = []
        for part in slices(texts, 1_000_000):
            counts += map(len, _processor(model).encode(part.to_pylist(), num_threads=1))
        return pa.array(counts, pa.int64())

    misses = distinct_texts(docs).select("digest", "text").join(stored(), "digest", "left_anti")
    misses.select("digest", F.lit(version).alias("tokenizer"), encode("text").alias("n_tokens")).write.mode("append").parquet(cache)
    rows = docs.select("doc_id", F.length(whole_text().cast("binary")).cast("long").alias("n_bytes"), text_digest().alias("digest"))
    return rows.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
