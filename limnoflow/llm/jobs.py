"""The corpus jobs: each reads its tables from a folder and returns one result."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoflow.llm import (
    balanced_shards,
    byte_bpe,
    domain_scores,
    line_quality,
    repeated_passages,
    sequence_packing,
    similar_texts,
    token_alignment,
    token_archive,
    token_counts,
    vector_search,
)
from limnoflow.llm.tokenizer_files import tokenizer_file
from limnoflow.session import checkpoint_root
from limnoflow.sources.tables import read_table


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the base rules and the line model's verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = line_quality.train_line_model(docs, read_table(spark, root, "labels"))
    return line_quality.quality_rules(docs, model).select("doc_id", "quality.*")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    return repeated_passages.passages_report(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of exact and near copies among all documents."""
    return similar_texts.similar_documents(read_table(spark, root, "documents"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return byte_bpe.digest_round_trip(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """24 contiguous shards of nearly equal bytes."""
    return balanced_shards.balanced_shards(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document reads like the ones labelled good and not toxic than like the rest."""
    good = read_table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return domain_scores.score_documents(read_table(spark, root, "documents"), good)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return sequence_packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids as read back from a new compressed token archive."""
    docs = read_table(spark, root, "documents")
    return token_archive.archive_report(docs, checkpoint_root(spark), tokenizer_file("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Token counts of every document; without a cache folder of its own, a run starts with an empty cache."""
    cache = cache or f"{checkpoint_root(spark).rstrip('/')}/token-counts-{uuid4().hex}"
    return token_counts.count_tokens(read_table(spark, root, "documents"), cache, tokenizer_file("piece_bpe_32k.model"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary stand for each other in every document."""
    docs = read_table(spark, root, "documents")
    return token_alignment.alignment_report(
        docs, checkpoint_root(spark), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
