"""A manifest of a document table: hash trees per source below one root, and a proof for every document.

A document's leaf is the SHA-256 of its fields.  Within a source, leaves in
order of doc_id are hashed in runs of three, level by level, to the source's
subroot; the subroots are hashed alike to the root.  A proof lists the other
digests of the runs on a leaf's way to the root, so that one document can be
checked without the rest of the table.

Trees are cut into superblocks of ``3 ** levels`` consecutive nodes.  Going
up, each superblock sends its top digest on.  Going down, a superblock's nodes
meet the part of the proof that lies outside of it in one cogroup, which
hashes the superblock again, joins the proofs and folds them.  So no task
holds more than a superblock, however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoflow.llm.row_numbers import number_rows

ARITY = 3
#: Levels of a tree that one task hashes at a time.
LEVELS = 8

NODES = "tree string, place long, size long, digest string"
PROVEN = "tree string, place long, doc_id long, digest string, proof string, subroot string, root string, folded_root string"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (hex) of the columns; each enters as its UTF-8 length, a colon and its text, or ``-`` for null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def join_digests(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def hash_runs(digests: list[str], size: int, levels: int) -> tuple[list[str], list[list[str]]]:
    """Hash a superblock of a tree with ``size`` nodes upwards, by ``levels`` or until the tree has one node.

    Also returns a step of the proof for every node of every level: its run,
    with ``*`` in its own place.
    """
    steps, level = [], 0
    while level < levels and size > 1:
        runs = [digests[k : k + ARITY] for k in range(0, len(digests), ARITY)]
        steps.append(["".join([*run[:k], "*", *run[k + 1 :]]) for run in runs for k in range(len(run))])
        digests, size, level = [join_digests(run) for run in runs], -(-size // ARITY), level + 1
    return digests, steps


def fold(digest: str, proof: str) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for step in proof.split("/")[:-1]:
        digest = join_digests([step.replace("*", digest)])
    return digest


def _superblock(levels: int) -> Column:
    return F.floor(F.col("place") / ARITY**levels).alias("block")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their superblocks, the tops of those, and so on up to one node per tree."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        digests, _ = hash_runs(block.sort_values("place")["digest"].tolist(), size, levels)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // ARITY**levels)], "digest": digests})

    tables = [nodes]
    while len(tables) == 1 or (tables[-1].agg(F.max("size")).first()[0] or 0) > 1:
        below = tables[-1].select("tree", "place", "size", "digest")
        tables.append(below.groupBy("tree", _superblock(levels)).applyInPandas(top, NODES).checkpoint())
    return tables


def _descend(tables: list[DataFrame], outer: DataFrame, levels: int) -> DataFrame:
    """Proofs of the lowest table's nodes; ``outer`` has tree, place, proof, subroot and root of the highest one's."""

    def prove(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes, top = nodes.sort_values("place"), above.iloc[0]
        _, steps = hash_runs(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), levels)
        proofs = [top["proof"]]
        for level in reversed(steps):
            proofs = [f"{step}/{proofs[k // ARITY]}" for k, step in enumerate(level)]
        folded = [fold(received, proof) for received, proof in zip(nodes["received"], proofs, strict=True)]
        return nodes[["tree", "place", "doc_id", "digest"]].assign(
            proof=proofs, subroot=top["subroot"], root=top["root"], folded_root=folded
        )

    for nodes in reversed(tables[:-1]):
        if "received" not in nodes.columns:
            nodes = nodes.withColumns({"received": F.col("digest"), "doc_id": F.lit(None).cast("long")})
        blocks = outer.select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
        outer = nodes.withColumn("block", _superblock(levels)).groupBy("tree", "block").cogroup(
            blocks.groupBy("tree", "block")
        ).applyInPandas(prove, PROVEN)
    return outer


def document_proofs(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """doc_id, leaf, proof, subroot, root, folded_root and verified of every document.

    ``docs`` has doc_id, source, lang, n_chars and text; other columns are
    ignored.  ``received`` is the text as a reader got it (by default the
    text itself): folded_root is what follows from it and the proof, and
    verified tells whether that is the root.  Fields may be null; a null
    source is a source of its own.  Repeated rows each have their leaf, and
    documents without doc_id come first.  A task hashes ``levels`` levels at a time.  An empty table gives no rows.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
        row_digest([*fields, "text"]).alias("digest"),
        row_digest([*fields, F.col("text") if received is None else received]).alias("received"),
    )
    documents = _climb(number_rows(leaves, ["doc_id", "digest"], ["tree"]), levels)
    subroots = documents[-1].select(F.col("tree").alias("source"), F.col("digest"))
    sources = _climb(number_rows(subroots, ["source"]).withColumn("tree", F.lit("")), levels)
    top = sources[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    outer = _descend(sources, top, levels).select("place", "proof", "root")
    outer = sources[0].join(outer, "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root"
    ).checkpoint()
    return _descend(documents, outer, levels).select(
        "doc_id", F.col("digest").alias("leaf"), "proof", "subroot", "root", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 (hex) of a proof's digests, from the leaf's run to the root's."""
    return F.sha2(F.translate(proof, "*/", "").cast("binary"), 256)
