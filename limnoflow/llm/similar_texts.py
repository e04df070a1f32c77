"""Similarity join on word shingles with Bayesian pruning of candidates.

MinHash bands find candidates.  Their signatures are compared a few values at
a time; a pair is dropped once the probability that its Jaccard similarity
reaches the threshold, given the values seen so far, is below a tolerance.
What is left is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import comb
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoflow.llm.components import components
from limnoflow.llm.texts import distinct_texts, slices, text_digest, whole_text

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
STEP = 16
#: Texts of one bucket that a task compares with as many others.
BLOCK = 256
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    Words stand between ASCII white space.  A text with fewer words has one
    shingle of all its words; a text without words has none.
    """
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten().dictionary_encode()
    plain = words.dictionary.to_pylist()
    values = pd.util.hash_array(np.array([*plain, ""], object), categorize=False)[:-1]
    codes = words.indices.to_numpy()
    real = np.array([bool(w) for w in plain], bool)[codes] if plain else np.zeros(0, bool)
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)[real]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    flat = values[codes[real]] if plain else np.zeros(0, np.uint64)
    grams = np.zeros(max(0, len(flat) - size + 1), np.uint64)
    for k in range(size):
        grams = (grams ^ (grams >> np.uint64(31))) * MIX + flat[k : k + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * MIX
    for start, stop in zip(starts, starts[1:], strict=False):
        if stop - start >= size:
            yield np.unique(grams[start : stop - size + 1])
        elif stop > start:
            yield pd.util.hash_array(np.array([flat[start:stop].tobytes().hex()], object), categorize=False)
        else:
            yield np.empty(0, np.uint64)


@lru_cache(maxsize=1)
def _hashes() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    a = draw.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return a, draw.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a shingle set that isn't empty."""
    a, b = _hashes()
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(a * x[k : k + 4096] + b).min(axis=1) for k in range(0, len(x), 4096)], axis=0)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a signature."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        key = (key ^ (key >> np.uint64(29))) * MIX + column
    return (key ^ (key >> np.uint64(32))).view(np.int64)


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Equal values that a pair needs after each step of comparison.

    With a uniform prior, the similarity's posterior after m of n equal values
    is Beta(m + 1, n - m + 1); its mass above the threshold is a binomial sum.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance and m < n:
            m += 1
            mass += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def similar_pairs(rows: list[tuple], bucket: int, same: bool, threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """Index pairs of similar texts among the rows (side, digest, signature, shingles, buckets).

    Pairs are taken within one side, or between both.  A pair that meets in
    several buckets belongs to the first of them.
    """
    side = np.array([r[0] for r in rows])
    left, right = (np.arange(len(rows)),) * 2 if same else (np.flatnonzero(side == side.min()), np.flatnonzero(side != side.min()))
    values = np.frombuffer(b"".join(r[2] for r in rows), np.uint32).reshape(len(rows), HASHES)
    need = least_matches(threshold, tolerance)
    equal = np.zeros((len(left), len(right)), np.int16)
    for k in range(STEP):
        equal += values[left, k][:, None] == values[right, k]
    keep = equal >= need[0]
    i, j = np.nonzero(np.triu(keep, 1) if same else keep)
    matches, i, j = equal[i, j].astype(int), left[i], right[j]
    for step, least in enumerate(need[1:], 1):
        matches = matches + (values[i, step * STEP : (step + 1) * STEP] == values[j, step * STEP : (step + 1) * STEP]).sum(axis=1)
        keep = matches >= least
        i, j, matches = i[keep], j[keep], matches[keep]
    buckets = [set(r[4]) for r in rows] if len(i) else []
    first = np.fromiter((min(buckets[a] & buckets[b]) == bucket for a, b in zip(i, j, strict=True)), bool, len(i))
    i, j, out = i[first], j[first], []
    sets = {k: np.frombuffer(rows[k][3], np.uint64) for k in {*i.tolist(), *j.tolist()}}
    for a in np.unique(i):
        others = j[i == a]
        sizes = np.array([len(sets[b]) for b in others])
        joined, own = np.concatenate([sets[b] for b in others]), sets[a]
        found = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
        shared = np.add.reduceat(found, np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)
        linked = shared >= threshold * (sizes + len(own) - shared) - 1e-9
        out += [(int(a), int(b)) for b in others[linked]]
    return out


def link_batches(batches: Iterator[pa.RecordBatch], threshold: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    """From rows sorted by bucket and block pair to each text's number of links and a text of its group."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out: list[tuple] = []
    for (bucket, a, b), group in groupby(rows, key=itemgetter(0, 1, 2)):
        members = [r[3:] for r in group]
        same = a == b
        if len(members) < 2 or not same and len({r[0] for r in members}) < 2:
            continue
        leader, links = {}, {}

        def find(k: int, leader: dict = leader) -> int:
            while leader.setdefault(k, k) != k:
                k = leader[k]
            return k

        for i, j in similar_pairs(members, bucket, same, threshold, tolerance):
            links[i], links[j] = links.get(i, 0) + 1, links.get(j, 0) + 1
            x, y = sorted((find(i), find(j)))
            leader[y] = x
        out += [(members[k][1], members[find(k)][1], n) for k, n in links.items()]
    columns = list(zip(*out, strict=True)) or [[], [], []]
    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int64()), strict=True)]
    yield pa.RecordBatch.from_arrays(arrays, ["digest", "other", "links"])


def similar_texts(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per distinct text: digest, first_doc, copies, n_links, class_id.

    n_links counts the other distinct texts whose five-word shingles have a
    Jaccard similarity of ``threshold`` or more; class_id is the smallest
    doc_id of all texts that such links join.  Null and empty texts are equal
    to each other and linked to none.  Bands miss a pair at similarity 0.8
    with a probability of 5e-8, and the pruning with at most ``tolerance``
    a step.
    """

    @F.arrow_udf("array<long>")
    def bands(texts: pa.Array) -> pa.Array:
        keys = [band_keys(signature(s)) if len(s) else [] for part in slices(texts) for s in shingle_sets(part)]
        return pa.array(keys, pa.list_(pa.int64()))

    # texts are signed where they are read; only their short band keys are shuffled
    signed = (
        docs.select(text_digest().alias("digest"), F.col("doc_id").cast("long"), bands(whole_text()).alias("bands"))
        .groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    members = signed.select("digest", F.explode("bands").alias("bucket"))
    # many bands hold the same texts; one bucket stands for all of them
    buckets = (
        members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("digest").cast("decimal(20,0)")).alias("who"))
        .where("size > 1").groupBy("size", "who").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    met = members.join(buckets, "bucket").groupBy("digest").agg(F.collect_list(F.struct("bucket", "blocks")).alias("met"))

    @F.arrow_udf("signature binary, shingles binary")
    def sets(texts: pa.Array) -> pa.Array:
        found = [(signature(s).tobytes(), s.tobytes()) for part in slices(texts) for s in shingle_sets(part)]
        columns = list(zip(*found, strict=True)) or [[], []]
        return pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in columns], ["signature", "shingles"])

    own = F.pmod(F.xxhash64("digest", "m.bucket"), F.col("m.blocks")).cast("int")
    compared = (
        distinct_texts(docs).join(met, "digest").select("digest", "met", sets("text").alias("s"))
        .select("digest", "s", F.col("met.bucket").alias("buckets"), F.explode("met").alias("m"))
        .select("*", own.alias("side")).select("*", F.explode(F.sequence(F.lit(0), F.col("m.blocks") - 1)).alias("with"))
        .select(
            "m.bucket", F.least("side", "with").alias("a"), F.greatest("side", "with").alias("b"),
            "side", "digest", "s.signature", "s.shingles", "buckets",
        )
    )
    links = (
        compared.repartition("bucket", "a", "b").sortWithinPartitions("bucket", "a", "b")
        .mapInArrow(lambda b: link_batches(b, threshold, tolerance), "digest binary, other binary, links long").checkpoint()
    )
    groups = components(links.where("digest != other").select(F.col("digest").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("digest").agg(F.sum("links").alias("n_links"))
    labelled = (
        signed.drop("bands").join(counts, "digest", "left").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
        .select("digest", "first_doc", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "digest").alias("root"))
    )
    classes = labelled.groupBy("root").agg(F.min("first_doc").alias("class_id"), F.min(F.struct("first_doc", "digest")).alias("keeper"))
    return labelled.join(classes, "root").select("digest", "first_doc", "copies", "n_links", "class_id", (F.col("keeper.digest") == F.col("digest")).alias("stays"))


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document: the class it belongs to, its links to other texts, and how many documents have its very text."""
    per_text = similar_texts(docs, threshold)
    rows = docs.select("doc_id", text_digest().alias("digest"))
    return rows.join(per_text, "digest").select("doc_id", "class_id", "n_links", "copies")


def drop_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each class of similar texts: a row with the class's smallest doc_id."""
    # one key for the join and for repeated rows, so that the texts are shuffled once
    row = lambda digest, doc_id: F.concat(digest, F.coalesce(doc_id.cast("long").cast("string"), F.lit("")).cast("binary"))
    stays = similar_texts(docs, threshold).where("stays").select(row(F.col("digest"), F.col("first_doc")).alias("_row"))
    rows = docs.withColumn("_row", row(text_digest(), F.col("doc_id"))).join(stays, "_row", "left_semi")
    return rows.dropDuplicates(["_row"]).select(*docs.columns)
