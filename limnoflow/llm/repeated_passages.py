"""Removal of passages that repeat across or within documents, found by sorting suffixes.

Sorting every suffix of a corpus is not needed.  In every run of ``length``
bytes the k-gram with the smallest hash is an anchor; equal runs have the
same anchor at the same place.  So only suffixes that start at anchors whose
k-gram occurs again are sorted, and their neighbours show how far each match
reaches to both sides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnoflow.llm.suffix_order import common_prefix, deep_shallow_order
from limnoflow.llm.texts import distinct_texts, slices, text_digest

GRAM = 40
CHUNK = 1 << 20
PLACE_BITS = np.uint64(21)
ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value; powers of ODD, and of its inverse, modulo 2^64."""
    size = CHUNK + 4096
    inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
    up, down = np.full(size, ODD), np.full(size, inverse)
    up[0] = down[0] = 1
    table = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    return table, np.multiply.accumulate(up), np.multiply.accumulate(down)


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """Hash of the ``gram`` bytes from each place."""
    table, up, down = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * up[: len(data)])])
    x = (sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def find_anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of texts laid end to end; ``ends`` has the end of each text."""
    width = length - GRAM + 1
    places, hashes = [], []
    for start in range(0, len(data) - length + 1, CHUNK):
        part = data[start : start + CHUNK + length - 1]
        grams = gram_hashes(part)
        # the place in the low bits: of equal grams the first is the smallest
        keys = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        n = len(grams) - width + 1
        blocks = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        blocks[: len(keys)] = keys
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        best = np.minimum(back[:n], ahead[width - 1 : width - 1 + n])
        inside = np.ones(n, bool)
        for end in ends[np.searchsorted(ends, start, side="right") :]:
            if end - start - length + 1 >= n:
                break
            inside[max(0, end - start - length + 1) : end - start] = False
        marks = np.zeros(len(grams), bool)
        marks[(best[inside] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)] = True
        found = np.flatnonzero(marks)
        places.append(found + start)
        hashes.append(grams[found])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def anchor_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From digest, text and copies to one row per anchor: digest, place, hash."""
    for batch in batches:
        digests, texts, before = batch.column(0), batch.column(1), 0
        for part in slices(texts):
            raw = part.cast(pa.binary()).to_pylist()
            ends = np.cumsum([len(x) for x in raw])
            places, hashes = find_anchors(np.frombuffer(b"".join(raw), np.uint8), ends, length)
            owner = np.searchsorted(ends, places, side="right")
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    digests.take(pa.array(owner + before)),
                    pa.array(places - starts[owner], pa.int32()),
                    pa.array(hashes.view(np.int64)),
                ],
                ["digest", "place", "hash"],
            )
            before += len(part)


def context_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From digest, text, copies and anchors to one row per anchor with the bytes before it and from it on."""
    reach = length - GRAM
    for batch in batches:
        for k in range(0, len(batch), 200):
            rows: list[tuple] = []
            for digest, text, _, anchors in zip(*(c.to_pylist() for c in batch.slice(k, 200).columns), strict=True):
                raw = text.encode()
                for a in anchors:
                    at = a["place"]
                    rows.append((a["hash"], digest, at, raw[max(0, at - reach) : at], raw[at : at + length]))
            if rows:
                kinds = (pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "digest", "place", "before", "after"])


def match_reach(contexts: list[tuple[bytes, bytes]], length: int) -> list[tuple[int, int]]:
    """How far matches of ``length`` bytes or more with any other context reach before and after the anchor.

    The contexts (bytes before, bytes after) are ordered by their suffixes.
    Joining neighbours from the longest common prefix down, the smaller set
    moves into the larger one; there the nearest strings by the bytes before
    the anchor are the best partners.  So no list of all pairs is made.
    """
    reach = [(0, 0)] * len(contexts)
    order = deep_shallow_order([after for _, after in contexts])
    afters = [contexts[k][1] for k in order]
    joins = sorted(((common_prefix(a, b), k) for k, (a, b) in enumerate(zip(afters, afters[1:], strict=False))), reverse=True)
    sets = {k: [(contexts[i][0][::-1], i)] for k, i in enumerate(order)}
    leader = list(range(len(order)))

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = k = leader[leader[k]]
        return k

    for after, k in joins:
        large, small = sorted((find(k), find(k + 1)), key=lambda s: -len(sets[s]))
        into = sets[large]
        for item in sets.pop(small):
            at = bisect_left(into, item)
            for other in into[max(0, at - 1) : at + 1]:
                before = common_prefix(item[0], other[0])
                if before + after >= length:
                    for i in (item[1], other[1]):
                        reach[i] = (max(reach[i][0], before), max(reach[i][1], after))
            into.insert(at, item)
        leader[small] = large
    return reach


def match_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From contexts sorted by hash to the repeated spans: digest, start, stop."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    spans: list[tuple] = []

    def out() -> pa.RecordBatch:
        columns = list(zip(*spans, strict=True)) or [[], [], []]
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.int32()), strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["digest", "start", "stop"])

    for _, group in groupby(rows, key=itemgetter(0)):
        members = defaultdict(list)
        for _, digest, place, before, after in group:
            members[before, after].append((digest, place))
        contexts = list(members)
        reach = match_reach(contexts, length) if len(contexts) > 1 else [(0, 0)]
        for context, (left, right) in zip(contexts, reach, strict=True):
            own = members[context]
            if len(own) > 1 and len(context[0]) + len(context[1]) >= length:
                left, right = len(context[0]), len(context[1])
            if right:
                spans += [(digest, place - left, place + right) for digest, place in own]
        if len(spans) > 50_000:
            yield out()
            spans.clear()
    yield out()


def cut_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns one row per distinct text: digest, kept (remaining bytes), n_bytes,
    n_removed, n_spans (maximal removed runs).  All places count against the
    input, the first occurrence included.  A text with an identical copy is
    removed whole if it has ``length`` bytes; shorter texts stay.  A null text
    is an empty one.
    """
    if length < GRAM + 1 or length > 2_000:
        raise ValueError(f"length must be from {GRAM + 1} to 2000")
    # all three steps below read the same columns of the texts, so Spark shuffles these once
    texts = distinct_texts(docs).select("digest", "text", "copies")
    anchors = texts.mapInArrow(
        lambda b: anchor_batches(b, length), "digest binary, place int, hash long"
    )
    again = anchors.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("hash"))).where("n > 1")
    by_text = again.groupBy("digest").agg(F.collect_list(F.struct("place", "hash")).alias("anchors"))
    contexts = texts.join(by_text, "digest").mapInArrow(
        lambda b: context_batches(b, length), "hash long, digest binary, place int, before binary, after binary"
    )
    spans = (
        contexts.repartition("hash").sortWithinPartitions("hash")
        .mapInArrow(lambda b: match_batches(b, length), "digest binary, start int, stop int")
        .groupBy("digest").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, copies: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, n, found in zip(texts.to_pylist(), copies.to_pylist(), spans.to_pylist(), strict=True):
            raw = text.encode()
            runs = [(0, len(raw))] if n > 1 and len(raw) >= length else sorted((s["start"], s["stop"]) for s in found or ())
            kept, end, count = [], 0, 0
            for start, stop in runs:
                if start > end or not count:
                    count += 1
                    kept.append(raw[end:start])
                end = max(end, stop)
            kept = b"".join([*kept, raw[end:]])
            rows.append((kept, len(raw), len(raw) - len(kept), count))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))

    return texts.join(spans, "digest", "left").select("digest", cut("text", "copies", "spans").alias("cut")).select("digest", "cut.*")


def passages_report(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per document: its bytes, what ``cut_passages`` removed, and the SHA-256 of what is left."""
    per_text = cut_passages(docs, length).select(
        "digest", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
    return docs.select("doc_id", text_digest().alias("digest")).join(per_text, "digest").drop("digest")
