"""Which tokens of two tokenizers stand for each other, and how common each such pair is.

The two tokenizers' tokens of a text are cut into groups where both end at the
same byte.  Within a group every token of the one is linked with every token
of the other.  The count of a pair of ids is the number of documents that hold
it linked.

Counting works on runs outside of memory: a task sorts the pair records of a
few megabytes of text, cuts them by id into ``RADIX`` parts and stores each as
a compressed run.  A part's runs are merged with a heap to count its pairs;
the counts then meet the same runs again, which yields each document's sums.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import merge
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnoflow.llm.texts import WordEncoder, slices, take_runs, whole_text
from limnoflow.llm.tokenizer_files import SPLIT_PATTERN, byte_letters
from limnoflow.sources.sinks import stored

#: Parts that a run is cut into by the first tokenizer's id.
RADIX = 16
#: Runs that are merged together: the records of some 500 MB of text.
MERGED = 256
#: Text that makes a run.
RUN_BYTES = 2_000_000
#: Bits for a document's place in its run, beside the 32 bits of a pair; an Arrow batch has far fewer rows.
ROW = 24
ROW_MASK = (1 << ROW) - 1

RUN = "radix int, pairs binary, docs binary, places binary, links binary"
BLOCK = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    f"groups array<string>, runs array<struct<{RUN.replace(' ', ': ').replace(',:', ',')}>>"
)


class Vocabulary(NamedTuple):
    """An encoder, and the bytes of each id as runs in one array."""

    encoder: WordEncoder
    content: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, encoder: WordEncoder, tokens: list[bytes]) -> Vocabulary:
        return cls(encoder, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]))


@lru_cache(maxsize=1)
def byte_vocabulary(content: bytes) -> Vocabulary:
    """A byte-level .json vocabulary; strings of its special tokens are ordinary text."""
    import tiktoken

    letters, file = byte_letters(), json.loads(content)
    special = {t["content"] for t in file["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in special}
    merges = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Vocabulary.of(WordEncoder(lambda units: [np.array(merges.encode_ordinary(u), "<u4").tobytes() for u in units]), tokens)


@lru_cache(maxsize=1)
def piece_vocabulary(content: bytes) -> Vocabulary:
    """A sentencepiece model with byte pieces, for texts that start with the space that it would add."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    tokens = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    space = [model.piece_to_id("▁")]  # the model adds no space to an empty text

    def encode(units: list[str]) -> list[bytes]:
        found = model.encode([u[1:] for u in units], num_threads=1)
        return [np.array(space if u == " " else ids, "<u4").tobytes() for u, ids in zip(units, found, strict=True)]

    return Vocabulary.of(WordEncoder(encode), tokens)


def pack(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers, all their first bytes before all second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpack(content: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _spelled(texts: list[bytes], ids: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Which texts their tokens' bytes spell exactly."""
    content, at = take_runs(vocabulary.content, vocabulary.offsets, ids)
    joined, cuts = content.tobytes(), at[starts]
    return np.array([joined[a:b] == t for t, a, b in zip(texts, cuts[:-1], cuts[1:], strict=True)], bool)


class Alignment(NamedTuple):
    """Tokens of several texts on both sides: ids, the group of each token, and how many tokens each text has."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


def align_texts(texts: pa.Array, one: Vocabulary, other: Vocabulary) -> Alignment:
    """Tokens and groups; texts that either side doesn't spell exactly have no tokens."""
    raw, sides = texts.cast(pa.binary()).to_pylist(), []
    for vocabulary in (one, other):
        ids, starts = vocabulary.encoder.texts(texts)
        sides.append((ids, np.diff(starts), _spelled(raw, ids, starts, vocabulary)))
    good = sides[0][2] & sides[1][2]
    kept, ends = [], []
    for (ids, counts, _), vocabulary in zip(sides, (one, other), strict=True):
        ids = ids[np.repeat(good, counts)]
        kept.append((ids, counts * good))
        ends.append(np.cumsum(np.diff(vocabulary.offsets)[ids]))
    is_end = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 1), bool)
    is_end[0, ends[0]], is_end[1, ends[1]] = True, True
    shared = is_end[0] & is_end[1]
    groups = [np.cumsum(shared[e]) - shared[e] for e in ends]
    return Alignment(kept[0][0], kept[1][0], *groups, kept[0][1], kept[1][1])


def _distinct(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group in order of groups: group, id and how often."""
    keys, counts = np.unique((group.astype(np.int64) << 32) | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def link_records(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs of ids in ascending order of (pair, text): pair code, text and number of links.

    Ids that a group repeats are combined first, so that two long runs of
    tokens that never end together give few records.
    """
    place = np.repeat(np.arange(len(found.n_a)), found.n_a)
    first = np.flatnonzero(np.diff(found.group_a, prepend=-1))
    text = place[first]  # of each group
    group_a, a, times_a = _distinct(found.a, found.group_a)
    group_b, b, times_b = _distinct(found.b, found.group_b)
    begin = np.searchsorted(group_b, np.arange(len(text) + 1))
    many = np.diff(begin)[group_a]
    left = np.repeat(np.arange(len(a)), many)
    right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many - begin[:-1][group_a], many)
    keys = (pair_code(a[left], b[right]) << ROW) | text[group_a[left]]
    order = np.argsort(keys, kind="stable")
    keys, links = keys[order], (times_a[left] * times_b[right])[order]
    fresh = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[fresh] >> ROW, keys[fresh] & ROW_MASK, np.add.reduceat(links, fresh) if len(fresh) else links


def pair_code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number per pair: the radix of a, the rest of a, then b, so that pairs of one a are neighbours."""
    return ((a % RADIX) << 28) | ((a // RADIX) << 16) | b


def group_texts(found: Alignment) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
    at_a = np.arange(len(found.a)) + np.searchsorted(found.group_b, found.group_a)
    at_b = np.arange(len(found.b)) + np.searchsorted(found.group_a, found.group_b, side="right")
    ids, marks = np.empty(len(at_a) + len(at_b), np.int64), np.full(len(at_a) + len(at_b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = found.a, found.b
    marks[at_a[np.diff(found.group_a, append=-1) != 0]] = ord("|")
    marks[at_b[np.diff(found.group_b, append=-1) != 0]] = ord(";")
    digits, offsets = _decimals()
    out, starts = take_runs(digits, offsets, ids)
    out[starts[1:] - 1] = marks
    cuts, joined = starts[np.concatenate([[0], np.cumsum(found.n_a + found.n_b)])], out.tobytes()
    return [sha256(joined[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _decimals() -> tuple[np.ndarray, np.ndarray]:
    """All ids in decimal, each with room for the mark after it."""
    texts = [b"%d," % i for i in range(1 << 16)]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def align_documents(docs: DataFrame, byte_json: bytes, piece_model: bytes) -> DataFrame:
    """One row per block of some ``RUN_BYTES`` of text: its documents' own figures, and its runs of pair records."""
    kinds = [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string())]
    run = pa.struct([("radix", pa.int32()), *((n, pa.binary()) for n in ("pairs", "docs", "places", "links"))])
    names = ["block", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "groups", "runs"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = byte_vocabulary(byte_json), piece_vocabulary(piece_model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            before = 0
            for texts in slices(batch.column(1), RUN_BYTES):
                found = align_texts(texts, one, other)
                ends = np.cumsum(found.n_a)
                last = np.concatenate([[0], np.cumsum(np.diff(found.group_a, append=-1) != 0)])[[0, *ends]]
                sizes = np.bincount(found.group_a) * np.bincount(found.group_b)
                links = np.concatenate([[0], np.cumsum(sizes)])[last]
                row = [
                    block, batch.column(0).slice(before, len(texts)), found.n_a, found.n_b, np.diff(last), np.diff(links),
                    group_texts(found), list(_runs(*link_records(found))),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, [*kinds, pa.list_(run)], strict=True)], names
                )
                before, block = before + len(texts), block + 1

    text = F.when(whole_text() != "", F.concat(F.lit(" "), whole_text())).otherwise(F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(encode, BLOCK)


def _runs(pairs: np.ndarray, places: np.ndarray, links: np.ndarray) -> Iterator[dict]:
    """The records of each radix: distinct pairs, documents of each, and the documents' places and links."""
    cuts = np.searchsorted(pairs, np.arange(RADIX + 1) << 28)
    for radix, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            found, docs = np.unique(pairs[a:b], return_counts=True)
            yield {"radix": radix, "pairs": pack(np.diff(found, prepend=0)), "docs": pack(docs), "places": pack(places[a:b]), "links": pack(links[a:b])}


def _pairs(run: bytes) -> np.ndarray:
    return np.cumsum(unpack(run), dtype=np.int64)


def count_pairs(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs with a heap; every pair's documents add up."""
    entries = [((_pairs(p) << ROW) | unpack(d)).tolist() for p, d in zip(runs["pairs"], runs["docs"], strict=True)]
    merged = np.fromiter(merge(*entries), np.int64, sum(map(len, entries)))
    first = np.flatnonzero(np.diff(merged >> ROW, prepend=-1))
    return pd.DataFrame({"radix": key[0], "part": key[1], "pair": merged[first] >> ROW, "n": np.add.reduceat(merged & ROW_MASK, first)})


def document_sums(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Each document's links with the runs' pairs: their counts added up, and how many have the highest count of their id."""
    counts = counts.sort_values("pair")
    pairs, totals, best = (counts[c].to_numpy() for c in ("pair", "total", "best"))
    out = []
    for block, own, docs, places, links in runs[["block", "pairs", "docs", "places", "links"]].itertuples(index=False):
        at = np.repeat(np.searchsorted(pairs, _pairs(own)), unpack(docs))
        places, links = unpack(places), unpack(links).astype(np.int64)
        sums = np.zeros((2, places.max() + 1), np.int64)
        np.add.at(sums[0], places, links * totals[at])
        np.add.at(sums[1], places, links * best[at])
        some = np.flatnonzero(sums[0])
        out.append(pd.DataFrame({"block": block, "place": some, "count_sum": sums[0][some], "n_best": sums[1][some]}))
    return pd.concat(out)


def alignment_report(docs: DataFrame, folder: str, byte_json: bytes, piece_model: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every document.

    A is the byte-level .json vocabulary, B the sentencepiece model.  n_best
    counts the links whose pair has the highest count of its A id, count_sum
    adds up the counts of all links.  Null and empty texts, and texts that a
    tokenizer alters, have no tokens: zeros and an empty digest.  Repeated rows
    count as documents of their own.  The runs are written to a new folder
    below ``folder``, which all executors share.
    """
    blocks = stored(align_documents(docs, byte_json, piece_model), f"{folder.rstrip('/')}/alignment-{uuid4().hex}")
    parts = max(1, blocks.count() // MERGED)
    runs = blocks.select("block", F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"), F.inline("runs"))
    merged = runs.select("radix", "part", "pairs", "docs").groupBy("radix", "part").applyInPandas(
        count_pairs, "radix int, part long, pair long, n long"
    ).checkpoint()
    totals = merged.groupBy("pair").agg(F.sum("n").alias("total"))
    # one id has at most as many pairs as the other vocabulary has ids
    highest = F.max("total").over(Window.partitionBy(F.shiftright("pair", 16)))
    totals = totals.withColumn("best", (F.col("total") == highest).cast("long"))
    counts = merged.drop("n").join(totals, "pair")
    sums = runs.groupBy("radix", "part").cogroup(counts.groupBy("radix", "part")).applyInPandas(
        document_sums, "block long, place int, count_sum long, n_best long"
    ).groupBy("block", "place").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups"]
    rows = blocks.select("block", F.posexplode(F.arrays_zip("doc_ids", *columns)).alias("place", "d"))
    rows = rows.select("block", "place", F.col("d.doc_ids").alias("doc_id"), *(f"d.{c}" for c in columns))
    zero = F.lit(0).cast("long")
    return rows.join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), F.col("groups").alias("groups_sha256"),
    )
