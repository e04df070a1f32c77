"""Token files compressed with Re-Pair grammars.

A block holds the ids of consecutive documents.  Frequent pairs of ids are
replaced by new symbols again and again; the block stores these rules, how
many ids each new symbol stands for, and what is left of the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoflow.llm.texts import slices, whole_text
from limnoflow.llm.tokenizer_files import bare_word_encoder

#: The first new symbol; ids are below it.
FIRST = 1 << 20
#: Text of a block; larger blocks share more words and rules but take more memory.
BLOCK_BYTES = 8_000_000
BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<long>, n_tokens array<int>, total long, "
    "rounds array<int>, rules binary, lengths binary, symbols binary"
)


@dataclass
class Grammar:
    """rules[k] is the pair that symbol FIRST + k replaces; rounds has the number of rules after each round."""

    rules: np.ndarray
    lengths: np.ndarray
    rounds: list[int]
    symbols: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that the symbols stand for, undoing the rounds from the last to the first."""
        for first in reversed([0, *self.rounds[:-1]] if self.rounds else []):
            new = symbols >= FIRST + first
            ends = np.cumsum(1 + new)
            out = np.empty(ends[-1] if len(ends) else 0, np.uint32)
            out[ends - 1] = symbols
            pairs = self.rules[symbols[new] - FIRST]
            out[ends[new] - 2], out[ends[new] - 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to ``stop``, expanding only the symbols that cover them."""
        new = self.symbols >= FIRST
        sizes = np.ones(len(self.symbols), np.int64)
        sizes[new] = self.lengths[self.symbols[new] - FIRST]
        ends = np.cumsum(sizes)
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        skipped = ends[a - 1] if a else 0
        return self.expand(self.symbols[a:b])[start - skipped : stop - skipped]


def compress(ids: np.ndarray, least: int = 8) -> Grammar:
    """Replace pairs of symbols that occur ``least`` times or more, pass by pass, until there are none.

    A pass leaves no frequent pair of older symbols, so the next one counts only pairs with a symbol that is new.
    """
    symbols, rules, done = ids.astype(np.uint32), np.empty((0, 2), np.uint32), []
    lengths, at = np.empty(0, np.uint32), np.arange(max(len(ids) - 1, 0))
    while True:
        # a pair is no more frequent than its hash, which is cheaper to count
        slots = (symbols[at] * np.uint32(2654435761) + symbols[at + 1] * np.uint32(2246822519)) >> np.uint32(12)
        at = at[(np.bincount(slots, minlength=1) >= least)[slots]]
        pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
        coded = pa.array(pairs).dictionary_encode()
        which, found = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        often = np.bincount(which, minlength=len(found)) >= least
        if not often.any():
            break
        taken = often[which]
        at, rule = at[taken], (np.cumsum(often) - 1)[which[taken]]
        # of pairs that overlap, take every other one from the left
        fresh = np.concatenate([[True], np.diff(at) > 1])
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        take = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[take], rule[take]
        new = np.stack([found[often] >> np.uint64(32), found[often] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        symbols[at] = FIRST + len(rules) + rule
        gone = np.ones(len(symbols), bool)
        gone[at + 1] = False
        symbols = symbols[gone]
        size = np.ones(new.shape, np.uint32)
        size[new >= FIRST] = lengths[new[new >= FIRST] - FIRST]
        rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, size.sum(axis=1, dtype=np.uint32)])
        recent = symbols >= FIRST + (done[-1] if done else 0)
        at = np.flatnonzero(recent[:-1] | recent[1:])
        done.append(len(rules))
    return Grammar(rules, lengths, done, symbols)


def write_archive(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = 1) -> None:
    """Encode all documents and write their blocks to ``path`` in ascending order of doc_id.

    The tokenizer is a .json file whose vocabulary drops white space and case.
    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Documents without doc_id come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = bare_word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            before = 0
            for texts in slices(batch.column(1), BLOCK_BYTES):
                ids, starts = encoder.texts(texts)
                ids = np.insert(ids, starts[1:], end_id)
                g = compress(ids)
                row = {
                    "part": part, "block": block, "doc_ids": batch.column(0).slice(before, len(texts)).to_pylist(),
                    "n_tokens": (np.diff(starts) + 1).tolist(), "total": len(ids), "rounds": g.rounds,
                    "rules": g.rules.astype("<u4").tobytes(), "lengths": g.lengths.astype("<u4").tobytes(),
                    "symbols": g.symbols.astype("<u4").tobytes(),
                }
                kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int32()), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds, strict=True)], list(row))
                before, block = before + len(texts), block + 1

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Decode an archive: doc_id, start (ids of all documents before it), n_tokens and the CRC-32 of its ids."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("total").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("part_start"))
    starts = blocks.select("part", "block", "total").select(
        "part", "block", F.coalesce(F.sum("total").over(before("part", "block")), F.lit(0)).alias("block_start")
    ).join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
                g = Grammar(
                    np.frombuffer(row["rules"], "<u4").reshape(-1, 2), np.frombuffer(row["lengths"], "<u4"),
                    row["rounds"], np.frombuffer(row["symbols"], "<u4"),
                )
                ids, ends = g.expand(g.symbols).astype("<u4"), np.cumsum(row["n_tokens"])
                begins = ends - row["n_tokens"]
                sums = [crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)]
                columns = [row["doc_ids"], begins, row["n_tokens"], sums, [row["part"]] * len(sums), [row["block"]] * len(sums)]
                kinds = [pa.int64()] * 4 + [pa.int32()] * 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "place", "n_tokens", "ids_crc32", "part", "block"]
                )

    rows = blocks.select("part", "block", "doc_ids", "n_tokens", "rounds", "rules", "lengths", "symbols").mapInArrow(
        decode, "doc_id long, place long, n_tokens long, ids_crc32 long, part int, block int"
    )
    return rows.join(starts, ["part", "block"]).select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def archive_report(docs: DataFrame, folder: str, tokenizer: bytes) -> DataFrame:
    """Write the documents to a new archive below ``folder`` and list them as read back from it."""
    path = f"{folder.rstrip('/')}/token-archive-{uuid4().hex}"
    write_archive(docs, path, tokenizer)
    return read_archive(docs.sparkSession, path)
