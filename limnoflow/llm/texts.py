"""Shared steps of the text operators: identities of texts, and encoding each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that an encoding step holds in arrays at a time.
SLICE_BYTES = 4_000_000


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_digest(column: str = "text") -> Column:
    """128 bits of the text's SHA-256: equal for equal texts only; never null."""
    return F.coalesce(F.unhex(F.substring(F.sha2(whole_text(column).cast("binary"), 256), 1, 32)), F.lit(b""))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per distinct text: digest, text, copies, first_doc (its smallest doc_id).

    Copies are combined before the shuffle, so a text that fills a third of
    all rows costs one row per task.
    """
    rows = docs.select(text_digest().alias("digest"), whole_text().alias("text"), F.col("doc_id").cast("long"))
    return rows.groupBy("digest").agg(
        F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc")
    )


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in runs of about ``size`` bytes; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
        pa.default_memory_pool().release_unused()  # a worker lives on after its task


def take_runs(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[c]:offsets[c + 1]]`` of all codes; also where each run starts."""
    lengths = np.diff(offsets)[codes]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat((offsets[codes] - starts[:-1]).astype(np.int32), lengths)
    at += np.arange(len(at), dtype=np.int32)
    return values[at], starts


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct units of the texts, the unit at each place, and where each text starts among the places.

    A unit is a word with the single space before it.  Split patterns of
    byte-level tokenizers never join characters across such a space, so units
    encode on their own as they do inside the text.  That fails where white
    space stands before the space; a text with such a place is one unit.
    """
    parts = pc.split_pattern(texts, " ")
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    words = parts.flatten().dictionary_encode()
    codes, plain = words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()
    first, head = np.unique(codes[starts[:-1]], return_inverse=True)
    codes[starts[:-1]] = len(plain) + head
    units = [f" {w}" for w in plain] + [plain[k] for k in first]
    tied = np.fromiter((u[-1:].isspace() for u in units), bool, len(units))[codes]
    tied[starts[1:] - 1] = False
    whole = np.flatnonzero(np.add.reduceat(tied, starts[:-1], dtype=np.int64)) if len(texts) else []
    if len(whole):
        stays = np.ones(len(codes), bool)
        counts = np.diff(starts)
        for k in whole:
            stays[starts[k] + 1 : starts[k + 1]] = False
            codes[starts[k]] = len(units)
            units.append(texts[int(k)].as_py())
        counts[whole] = 1
        codes, starts = codes[stays], np.concatenate([[0], np.cumsum(counts)])
    return units, codes, starts


class WordEncoder:
    """Ids of whole texts from an encoder of single units; remembers up to ``limit`` units.

    ``encode`` takes a list of strings and returns the little-endian unsigned
    32-bit ids of each as bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 200_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def units(self, units: list[str]) -> list[bytes]:
        new = [u for u in units if u not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, units
        found = dict(zip(new, self.encode(new), strict=True))
        self.known.update((u, x) for u, x in found.items() if len(u) < 100)
        return [found[u] if u in found else self.known[u] for u in units]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts in it."""
        units, codes, starts = split_words(texts)
        found = self.units(units)
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])
        ids, at = take_runs(np.frombuffer(b"".join(found), "<u4"), offsets, codes)
        return ids, at[starts]
