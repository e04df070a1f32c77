"""Fingerprints of texts from the phrases that a Lempel-Ziv parse finds in them.

The parse cuts a text into the shortest phrases not seen before, as a
compressor would.  Texts that compress well together share many phrases, so
the overlap of their phrase sets stands for compression distance.  The sets
are compared by their smallest hash values only.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hash values that a fingerprint keeps: sets up to this size are compared exactly.
SIZE = 128
#: An odd number, so that it has an inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def phrases(text: str) -> list[str]:
    """Each phrase is the shortest string from the end of the last one that is not a phrase yet.

    What is left at the end of the text is a phrase already and adds nothing.
    """
    found: dict[str, None] = {}
    phrase = ""
    for letter in text:
        phrase += letter
        if phrase not in found:
            found[phrase] = None
            phrase = ""
    return list(found)


@lru_cache(maxsize=64)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def phrase_hashes(text: str) -> np.ndarray:
    """32-bit hash values of the text's phrases, which depend on the phrases only.

    A phrase's value is the polynomial of its letters in BASE: the difference
    of two prefix sums over the text, moved to the first place.
    """
    lengths = np.fromiter(map(len, phrases(text)), np.int64)
    ends = np.cumsum(lengths)
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    room = 1 << len(text).bit_length()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(letters * _powers(BASE, room)[: len(text)], out=sums[1:])
    starts = ends - lengths
    values = (sums[ends] - sums[starts]) * _powers(INVERSE, room)[starts]
    for _ in range(2):  # spread differences over all bits
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values >> np.uint64(32)).astype(np.uint32)


def smallest_hashes(values: np.ndarray, size: int = SIZE) -> bytes:
    """The ``size`` smallest distinct values in ascending order, four bytes each."""
    if len(values) > 4 * size:
        values = np.partition(values, 4 * size)[: 4 * size]
    return np.unique(values)[:size].astype(">u4").tobytes()


def set_likeness(one: bytes, other: bytes, size: int = SIZE) -> float:
    """Estimated share of phrases that two texts have in common, from 0 to 1; texts without phrases are alike."""
    a, b = np.frombuffer(one, ">u4"), np.frombuffer(other, ">u4")
    smallest = np.union1d(a, b)[:size]
    if not len(smallest):
        return 1.0
    both = np.intersect1d(a, b, assume_unique=True)
    return float(np.searchsorted(both, smallest[-1], side="right") / len(smallest))


def phrase_print(text: str | Column) -> Column:
    """The fingerprint (binary) of a text column; null counts as the empty text, whose fingerprint is empty."""

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([smallest_hashes(phrase_hashes(t.as_py() or "")) for t in texts], pa.binary())

    return run(text)


def print_likeness(one: str | Column, other: str | Column) -> Column:
    """Likeness of two fingerprint columns."""

    @F.arrow_udf("double")
    def run(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(map(set_likeness, ones.to_pylist(), others.to_pylist()), pa.float64())

    return run(one, other)
