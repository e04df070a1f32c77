"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, digest string, ids string"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéо") for _ in range(draw.randint(1, 8))) for _ in range(n))


def odd_documents(spark, texts: list[str | None]):
    """The texts and odd rows: null, empty, blank and repeated ones, a row without id, columns with clashing names."""
    base = [*texts, None, "", " ", "\n\n", "a", "a  b \n c", "😀 " * 30]
    rows = [(k, t, "x", None) for k, t in enumerate(base)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", "x", None)], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
