import numpy as np
import pytest

from limnoflow.llm.phrase_prints import phrase_hashes, phrase_print, phrases, print_likeness, set_likeness, smallest_hashes
from tests.llm.rows import no_documents, odd_documents, words


def test_phrases_are_the_shortest_new_strings():
    assert phrases("") == []
    assert phrases("aaaaaa") == ["a", "aa", "aaa"]
    assert phrases("abababa") == ["a", "b", "ab", "aba"]


def test_equal_phrases_have_equal_hashes_wherever_they_stand():
    texts = [words(300, k) + "漢字😀" * k for k in range(8)]
    values = {}
    for text in texts:
        for phrase, value in zip(phrases(text), phrase_hashes(text).tolist(), strict=True):
            assert values.setdefault(phrase, value) == value
    assert len(set(values.values())) >= len(values) - 1


def test_likeness_estimates_the_shared_phrases():
    draw = np.random.default_rng(5)
    for size in (10, 100, 3000):
        values = draw.integers(1 << 32, size=2 * size).astype(np.uint32)
        one, other = values[:size], values[size // 2 : size + size // 2]
        exact = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
        assert set_likeness(smallest_hashes(one), smallest_hashes(other)) == pytest.approx(exact, abs=0.15 if size > 60 else 1e-9)
    assert set_likeness(b"", b"") == 1 and set_likeness(b"", smallest_hashes(phrase_hashes("a"))) == 0


def test_prints_of_columns(spark):
    text = words(400, 1)
    docs = odd_documents(spark, [text, text, text[:1500] + words(60, 9), words(400, 2)])
    prints = {r["doc_id"]: r["p"] for r in docs.select("doc_id", phrase_print("text").alias("p")).collect()}
    assert prints[0] == prints[1] and prints[4] == prints[5] == b""  # the same text; null and empty
    assert set_likeness(prints[0], prints[2]) > set_likeness(prints[0], prints[3]) + 0.2
    rows = docs.select(print_likeness(phrase_print("text"), phrase_print("text")).alias("same"))
    assert {r["same"] for r in rows.collect()} == {1.0}
    assert no_documents(spark).select(phrase_print("text")).count() == 0
