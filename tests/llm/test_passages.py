import hashlib
import random
from collections import Counter

import pytest

from limnoflow.llm.repeated_passages import match_reach, passages_report
from limnoflow.llm.suffix_order import common_prefix, deep_shallow_order
from tests.conftest import data_dir
from tests.llm.rows import no_documents, odd_documents, words


def brute_force(texts, length):
    """Every window of every row, counted; each byte of a window seen twice goes."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[k : k + length] for r in raws for k in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for k in range(len(r) - length + 1):
            if seen[r[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def check(docs, length):
    rows = docs.select("doc_id", "text").collect()
    want = Counter((r[0], *x) for r, x in zip(rows, brute_force([r[1] for r in rows], length), strict=True))
    assert Counter(map(tuple, passages_report(docs, length).collect())) == want


@pytest.mark.parametrize("length", [60, 200])
def test_equals_brute_force_on_shared_passages(spark, length):
    draw, shared = random.Random(length), [words(60, k) for k in range(6)]
    texts = []
    for k in range(60):
        parts = [words(20, 100 + k)]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(shared)
            start, stop = sorted(draw.sample(range(len(passage)), 2))
            parts += [passage[start:stop], words(draw.randint(0, 3), draw.randint(0, 9**9))]
        texts.append("".join(parts))
    check(odd_documents(spark, [*texts, texts[3], texts[3], "ab" * 300, shared[0] + shared[0]]), length)


def test_equals_brute_force_on_documents(spark):
    check(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"), 200)


def test_no_documents(spark):
    assert passages_report(no_documents(spark)).count() == 0


def test_order_of_strings_with_long_common_prefixes():
    draw = random.Random(5)
    strings = [b"x" * draw.choice([0, 3, 64, 90, 200]) + bytes(draw.choices(b"ab\0\xff", k=draw.randint(0, 12))) for _ in range(800)]
    assert [strings[k] for k in deep_shallow_order(strings)] == sorted(strings)


def test_reach_equals_all_pairs():
    draw = random.Random(8)
    cut = lambda: bytes(draw.choices(b"ab", k=draw.randint(0, 9)))
    contexts = list({(cut(), b"m" * 5 + cut()) for _ in range(150)})
    want = []
    for k, (before, after) in enumerate(contexts):
        found = [(common_prefix(before[::-1], b[::-1]), common_prefix(after, a)) for j, (b, a) in enumerate(contexts) if j != k]
        found = [x for x in found if sum(x) >= 10] or [(0, 0)]
        want.append(tuple(map(max, zip(*found, strict=True))))
    assert match_reach(contexts, 10) == want
