import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from limnoflow.llm.merkle_manifest import document_proofs, fold
from limnoflow.llm.row_numbers import number_rows

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text):
    parts = [None if v is None else str(v) for v in (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)]
    return digest(*("-" if p is None else f"{len(p.encode())}:{p}" for p in parts))


def plain_root(digests):
    while len(digests) > 1:
        digests = [digest(*digests[k : k + 3]) for k in range(0, len(digests), 3)]
    return digests[0]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_lead_to_the_root(spark, levels):
    draw = random.Random(2)
    sizes = {None: 1, "": 2, "a": 3, "é": 4, "z": 9, "web": 100, "~": 10}
    rows = [(k, s, draw.choice(["en", None]), draw.choice([5, None]), draw.choice(["x\ny", None, "", "z"]), "q", None)
            for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    draw.shuffle(rows)
    docs = spark.createDataFrame([*rows, rows[0], (None, "web", None, None, None, None, None)], SCHEMA)
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = document_proofs(docs, received, levels).collect()
    trees = {}
    for row in docs.collect():
        trees.setdefault(row["source"], []).append(((row["doc_id"] is not None, row["doc_id"]), plain_leaf(row, row["text"])))
    subroots = {s: plain_root([leaf for _, leaf in sorted(leaves)]) for s, leaves in trees.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    texts = {r["doc_id"]: r for r in docs.collect()}
    assert len(found) == len(rows) + 2
    for r in found:
        row = texts[r["doc_id"]]
        text = row["text"]
        got = text.replace("\n", "") if text and row["doc_id"] is not None and row["doc_id"] % 2 == 0 else text
        assert (r["leaf"], r["subroot"], r["root"]) == (plain_leaf(row, text), subroots[row["source"]], root)
        assert fold(r["leaf"], r["proof"]) == root and r["folded_root"] == fold(plain_leaf(row, got), r["proof"])
        assert r["verified"] == (got == text)


def test_no_documents_and_one(spark):
    assert document_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
    row = document_proofs(spark.createDataFrame([(7, None, None, None, None, None, None)], SCHEMA)).collect()[0]
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:7----") and row["proof"] == "" and row["verified"]


def test_rows_are_numbered_within_groups(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), F.hash("id").alias("v")).repartition(7)
    found = number_rows(rows, ["v"], ["g"]).orderBy("g", "v").collect()
    for g in range(3):
        own = [r for r in found if r["g"] == g]
        assert [r["place"] for r in own] == list(range(len(own))) and {r["size"] for r in own} == {len(own)}
