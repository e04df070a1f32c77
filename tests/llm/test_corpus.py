import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from limnoflow.llm.balanced_shards import balanced_shards
from limnoflow.llm.domain_scores import score_documents
from limnoflow.llm.jobs import document_quality
from limnoflow.llm.line_quality import LineModel, decode_lines, quality_rules, spread_runs, train_line_model
from limnoflow.llm.vector_search import nearest_vectors
from tests.conftest import data_dir
from tests.llm.rows import no_documents, odd_documents, words


def table(spark, name, sf="sf0.1"):
    return spark.read.parquet(f"{data_dir(sf)}/{name}.parquet")


def base_counts(text):
    """The base rules, word by word."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:k] for k, x in enumerate(lines))
    windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
    n, many = Counter(windows), set()
    for k, w in enumerate(windows):
        if n[w] > 1:
            many |= {*range(k, k + 5)}
    size = len(found)
    return size, sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(many), size < 10 or 100 * len(many) > 20 * size


def test_training_runs_spread_over_long_documents():
    rows = [[float(k)] for k in range(1000)]
    assert spread_runs(rows[:320], 10) == rows[:320]
    found = [int(r[0]) for r in spread_runs(rows, 10)]
    assert found[:32] == list(range(32)) and found[-8:] == list(range(992, 1000)) and len(set(found)) == len(found) == 9 * 32 + 8


def test_extra_columns_with_clashing_names(spark, tmp_path):
    odd_documents(spark, ["a b c"]).withColumn("quality", F.lit("x")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert "n_words" in document_quality(spark, str(tmp_path)).where("kept = false").columns


def test_base_rules_equal_a_plain_count(spark):
    docs = odd_documents(spark, ["a b c d e f " * 4, "x y\nx y\n\n\nx y\r", "\x85 \x1c \xa0#", words(40, 3), *(r["text"] for r in table(spark, "documents", "sf0.001").collect())])
    for r in quality_rules(docs, LineModel()).collect():
        assert tuple(r["quality"])[:6] == base_counts(r["text"] or "")
        assert r["quality"]["kept"] is not r["quality"]["base_failed"]
    assert quality_rules(no_documents(spark), LineModel()).count() == 0


def test_line_model_on_held_out_labels(spark):
    docs, labels = table(spark, "documents"), table(spark, "labels")
    model = train_line_model(docs.where("doc_id % 2 = 0"), labels)
    judged = quality_rules(docs.where("doc_id % 2 = 1"), model, name="verdict")
    held_out = judged.join(labels, "doc_id").where("not verdict.base_failed")
    right, n = held_out.agg(F.avg((F.col("verdict.kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert n > 1000 and right > 0.98


def test_decoding_equals_all_label_sequences():
    draw = np.random.default_rng(2)
    for _ in range(50):
        scores, changes = draw.normal(size=7), draw.normal(size=(2, 2))
        value = lambda y: sum(s for s, k in zip(scores, y, strict=True) if k) + sum(changes[a, b] for a, b in zip(y, y[1:], strict=False))
        best = max(([int(b) for b in f"{k:07b}"] for k in range(128)), key=value)
        assert decode_lines(scores.tolist(), changes.tolist()) == best


def test_shards(spark):
    docs = odd_documents(spark, [words(k % 90, k) for k in range(2000)])
    rows = balanced_shards(docs).collect()
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    total, by_shard = sum(r["size"] for r in rows), {}
    for r in rows:
        raw = text[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, crc32(raw))
        by_shard.setdefault(r["shard"], []).append(r)
    assert sorted(by_shard) == list(range(24))
    last = -2
    for shard in range(24):
        own = sorted(by_shard[shard], key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 24) <= max(r["size"] for r in rows)
        for r in own:
            now = -1 if r["doc_id"] is None else r["doc_id"]
            assert now >= last
            last = now
    assert balanced_shards(no_documents(spark)).count() == 0


def test_vector_search_recall_and_scores(spark):
    vectors = table(spark, "embeddings")
    asked = vectors.where("vec_id % 20 = 0")
    ids, x = zip(*((r["vec_id"], r["embedding"]) for r in vectors.collect()), strict=True)
    ids, x = np.array(ids), np.array(x, float)
    found = {}
    for r in nearest_vectors(vectors, asked).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"], r["rank"]))
    hits = 0
    for q, own in found.items():
        scores = x @ x[ids == q][0]
        scores[ids == q] = -np.inf
        hits += len({v for v, *_ in own} & {*ids[np.lexsort((ids, -scores))[:20]].tolist()})
        assert [r for *_, r in own] == list(range(1, 21))
        assert all(abs(s - scores[ids == v][0]) < 1e-12 for v, s, _ in own)
    assert len(found) == asked.count() and hits / (20 * len(found)) >= 0.9


@pytest.mark.parametrize("clustered", [True, False])
def test_vector_search_recall_over_full_parts(spark, clustered):
    draw, n = np.random.default_rng(3), 40_000
    x = draw.normal(size=(n, 64))
    if clustered:
        x = draw.normal(size=(60, 64))[draw.integers(0, 60, n)] + x / 2
    x *= draw.uniform(0.5, 2, (n, 1))
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(n), "embedding": list(x)})).cache()
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 400 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for q, own in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(own & {*np.argsort(-scores)[:20].tolist()})
    assert len(found) == 100 and hits / 2000 >= 0.9


def test_vector_search_on_odd_rows(spark):
    rows = [(k, [float(k % 7), 1.0]) for k in range(8)] + [(3, [3.0, 1.0]), (8, None), (9, [0.0, 0.0]), (10, [float("nan"), 1.0]), (11, [None, 1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors(vectors, vectors).collect()
    assert Counter(r["query_id"] for r in got) == {k: 7 for k in range(8)}
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(1, 8))
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0 and nearest_vectors(vectors, vectors.limit(0)).count() == 0


def test_scores_tell_good_documents_from_bad(spark):
    docs, labels = table(spark, "documents"), table(spark, "labels")
    good = labels.where("quality = 1 and doc_id % 2 = 0")
    rows = score_documents(docs, good).join(labels.where("doc_id % 2 = 1"), "doc_id").where("n_tokens > 200").toPandas()
    order = rows["score"].rank()
    bad = rows["quality"] == 0
    above = (order[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert above > 0.9


@pytest.mark.parametrize("texts", [["", "a", "", "bc", "a"], []])
def test_scores_of_odd_rows(spark, texts):
    docs = odd_documents(spark, texts) if texts else no_documents(spark)
    rows = score_documents(docs, docs.limit(0)).collect()
    assert len(rows) == docs.count() and all(r["n_tokens"] or r["score"] == 0 for r in rows)
    same = {}
    assert all(same.setdefault(r["doc_id"], r["score"]) == r["score"] for r in rows)


def test_scores_tell_texts_of_equal_letter_triples_apart(spark):
    # made-up texts: both kinds hold the same words and triples of letters, but in other phrases
    draw = random.Random(8)
    kinds = [["tat tot", "tut tet", "tit tyt"], ["tat tet", "tut tyt", "tit tot"]]
    rows = [(k, " ".join(draw.choice(kinds[k % 2]) for _ in range(60))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_documents(docs, docs.where("doc_id % 2 = 0 and doc_id < 200")).where("doc_id >= 200").collect()
    assert len(found) == 100 * 2 and all(r["n_tokens"] == 120 for r in found)
    assert max(r["score"] for r in found if r["doc_id"] % 2 == 0) < min(r["score"] for r in found if r["doc_id"] % 2) - 0.5


def test_scores_equal_a_plain_count(spark):
    texts = {0: "a b a", 1: "a b", 2: "b a c", 3: "C.", 4: "  b\n字a "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    split = {k: re.findall(r"字|[a-c.]", t.lower()) for k, t in texts.items()}
    for r in score_documents(docs, docs.where("doc_id < 2")).collect():
        own, loss = split[r["doc_id"]], []
        for side in ([0, 1], [2, 3, 4]):
            rest = [split[k] for k in side if k != r["doc_id"]]
            one, two = Counter(w for t in rest for w in t), Counter(p for t in rest for p in zip([None, *t], t, strict=False))
            one_n, before = sum(one.values()), one | Counter({None: len(rest)})
            chance = lambda v, w: 0.7 * two[v, w] / max(before[v], 1) + 0.3 * (0.7 * one[w] / max(one_n, 1) + 0.3 / 2**20)
            loss.append(-sum(np.log(chance(v, w)) for v, w in zip([None, *own], own, strict=False)))
        assert r["n_tokens"] == len(own) and abs(r["score"] - (loss[0] - loss[1]) / len(own)) < 1e-9
