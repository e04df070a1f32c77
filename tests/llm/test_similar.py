import random

from limnoflow.llm.components import components
from limnoflow.llm.similar_texts import drop_similar, similar_documents
from tests.conftest import data_dir
from tests.llm.rows import no_documents, odd_documents, words


def brute_force(rows):
    """doc_id to (class, links to other texts), from all pairs of distinct texts."""
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(text or "", []).append(doc_id)
    names = list(texts)
    sets = []
    for t in names:
        w = [x.encode() for x in t.split()] if t.isascii() else t.encode().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(names))), [0] * len(names)

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) >= 0.8 * max(len(a), len(b)):
                shared = len(a & b)
                if shared >= 0.8 * (len(a) + len(b) - shared):
                    links[i], links[j] = links[i] + 1, links[j] + 1
                    root[find(i)] = find(j)
    least = {}
    for k, t in enumerate(names):
        least[find(k)] = min([least.get(find(k), 9**9), *(d for d in texts[t] if d is not None)])
    return {(d, t): (least[find(k)], links[k], len(texts[t])) for k, t in enumerate(names) for d in texts[t] if d is not None}


def check(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    text = dict(rows)
    got = {(r["doc_id"], text[r["doc_id"]] or ""): (r["class_id"], r["n_links"], r["copies"]) for r in similar_documents(docs).collect() if r["doc_id"] is not None}
    assert got == brute_force(rows)
    return got


def test_equals_all_pairs_on_documents(spark):
    got = check(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet"))
    assert any(links for _, links, _ in got.values())


def test_large_group_of_near_copies_and_odd_rows(spark):
    draw, base = random.Random(3), words(120, 1).split()
    near = []
    for k in range(700):  # more than one block of comparisons
        copy = list(base)
        for at in draw.sample(range(len(copy)), draw.randint(1, 2)):
            copy[at] = f"edit{k}"
        near.append(" ".join(copy))
    docs = odd_documents(spark, [*near, *(words(50, 900 + k) for k in range(20)), "three words only", "three  words only"])
    check(docs)
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and not {*range(1, 100)} <= set(ids)


def test_no_documents(spark):
    assert similar_documents(no_documents(spark)).count() == 0
    assert drop_similar(no_documents(spark)).count() == 0


def test_components_of_long_chains(spark):
    edges = [(k, k + 1) for k in range(200) if k != 120] + [(7, 7)]
    draw = random.Random(2)
    draw.shuffle(edges)
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 0 if k <= 120 else 121 for k in range(201)}
