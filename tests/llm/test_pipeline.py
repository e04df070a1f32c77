from corpus_pipeline import STAGES, cut_repeats, run
from tests.conftest import data_dir
from tests.llm.rows import no_documents, odd_documents, words


def test_stages_keep_columns_and_clean_documents(spark):
    root = data_dir("sf0.001")
    shared = words(70, 1)
    texts = [*(words(60, k) for k in range(2, 30)), f"é{shared} {words(40, 90)}", f"è{shared} {words(40, 91)}"]
    docs = odd_documents(spark, texts)
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == no_documents(spark).columns
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {k: left[k] for k in range(28)} == dict(enumerate(texts[:28]))
    assert left[28].strip().endswith(words(40, 90)[-60:]) and shared not in left[28] and "�" not in left[28] + left[29]
    assert STAGES[-1][1](spark, docs, root).where("doc_id = 3").count() >= 1


def test_texts_of_repeats_only_stay_as_empty_documents(spark):
    text = words(100, 5)
    rows = {r["doc_id"]: r["text"] for r in cut_repeats(spark, spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string"), "").collect()}
    assert rows == {1: "", 2: "", 3: None}


def test_whole_pipeline_and_no_documents(spark):
    assert run(spark, data_dir("sf0.001")).count() > 0
    docs = no_documents(spark)
    for _, stage in STAGES:
        docs = stage(spark, docs, data_dir("sf0.001"))
    assert docs.count() == 0
