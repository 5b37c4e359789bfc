import hashlib
import os

import corpus_pipeline
from tests.llm.rows import odd_documents, sentence
from tillbook.llm import tables


def test_stages_keep_columns_and_take_effect(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = tables.read(spark, data_dir, "documents").unionByName(odd_documents(spark).select("doc_id", "text", "lang", "source", "n_chars"))
    columns = docs.columns
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = tables.stage(stage(spark, docs, data_dir), "stage")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert counts[4] == counts[5]
    for r in docs.collect():
        assert len(r.ids) == 4 * r.n_tokens and hashlib.sha256(r.ids).hexdigest() == r.ids_sha256


def test_repeated_rows_do_not_multiply(spark, data_root):
    rows = [(i % 50, sentence(i % 50, 40), "en", "a", 1) for i in range(100)] + [(None, sentence(60, 40), "en", "b", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    times = corpus_pipeline.mix_sources(spark, docs, data_root).groupBy("doc_id").count().collect()
    assert all(r["count"] % 2 == 0 and r["count"] <= 6 for r in times)
    # Source a weighs 1 of 3 and has 4,000 of 4,080 words; b stops at three times its 80.
    assert {r["count"] for r in times if r.doc_id is None} == {6}
    assert 90 <= sum(r["count"] for r in times if r.doc_id is not None) <= 100


def test_stages_take_empty_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, tables.read(spark, data_dir, "documents").limit(0), data_dir).collect() == []
