import hashlib
import re

from tests.llm.rows import no_documents, odd_documents
from tillbook.llm.exact_dedup import digests, exact_duplicates, merge_runs


def expected(rows):
    groups = {}
    for row in rows:
        text = row.text or ""
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text), row.doc_id is not None, row.doc_id))
    return sorted(
        ((i, min(g)[2], len(g), i == min(g)[2], digest) for digest, g in groups.items() for _, _, i in g), key=repr
    )


def test_matches_a_dictionary_of_texts(spark):
    docs = odd_documents(spark)
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=repr) == expected(docs.collect())


def test_large_group_of_copies_and_ties(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('same ', repeat(' ', int(id % 5))), string(id)) AS text")
    got = exact_duplicates(docs)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs.collect())
    assert got.where("group_size = 1000 and kept").count() == 1


def test_parts_grow_with_the_table(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "string(id % 400) AS text")
    runs = merge_runs(digests(docs), part_rows=8)
    assert runs.rdd.getNumPartitions() == 128
    groups = {(r.keep_id, r.group_size) for r in runs.collect()}
    assert groups == {(i, 3 if i < 100 else 2) for i in range(400)}


def test_empty_table(spark):
    assert exact_duplicates(no_documents(spark)).collect() == []
