import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import no_documents, odd_documents
from tillbook.llm import joins, line_dedup, tables

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda c: c[0].lower(), line).strip(SPACES)


def expected(rows, least_documents=2, shortest=10):
    """The same result by a dictionary of lines."""
    holders = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            if row.doc_id is not None and len(key(line)) >= shortest:
                holders[key(line)].add(row.doc_id)
    out = []
    for row in rows:
        lines = (row.text or "").split("\n")
        stay = [
            x for x in lines
            if row.doc_id is None or len(holders[key(x)]) < least_documents or row.doc_id == min(holders[key(x)])
        ]
        out.append((row.doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=repr)


def result(df):
    return sorted(map(tuple, df.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr)


def test_odd_rows_match_a_dictionary(spark):
    docs = odd_documents(spark)
    more = spark.createDataFrame(
        [
            (20, "Shared Line, long enough\nshort\n\x0b shared line, LONG enough \r\nÀ line that is alone"),
            (21, "short\nshared line, long enough\nà line that is alone\n"),
            (21, "another text with the same id\nshort\nshort\nshared line, long enough"),
            (None, "shared line, long enough\nno id"),
            (19, "nine char\nnine chars"),
            (22, "nine char\nnine chars\n\n"),
        ],
        "doc_id long, text string",
    )
    docs = docs.unionByName(more, allowMissingColumns=True)
    assert result(line_dedup.drop_shared_lines(docs)) == expected(docs.collect())


def test_higher_threshold_and_hot_line(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_SHARE", 0.2)
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "concat('a line in all of them\nline of ', id % 200, ' and its like\n', 'line of pair ', id div 2, '\nown line ', id) AS text"
    )
    for least in (2, 3, 4):
        assert result(line_dedup.drop_shared_lines(docs, least)) == expected(docs.collect(), least)


def test_whole_table_against_a_dictionary(spark, data_root):
    rows = tables.read(spark, f"{data_root}/sf0.001", "documents").collect()
    want = [(i, n, d, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, d in expected(rows)]
    assert any(d for _, _, d, _ in want)
    got = line_dedup.documents_line_dedup(spark, f"{data_root}/sf0.001").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert line_dedup.drop_shared_lines(no_documents(spark)).collect() == []


def test_join_per_key_keeps_every_row(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_SHARE", 0.1)
    rows = spark.range(1000).selectExpr("id", "if(id < 400, null, if(id < 700, 'hot', string(id % 50))) AS label")
    per_key = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum("id").alias("total"))
    joined = joins.join_per_key(rows, per_key, ["label"], "n")
    assert joined.count() == 1000
    assert joined.where("label is null and n = 400 and total = 79800").count() == 400
