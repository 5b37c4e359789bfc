import pytest

from tests.llm.rows import no_documents, odd_documents, sentence
from tillbook.llm.mixing import block_quotas, mix, shard_of, shard_quotas, targets


def refill(sizes):
    """Targets by resharing the excess until no source is above its limit."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        level = rest / max(sum(w for s, w in weight.items() if s not in full), 1)
        over = {s for s in sizes if s not in full and level * weight[s] > 3 * sizes[s]}
        if not over:
            return {s: 3.0 * sizes[s] if s in full else level * weight[s] for s in sizes}
        full |= over


def check(rows, slack):
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    want = refill(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for source, words in taken.items():
        assert abs(words - want[source]) <= slack


def test_odd_rows(spark):
    rows = mix(odd_documents(spark)).collect()
    assert len(rows) == 10
    check(rows, 32)


def test_targets_and_reruns(spark):
    data = [(i, sentence(i, 5 + i % 90), ["a", "b", None, "tiny", "é"][min(i % 11, 4)]) for i in range(600)]
    docs = spark.createDataFrame([*data, (1000, "one two", "small")], "doc_id long, text string, source string")
    first, again = mix(docs).collect(), mix(docs.repartition(7)).collect()
    check(first, 32)
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(mix(docs, seed=8).collect())


def test_highest_quotients_win_blocks(spark):
    sizes = spark.createDataFrame([("a", 530), ("b", 240), ("c", 230), ("d", 7)], "source string, size long")
    wanted = targets(sizes)
    quotas = block_quotas(wanted, 10)
    votes = {r.source: r.target for r in wanted.collect()}
    seats = sorted((-v / (2 * k - 1), s) for s, v in votes.items() for k in range(1, 200))[:101]
    assert {r.source: r.blocks for r in quotas.collect()} == {s: sum(x[1] == s for x in seats) for s in votes}
    for row in shard_quotas(quotas, 4).groupBy("source").agg({"blocks": "sum"}).join(quotas, "source").collect():
        assert row["sum(blocks)"] == row.blocks


def test_empty_table(spark):
    assert mix(no_documents(spark)).collect() == []


def test_every_shard_gets_its_share_of_each_source(spark):
    docs = spark.createDataFrame([(i, sentence(i, 40), "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    rows = mix(docs, shards=5).collect()
    words = {}
    for r in rows:
        assert len(r.shards) == -(-r.taken // r["size"]) and all(0 <= shard < 5 for shard in r.shards)
        for copy, shard in enumerate(r.shards):
            words[r.source, shard] = words.get((r.source, shard), 0) + min(r["size"], r.taken - copy * r["size"])
    taken = {source: sum(r.taken for r in rows if r.source == source) for source in "abc"}
    assert len(words) == 15
    assert all(abs(n - taken[source] / 5) <= 100 for (source, _), n in words.items())  # a text and a block more or less
    quotas = shard_quotas(spark.createDataFrame([("a", 37), ("b", 3)], "source string, blocks long"), 5)
    blocks = spark.sql("SELECT source, blocks, explode(sequence(0, blocks - 1)) AS block FROM VALUES ('a', 37L), ('b', 3L) AS t(source, blocks)")
    held = blocks.withColumn("shard", shard_of(blocks["block"], blocks["blocks"], 5)).groupBy("source", "shard").count()
    assert sorted(map(tuple, held.collect())) == sorted((r.source, r.shard, r.blocks) for r in quotas.collect() if r.blocks)
