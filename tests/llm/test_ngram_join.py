import random

import numpy as np

from tests.llm.rows import no_documents, odd_documents, sentence
from tillbook.llm import ngram_join
from tillbook.llm.components import connected_components
from tillbook.llm.ngram_join import jaccard_components


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Every pair compared, then links followed."""
    sets = {r.doc_id: shingles(r.text) for r in rows}
    root = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return sorted((i, len(sets[i]), root[i]) for i in ids)


def near_copies(count, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = sentence(seed + i % 3, 70 + 40 * (i % 3)).split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"w{draw.randrange(50)}"
        rows.append((i, " ".join(words)))
    return rows


def test_matches_brute_force(spark):
    rows = near_copies(240, 1) + [(1000 + i, sentence(99, 50) + " " + sentence(200 + i, 90)) for i in range(60)]
    rows += [(2000, "A b"), (2001, "a  B"), (2002, "a b c"), (2003, None), (2004, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(docs).collect())) == brute_force(docs.collect())


def test_crowded_columns_and_block_pairs(spark, monkeypatch):
    """Small limits send near copies through chains and several block pairs."""
    monkeypatch.setattr(ngram_join, "PAIRS_UP_TO", 3)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 10)
    docs = spark.createDataFrame(near_copies(150, 5), "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(docs).collect())) == brute_force(docs.collect())


def test_settled_copies_are_not_multiplied(spark, monkeypatch):
    """Copies that link with a pivot need no product; a text that only some of them reach still joins."""
    monkeypatch.setattr(ngram_join, "PAIRS_UP_TO", 3)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 10)
    words = sentence(3, 300).split()
    copies = [(i, " ".join(words[: 5 * i] + [f"w{i}"] + words[5 * i + 1 :])) for i in range(50)]
    # Each of these drops more of the start, so that the last ones link only with each other.
    copies += [(100 + i, " ".join(words[12 * i :])) for i in range(15)]
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(docs).collect())) == brute_force(docs.collect())
    multiply, products = ngram_join._multiply, spark.sparkContext.accumulator(0)

    def counted(percent):
        run = multiply(percent)

        def count(table):
            products.add(table.num_rows)
            return run(table)

        return count

    monkeypatch.setattr(ngram_join, "_multiply", counted)
    docs = spark.createDataFrame(copies[:50], "doc_id long, text string")
    assert {r.component_id for r in jaccard_components(docs).collect()} == {0}
    assert products.value == 0


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = sorted(map(tuple, jaccard_components(docs).collect()), key=repr)
    known = [r for r in docs.collect() if r.doc_id is not None]
    want = {(i, n, c) for i, n, c in brute_force(known)}
    assert len(got) == 10
    assert {g for g in got if g[0] is not None} == want
    assert [g for g in got if g[0] is None] == [(None, 56, None)]


def test_empty_table(spark):
    assert jaccard_components(no_documents(spark)).collect() == []


def test_components_of_long_chains(spark):
    order = np.random.default_rng(2).permutation(300)
    edges = [(int(order[i]), int(order[i + 1])) for i in range(299) if i != 150]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    parts = order[:151], order[151:]
    assert got == {int(v): int(min(part)) for part in parts for v in part}
