import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tillbook.llm import tables, vector_codes
from tillbook.llm.vector_codes import Boxes, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string, error int"


def plain_lloyd(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    x = np.array([[math.floor(256 * float(c)) for c in r[1]] for r in rows])
    start = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0], rows[i][1]))[:entries]
    codes, errors, books = [], np.zeros(len(rows), int), []
    for part in np.split(x, parts, axis=1):
        book = part[start]
        for step in range(rounds + 1):
            distance = np.square(part[:, None] - book[None]).sum(axis=2)
            code = distance.argmin(axis=1)
            if step < rounds:
                book = np.array([[int(s) // int((code == e).sum()) for s in part[code == e].sum(axis=0)] if (code == e).any() else old for e, old in enumerate(book)])
        codes.append(code)
        errors += distance.min(axis=1)
        books.append(book)
    by_label = defaultdict(int)
    for r, e in zip(rows, errors.tolist()):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    texts = ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T.tolist()]
    return sorted(((r[0], t, e, by_label[r[2]], digest) for r, t, e in zip(rows, texts, errors.tolist())), key=repr)


@pytest.mark.parametrize("count, size, width", [(1, 1, 1), (7, 5, 2), (500, 64, 4), (3000, 64, 4), (100, 200, 3), (2000, 3, 4)])
def test_trees_find_the_nearest_entry(count, size, width):
    rng = np.random.default_rng(count)
    for spread in (3, 200):  # a small spread gives many ties and equal points
        points, entries = rng.integers(-spread, spread, (count, width)), rng.integers(-spread, spread, (size, width))
        found = nearest_entries(Boxes(points, 32), entries)
        want = np.square(points[:, None] - entries[None]).sum(axis=2).argmin(axis=1)
        assert (found.codes == want).all()
        assert (found.counts == np.bincount(want, minlength=size)).all()
        assert all((found.sums[e] == points[want == e].sum(axis=0)).all() for e in range(size))


def test_clear_groups_are_assigned_by_their_sums(monkeypatch):
    """With points far apart in groups, no point is compared on its own."""
    centres = np.array([[0, 0], [10_000, 0], [0, 10_000], [10_000, 10_000]])
    points = np.repeat(centres, 256, axis=0) + np.arange(1024)[:, None] % 5
    compared = []
    plain = np.minimum.at
    monkeypatch.setattr(vector_codes.np, "minimum", type("Counted", (), {"at": lambda *a: compared.append(a) or plain(*a), "reduceat": np.minimum.reduceat, "__call__": np.minimum})())
    found = nearest_entries(Boxes(points, 32), centres)
    assert found.counts.tolist() == [256] * 4 and not compared


def test_whole_table(spark, data_root):
    rows = [(r.vec_id, r.embedding, r.label) for r in tables.read(spark, f"{data_root}/sf0.001", "embeddings").collect()]
    got = vector_codes.embeddings_coded(spark, f"{data_root}/sf0.001").collect()
    assert sorted(map(tuple, got), key=repr) == plain_lloyd(rows)


def test_odd_vectors(spark, scratch):
    rng = np.random.default_rng(8)
    rows = [(i // 2, [float(np.float32(c)) for c in v], None if i % 3 else i % 5) for i, v in enumerate(rng.normal(size=(90, 16)).round(1))]
    rows += [(None, rows[0][1], 1), (500, None, 1), (501, [None] * 16, 1), (502, [math.nan] * 16, 1), (503, [math.inf] * 16, None), (504, [], 1)]
    spark.createDataFrame([(*r, "", "", 0) for r in rows], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    got = vector_codes.embeddings_coded(spark, scratch).collect()
    assert sorted(map(tuple, got), key=repr) == plain_lloyd(rows)


def test_few_vectors_and_none(spark, scratch):
    rows = [(3, [0.5, 1.5, -0.25], 1), (1, [0.5, 1.0, -0.25], 1)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == [(1, b"\0\0\0", 0), (3, b"\0\1\0", 0)]
    assert [b.tolist() for b in books] == [[[128], [128]], [[256], [384]], [[-64], [-64]]]
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert vector_codes.embeddings_coded(spark, scratch).collect() == []
