import math

import numpy as np
import pytest

from tillbook.llm import tables, whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string, vector string"


def check(result, rows):
    """Against numpy's covariance of the same whole numbers."""
    kept = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v in kept])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    values = values[values > 1e-12 * values.max()][:32]
    got = result.collect()
    assert len(got) == len(kept) * len(values)
    assert {r.n for r in got} == {n} and len({r.identity_error for r in got}) == 1
    assert got[0].identity_error <= 1e-6
    deviations = {i: int((np.square((x[k].astype(object) * n - sums))).sum()) for k, (i, _) in enumerate(kept)}
    assert all(r.deviation == (deviations[r.vec_id] if deviations[r.vec_id] < 2**63 else None) for r in got)
    place = {i: k for k, (i, _) in enumerate(kept)}
    white = np.zeros((n, len(values)))
    for r in got:
        white[place[r.vec_id], r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
    # Back from the components: each one, scaled again, is the data along a unit vector that the covariance only stretches.
    for k, value in enumerate(values):
        direction = centred.T @ white[:, k] / n / math.sqrt(value)
        assert np.linalg.norm(direction) == pytest.approx(1, abs=1e-8)
        assert np.allclose(covariance @ direction, value * direction, atol=1e-8 * values[0])
        assert np.allclose(centred @ direction / math.sqrt(value), white[:, k], atol=1e-6)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + 30)]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [1.0, math.nan, 1.0, 1.0, 1.0]), (904, [math.inf] * 5)]
    df = spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows + odd], SCHEMA)
    check(whitening.whitened_components(df), rows + odd)
    short = spark.createDataFrame([(999, [1.0, 2.0], 1, "x", "y")], SCHEMA)
    assert whitening.whitened_components(df.unionByName(short)).where("vec_id = 999").count() == 0


def test_large_numbers_stay_exact(spark):
    for step in (2**13, 2**17):  # squares beyond 64 bits in a batch's sum, then in a single deviation
        rows = [(i, [float(i * step), float(i % 7) * step / 64]) for i in range(50)]
        check(whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), rows)


def test_repeated_rows_and_flat_dimension(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 1.0])]
    got = whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in got) == [(0, 1, 3), (1, 1, 3), (1, 1, 3)]
    equal = spark.createDataFrame([(1, [3.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened_components(equal).collect() == []


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    full = spark.createDataFrame([(1, [1.0], 1, "", ""), (2, [2.0], 1, "", "")], SCHEMA)
    got = whitening.whitened_components(empty)
    assert got.collect() == [] and got.dtypes == whitening.whitened_components(full).dtypes


def test_whole_table(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in tables.read(spark, f"{data_root}/sf0.001", "embeddings").collect()]
    check(whitening.embeddings_whitened(spark, f"{data_root}/sf0.001"), rows)
