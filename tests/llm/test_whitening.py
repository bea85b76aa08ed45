"""Whitening against numpy on vectors made up for the tests."""

import numpy as np
import pytest

from storefront.llm import whitening


def whitened(spark, rows):
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, component int, n string").repartition(4)
    return whitening.whiten(df).collect()


def test_equals_numpy_and_leaves_unusable_vectors_out(spark):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(5000, 12)) @ draw.normal(size=(12, 12)) / 3).astype(np.float32)
    x[:1700] = x[0]  # a third are copies
    odd = [(None, x[1].tolist()), (7001, None), (7002, [1.0] * 11 + [None]), (7003, [float("nan")] * 12), (7004, [float("inf")] * 12), (7005, [1.0]), (7006, []), (7007, [1e12] * 12)]
    rows = whitened(spark, [(i, v.tolist()) for i, v in enumerate(x)] + odd)
    whole = np.floor(1024 * np.vstack([x, x[1:2]]).astype(float)).astype(np.int64) + 100_000
    n = len(whole)
    centred = whole - whole.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    deviations = ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert len(rows) == 8 * n and {r.vec_id for r in rows} == {None, *range(5000)}
    got = np.zeros((5000, 8))
    for r in rows:
        assert r.n == n and r.identity_error < 1e-9 and r.explained == pytest.approx(variances[-r.component] / variances.sum(), rel=1e-9)
        if r.vec_id is not None:
            got[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == deviations[r.vec_id]
    signs = np.sign((got * want[:5000]).sum(axis=0))
    assert np.abs(got * signs - want[:5000]).max() < 1e-8


def test_large_numbers_stay_exact(spark):
    x = np.array([[1e6, 1.0, -3.0], [-9e8, 2.0, 5.0], [9e8, 4.0, 0.5], [7.0, 8.0, 2.0]])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    n, sums, matrix = whitening.covariance(whitening.usable(df))
    whole = [[int(np.floor(1024 * v)) + 100_000 for v in row] for row in x]
    assert n == 4 and sums.tolist() == [sum(c) for c in zip(*whole, strict=True)]
    for i in range(3):
        for j in range(3):
            exact = sum((4 * r[i] - sums[i]) * (4 * r[j] - sums[j]) for r in whole) / 4**3
            assert matrix[i, j] == exact
    assert {r.deviation is None for r in whitening.whiten(df).where("vec_id in (1, 2)").collect()} == {True}


def test_few_or_no_vectors(spark):
    assert whitened(spark, []) == [] and whitened(spark, [(1, [1.0, 2.0])]) == [] and whitened(spark, [(1, None)]) == []
    assert {r.component for r in whitened(spark, [(1, [1.0, 2.0]), (2, [2.0, 5.0])])} == {1}
