"""Exact best matches of factor vectors."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from storefront.operators import matches


def _frame(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id int, features array<float>")


@pytest.mark.parametrize("kind", ["spread", "equal lengths", "low rank"])
def test_best_matches_are_exact_and_score_few_pairs(spark, monkeypatch, kind):
    for name, value in (("FIRST", 40), ("GROWTH", 4), ("QUERIES", 16), ("VECTORS", 32)):
        monkeypatch.setattr(matches, name, value)
    met = []
    scored = matches._scored
    monkeypatch.setattr(matches, "_scored", lambda queries, asked, vectors, count, k: met.append(asked * count) or scored(queries, asked, vectors, count, k))
    draw = np.random.default_rng(4)
    q, v = draw.normal(size=(50, 3)).astype(np.float32), draw.normal(size=(900, 3)).astype(np.float32)
    if kind == "equal lengths":
        v /= np.linalg.norm(v, axis=1, keepdims=True)
    if kind == "low rank":
        v[:, 2] = v[:, 1]
    q[7] = 0
    skip = {(i, int(j)) for i in range(0, 50, 2) for j in np.argsort(-(v @ q[i]))[:6]}
    without = spark.createDataFrame(sorted(skip), "query int, id int")
    for left_out, pairs in ((None, set()), (without, skip)):
        found = matches.best_matches(_frame(spark, q), _frame(spark, v), 5, left_out).orderBy("query", "rank").collect()
        assert [(r.query, r.rank) for r in found] == [(i, n) for i in range(50) for n in range(1, 6)]
        assert len({(r.query, r.id) for r in found} - pairs) == 250
        scores = q.astype(float) @ v.T.astype(float)
        for i, j in pairs:
            scores[i, j] = -np.inf
        assert [r.score for r in found] == pytest.approx(list(-np.sort(-scores, axis=1)[:, :5].ravel()), abs=1e-5)
        assert [r.score for r in found] == pytest.approx([scores[r.query, r.id] for r in found], abs=1e-5)
    if kind == "spread":
        assert sum(met) < 50 * 900  # for both searches together


def test_workers_need_not_have_the_package(tmp_path):
    """The picker of best entries runs where this package cannot be imported."""
    (tmp_path / "best").write_bytes(cloudpickle.dumps(matches.best_in_rows(1)))
    code = "import pickle, numpy; print(pickle.load(open('best', 'rb'))(numpy.array([[1, 3, 3]]))[1])"
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": ""}, capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "[1]"
