"""Recommender pieces checked against brute force, exact round trips and planted data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefront.operators import recommend, similarity
from storefront.operators.expand import expand_counts
from storefront.operators.similarity import similar

BIG = 500_000_000_001  # a user id beyond 32 bits


def planted(spark, users=60, items=40, rank=3, seed=1, copies=False):
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(users, rank)), rng.normal(size=(items, rank))
    rows = []
    for i in range(users):
        for j in rng.choice(items, size=items // 2, replace=False):
            r = int(np.clip(np.rint(3 + u[i] @ v[j]), 1, 5))
            rows.append((BIG + i if i % 7 == 0 else i + 1, 10_000_000 + int(j), r))
    if copies:
        rows += [rows[0]] * 5
    return spark.createDataFrame(rows, "user_id long, product_id long, rating int")


def test_expand_counts_is_exact_for_heavy_counts(spark):
    df = spark.createDataFrame([("a", 5000), ("b", 1), ("c", 0), ("d", 17)], "k string, n long")
    got = expand_counts(df, "n", fanout=16, levels=3).groupBy("k").count().collect()
    assert sorted((r.k, r["count"]) for r in got) == [("a", 5000), ("b", 1), ("d", 17)]


def test_split_is_complete_disjoint_and_layout_free(spark):
    rows = planted(spark, copies=True)
    a = recommend.split(rows, 0.8, 42)
    b = recommend.split(rows.repartition(7), 0.8, 42)
    assert a.drop("is_train").exceptAll(rows).count() == 0 and rows.exceptAll(a.drop("is_train")).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("is_train").count() / a.count()
    assert 0.7 < share < 0.9


def test_split_divides_a_huge_group_of_copies(spark):
    rows = spark.range(10_000).select(F.lit(1).cast("long").alias("user_id"), F.lit(2).cast("long").alias("product_id"),
                                      F.lit(3).alias("rating"))
    got = recommend.split(rows, 0.8, 42).groupBy("is_train").count().collect()
    assert {r.is_train: r["count"] for r in got} == {True: 8000, False: 2000}


def test_dense_index_is_dense_unique_and_layout_free(spark):
    ids = spark.createDataFrame([(i * 7919 + (BIG if i % 3 else 0),) for i in range(500)] + [(None,), (5,), (5,)],
                                "user_id long")
    a = recommend.dense_index(ids, "user_id", "ix", buckets=8).collect()
    b = {r.user_id: r.ix for r in recommend.dense_index(ids.repartition(5), "user_id", "ix", buckets=8).collect()}
    assert sorted(r.ix for r in a) == list(range(len(a))) and len(a) == 501
    assert all(b[r.user_id] == r.ix for r in a)


@pytest.fixture(scope="module")
def fitted(spark):
    rows = planted(spark)
    return recommend.fit(rows, rank=3, reg_param=0.05, max_iter=15, seed=42), rows


def _factors(df):
    return {r.id: np.array(r.features, dtype=np.float64) for r in df.collect()}


def test_learns_planted_ratings_and_keeps_64_bit_ids(fitted):
    rec, rows = fitted
    scored = recommend.rmse_of(recommend.predict(rec, rows), rec.mean_rating).first()
    assert scored.rmse < scored.baseline_rmse
    users = _factors(rec.user_factors())
    assert BIG in users and all(len(v) == 3 for v in users.values())


def test_prediction_is_the_factor_dot_product(fitted):
    rec, rows = fitted
    users, items = _factors(rec.user_factors()), _factors(rec.product_factors())
    for r in recommend.predict(rec, rows).limit(50).collect():
        assert r.prediction == pytest.approx(users[r.user_id] @ items[r.product_id], rel=1e-4, abs=1e-4)


def test_recommendations_match_brute_force(fitted):
    rec, _ = fitted
    users, items = _factors(rec.user_factors()), _factors(rec.product_factors())
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    got = {r.user_id: r.recommendations for r in recommend.recommend_all(rec, 5).collect()}
    assert set(got) == set(users)
    for uid, recs in got.items():
        scores = mat @ users[uid]
        best = np.sort(scores)[::-1][:5]
        assert [x.rating for x in recs] == pytest.approx(best, rel=1e-4, abs=1e-4)
        assert len({x.product_id for x in recs}) == len(recs)


def test_unseen_recommendations_exclude_rated_products(fitted):
    rec, rows = fitted
    users, items = _factors(rec.user_factors()), _factors(rec.product_factors())
    seen = {}
    for r in rows.collect():
        seen.setdefault(r.user_id, set()).add(r.product_id)
    got = {}
    for r in recommend.recommend_unseen(rec, rows, 5, tiers=(2, 8)).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.product_id, r.rating))
    for uid, recs in got.items():
        recs.sort()
        assert all(p not in seen[uid] for _, p, _ in recs)
        cands = sorted(((users[uid] @ items[p], p) for p in items if p not in seen[uid]), key=lambda x: -x[0])[:5]
        assert [x[2] for x in recs] == pytest.approx([c[0] for c in cands], rel=1e-4, abs=1e-4)
        assert [x[0] for x in recs] == list(range(1, len(recs) + 1))


def test_similar_matches_brute_force_cosine(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(57, 4)).astype(np.float32)
    vecs[5] = 0.0
    df = spark.createDataFrame([(int(i) + 100, [float(x) for x in v]) for i, v in enumerate(vecs)],
                               "id long, features array<float>")
    got = {}
    for r in similar(df, k=6, rank=4, block_size=10).collect():
        got.setdefault(r.product_id, []).append((r.rank, r.similar_product_id, r.similarity))
    norm = np.linalg.norm(vecs.astype(np.float64), axis=1, keepdims=True)
    unit = np.divide(vecs.astype(np.float64), norm, out=np.zeros((57, 4)), where=norm > 0)
    sims = unit @ unit.T
    for i in range(57):
        want = sorted(((-round(sims[i, j], 12), j + 100) for j in range(57) if j != i))[:6]
        have = sorted(got[i + 100])
        assert [h[1] for h in have] == [w[1] for w in want]
        assert [h[2] for h in have] == pytest.approx([-w[0] for w in want], abs=1e-9)


def test_small_blocks_are_compared_in_tasks_of_their_own(spark, monkeypatch):
    tasks = []
    pairs = similarity._pairs
    monkeypatch.setattr(similarity, "_pairs", lambda blocks: tasks.append((made := pairs(blocks)).rdd.getNumPartitions()) or made)
    rows = spark.createDataFrame([(i, [float(i % 7 + 1), float(i % 5)]) for i in range(60)], "id long, features array<float>")
    assert similar(rows, k=3, rank=2, block_size=5).count() == 180
    assert tasks[0] >= 12


def test_random_split_is_complete(spark):
    rows = planted(spark)
    sides = recommend.split(rows, 0.8, 42, method="random")
    assert sides.drop("is_train").exceptAll(rows).count() == 0 and rows.exceptAll(sides.drop("is_train")).count() == 0


def test_block_count_follows_the_ratings_alone():
    assert [recommend.block_count(n) for n in (1, 200_000_000, 200_000_001, 10**11)] == [10, 10, 11, 5000]


def test_no_ratings_give_empty_results_and_null_errors(spark):
    none = spark.createDataFrame([], "user_id long, product_id long, rating double")
    rec = recommend.fit(none)
    row = recommend.rmse_of(recommend.predict(rec, none), rec.mean_rating).first()
    assert (row.scored_rows, row.rmse, row.baseline_rmse) == (0, None, None)
    assert rec.factors().count() == 0 and recommend.recommend_all(rec, 5).count() == 0


def test_views_are_weighed_as_evidence(spark):
    """The user factors solve the weighted least squares problem that the fitted product factors leave."""
    draw = np.random.default_rng(8)
    big = 2**40
    rows = [(big + u, p, int(v)) for u in range(30) for p in range(20) if (v := draw.poisson(0.6 if u % 2 == p % 2 else 0.1) * 3)]
    views = recommend.view_counts(spark.createDataFrame([(u, p, v - 1) for u, p, v in rows] + [(u, p, 1) for u, p, _ in rows] + [(None, 1, 5), (big, 19, None), (big + 1, 77, 0)],
                                                        "user_id long, product_id long, page_views int"))
    assert sorted(map(tuple, views.collect())) == sorted(rows)
    rec = recommend.fit(views, rank=4, reg_param=0.1, max_iter=10, seed=42, implicit=True)
    users, products = _factors(rec.user_factors()), _factors(rec.product_factors())
    items = sorted(products)
    y = np.array([products[i] for i in items], float)
    for user, x in users.items():
        seen = {p: v for u, p, v in rows if u == user}
        v = np.array([seen.get(i, 0) for i in items], float)
        want = np.linalg.solve(y.T @ ((1 + v)[:, None] * y) + 0.1 * len(seen) * np.eye(4), y.T @ ((1 + v) * (v > 0)))
        assert np.allclose(x, want, atol=1e-3)


def test_indexed_ratings_are_not_joined_again(spark):
    rows = spark.createDataFrame([(u, p, u + p) for u in range(1, 5) for p in range(1, 4)], "user_id long, product_id long, rating int")
    ids = recommend.IdMaps.of(rows)
    indexed = ids.to_index(rows)
    assert ids.to_index(indexed).columns == indexed.columns
    assert recommend.predict(recommend.fit(indexed, rank=2, max_iter=2, ids=ids), indexed).count() == rows.count()
