"""Laws of the recommender jobs on the landing tables, where no SQL can state the answer."""

import math

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from storefront.operators import recommend
from storefront.plans import recommender
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def test_split_share_and_completeness(spark):
    d = data_dir("sf0.01")
    sides = recommender.train_test_split(spark, d)
    ratings = recommender.ratings(spark, d)
    n = sides.count()
    assert n >= 10_000 and n == ratings.count()
    assert abs(sides.where("is_train").count() / n - 0.8) <= 0.01
    assert sides.drop("is_train").exceptAll(ratings).count() == 0


def test_cold_start_counts_add_up(spark):
    r = recommender.cold_start_report(spark, SMALL).first()
    assert 0 <= r.cold_user_rows <= r.test_rows and 0 <= r.cold_product_rows <= r.test_rows
    ev = recommender.als_evaluation(spark, SMALL).first()
    assert ev.test_rows == r.test_rows and ev.scored_rows == r.scored_rows
    assert ev.train_rows + ev.test_rows == ev.ratings_rows
    assert ev.rmse is not None and math.isfinite(ev.rmse) and ev.rmse >= 0


def test_recommendation_lists(spark):
    flat = recommender.recommendations_flat(spark, SMALL).collect()
    per_user = {}
    for r in flat:
        per_user.setdefault(r.user_id, []).append((r.rank, r.rating, r.product_id))
    for rows in per_user.values():
        rows.sort()
        assert [x[0] for x in rows] == list(range(1, len(rows) + 1))
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))
        assert len({x[2] for x in rows}) == len(rows)
    some = recommender.recommend_users(spark, SMALL).collect()
    assert len(some) == min(10, len(per_user))
    for row in some:
        assert [x.rating for x in row.recommendations] == pytest.approx(
            [x[1] for x in sorted(per_user[row.user_id])], rel=1e-5)


def test_similar_products_laws(spark):
    rows = recommender.similar_products(spark, SMALL).collect()
    sims = {(r.product_id, r.similar_product_id): r.similarity for r in rows}
    assert all(a != b for a, b in sims)
    assert all(-1.0 - 1e-9 <= s <= 1.0 + 1e-9 for s in sims.values())
    for (a, b), s in sims.items():
        if (b, a) in sims:
            assert sims[(b, a)] == pytest.approx(s, abs=1e-9)


def test_tuning_flags_one_best(spark):
    out = recommender.als_tuning(spark, SMALL, grid=((4, 0.1), (8, 0.3))).collect()
    assert sum(r.is_best for r in out) == 1 and len({r.scored_rows for r in out}) == 1
    best = min(out, key=lambda r: (r.validation_rmse, r.rank, r.reg_param))
    assert best.is_best


def test_refit_beats_mean_on_all_ratings(spark):
    ratings = recommender.ratings(spark, SMALL)
    rec = recommend.fit(ratings, rank=10, reg_param=0.1, max_iter=10, seed=42)
    r = recommend.rmse_of(recommend.predict(rec, ratings), rec.mean_rating).first()
    assert r.rmse < r.baseline_rmse
    table = recommender.als_refit_recommend(spark, SMALL)
    users = ratings.select("user_id").distinct().count()
    assert table.select("user_id").distinct().count() == users
    assert table.groupBy("user_id").agg(F.max("rank").alias("m")).where("m != 5").count() == 0


def test_rmse_matches_regression_evaluator(spark):
    preds = spark.createDataFrame([(1, 1, 3, 2.5), (1, 2, 5, 4.0), (2, 1, 1, 2.0)],
                                  "user_id long, product_id long, rating int, prediction float")
    r = recommend.rmse_of(preds, 3.0).first()
    want = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(
        preds.withColumn("rating", F.col("rating").cast("double")))
    assert r.rmse == pytest.approx(want) and r.scored_rows == 3
    assert r.baseline_rmse == pytest.approx(math.sqrt((0 + 4 + 4) / 3))
