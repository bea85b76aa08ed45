"""Recommender jobs: ratings, the reproducible split, factor fitting, scoring and recommendations.

The defaults follow the store's model: rank 10, regularisation 0.1, 10
alternating passes, seed 42, an 80/20 split, five products per user.  The
split is checkpointed once into the shared checkpoint directory, so its
training and test sides are read from the same materialised rows and a lost
executor cannot make them disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import baskets, etl, recommend
from storefront.operators.similarity import similar
from storefront.plans import sql_parts as q
from storefront.plans.reports import catalogue, cleaned_clicks, cleaned_transactions
from storefront.sources import files
from storefront.sources.storage import fresh_dir, shared_dir

RANK, REG, ITERS, SEED, K = 10, 0.1, 10, 42, 5


def rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = etl.enrich_transactions(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))
    return recommend.ratings(enriched)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_rows(spark, data_dir)


RATINGS_SQL = f"""
SELECT user_id, product_id, quantity AS rating FROM ({q.ENRICHED_TRANSACTIONS}) WHERE user_id IS NOT NULL
"""


def split_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The ratings with ``is_train``, materialised once in the shared checkpoint directory."""
    shared_dir(spark)
    return recommend.split(rating_rows(spark, data_dir), 0.8, seed).checkpoint(eager=True)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir)


def _fitted(spark: SparkSession, data_dir: str, rank: int = RANK, reg: float = REG, sides: DataFrame | None = None):
    sides = sides if sides is not None else split_rows(spark, data_dir)
    train = sides.where("is_train").drop("is_train")
    test = sides.where(~F.col("is_train")).drop("is_train")
    return recommend.fit(train, rank=rank, reg_param=reg, max_iter=ITERS, seed=SEED), train, test


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    rec, _, _ = _fitted(spark, data_dir)
    return rec.factors()


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rec, _, test = _fitted(spark, data_dir)
    return recommend.predict(rec, test)


def als_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ratings, training, test and scored rows, hold-out RMSE and the mean-predictor RMSE."""
    sides = split_rows(spark, data_dir)
    rec, train, test = _fitted(spark, data_dir, sides=sides)
    return evaluation_of(rec, sides, test)


def evaluation_of(rec, sides: DataFrame, test: DataFrame) -> DataFrame:
    """The errors of a fitted recommender on ``test``, with the row counts of the split it was fitted on."""
    counts = sides.agg(
        F.count(F.lit(1)).alias("ratings_rows"),
        F.count_if("is_train").alias("train_rows"),
        F.count_if(~F.col("is_train")).alias("test_rows"),
    )
    scores = recommend.rmse_of(recommend.predict(rec, test), rec.mean_rating)
    row = counts.first()
    return scores.select(
        F.lit(row["ratings_rows"]).cast("long").alias("ratings_rows"),
        F.lit(row["train_rows"]).cast("long").alias("train_rows"),
        F.lit(row["test_rows"]).cast("long").alias("test_rows"),
        "scored_rows", "rmse", "baseline_rmse",
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings whose user or product never appears in training."""
    sides = split_rows(spark, data_dir)
    train = sides.where("is_train")
    users = train.select("user_id").distinct().withColumn("__ku", F.lit(True))
    prods = train.select("product_id").distinct().withColumn("__kp", F.lit(True))
    test = sides.where(~F.col("is_train")).join(users, "user_id", "left").join(prods, "product_id", "left")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("__ku").isNull()).alias("cold_user_rows"),
        F.count_if(F.col("__kp").isNull()).alias("cold_product_rows"),
        F.count_if(F.col("__ku").isNotNull() & F.col("__kp").isNotNull()).alias("scored_rows"),
    )


def recommend_all(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    rec, _, _ = _fitted(spark, data_dir)
    return recommend.recommend_all(rec, k)


def recommend_users(spark: SparkSession, data_dir: str, n: int = 10, k: int = K) -> DataFrame:
    rec, _, _ = _fitted(spark, data_dir)
    return recommend.recommend_users(rec, n, k)


def recommendations_flat(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    rec, _, _ = _fitted(spark, data_dir)
    return recommend.recommend_flat(rec, k)


def recommendations_unseen(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    sides = split_rows(spark, data_dir)
    rec, _, _ = _fitted(spark, data_dir, sides=sides)
    return recommend.recommend_unseen(rec, sides, k)


def recommendations_enriched(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    rec, _, _ = _fitted(spark, data_dir)
    cat = etl.prepare_catalogue(catalogue(spark, data_dir)).select("product_id", "product_name", "category")
    return recommend.recommend_flat(rec, k).join(cat, "product_id").select(
        "user_id", "rank", "product_id", "product_name", "category", "rating")


def recommend_from_views(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Top-k products for every known visitor, learned from page views, so visitors who never bought get some too."""
    shared_dir(spark)
    views = recommend.view_counts(etl.enrich_clicks(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir))).checkpoint()
    rec = recommend.fit(views, rank=RANK, reg_param=REG, max_iter=ITERS, seed=SEED, implicit=True)
    return recommend.recommend_flat(rec, k).withColumnRenamed("rating", "score").select("user_id", "rank", "product_id", "score")


def bought_together(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """For each product the k others most often bought by the same buyer on the same day."""
    return baskets.bought_together(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir), k)


BOUGHT_TOGETHER_SQL = f"""
WITH basket AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS date, product_id FROM ({q.CLEAN_TRANSACTIONS})
                WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS baskets
          FROM basket a JOIN basket b ON a.user_id = b.user_id AND a.date = b.date AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, other_product_id) AS rank FROM pairs)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, baskets FROM ranked WHERE rank <= 5
"""


def similar_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rec, _, _ = _fitted(spark, data_dir)
    return similar(rec.product_factors(), k=k, rank=RANK)


DEFAULT_GRID = ((5, 0.1), (10, 0.1), (10, 0.5), (20, 0.1))


def als_tuning(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Validation RMSE of each (rank, reg_param) setting on one shared split; the best is flagged."""
    sides = split_rows(spark, data_dir)
    train = sides.where("is_train").drop("is_train")
    valid = sides.where(~F.col("is_train")).drop("is_train")
    ids = recommend.IdMaps.of(train)
    train, valid = ids.to_index(train).checkpoint(), ids.to_index(valid).checkpoint()  # joined once for all settings
    rows = []
    for rank, reg in grid:
        rec = recommend.fit(train, rank=int(rank), reg_param=float(reg), max_iter=ITERS, seed=SEED, ids=ids)
        r = recommend.rmse_of(recommend.predict(rec, valid), rec.mean_rating).first()
        rows.append((int(rank), float(reg), r["rmse"], int(r["scored_rows"])))
    scored = [x for x in rows if x[2] is not None]
    best = min(scored, key=lambda x: (x[2], x[0], x[1])) if scored else None
    out = [(a, b, c, d, best is not None and (a, b) == best[:2]) for a, b, c, d in rows]
    return spark.createDataFrame(
        out, "rank int, reg_param double, validation_rmse double, scored_rows bigint, is_best boolean")


def als_refit_recommend(spark: SparkSession, data_dir: str, k: int = K, path: str | None = None) -> DataFrame:
    """Refit on all ratings, write every buyer's top-k table and return it."""
    path = path or fresh_dir(spark, "recommendations") + "/top_products_per_user"
    everything = rating_rows(spark, data_dir).checkpoint(eager=True)
    rec = recommend.fit(everything, rank=RANK, reg_param=REG, max_iter=ITERS, seed=SEED)
    flat = recommend.recommend_flat(rec, k)
    files.write_parquet(flat, path)
    return files.read_parquet_dataset(spark, path, flat.schema)
