"""Synthetic tables sized like the landing tables they stand in for.

Each job reads one landing table only to take its size (rows, users,
products) and its latest landing time as the as-of time, then generates a
seeded synthetic table of that shape, so scale tests grow with the real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.sources import synthetic
from storefront.sources.tables import read_table


def _shape(spark: SparkSession, data_dir: str, table: str):
    raw = read_table(spark, data_dir, table)
    aggs = [F.count(F.lit(1)).alias("n")]
    if "user_id" in raw.columns:
        aggs += [F.approx_count_distinct("user_id").alias("users"), F.max("received_at").alias("as_of")]
    return raw.agg(*aggs).first()


def synthetic_products(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    n = _shape(spark, data_dir, "products")["n"]
    return synthetic.products(spark, n=max(int(n), 1), seed=seed)


def synthetic_clicks(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    s = _shape(spark, data_dir, "click_log")
    n_products = read_table(spark, data_dir, "products").count()
    return synthetic.clicks(spark, n=int(s["n"]), users=max(int(s["users"] or 1), 1),
                            products_n=max(int(n_products), 1), seed=seed, as_of=s["as_of"])


def synthetic_transactions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    s = _shape(spark, data_dir, "purchase_log")
    n_products = read_table(spark, data_dir, "products").count()
    return synthetic.transactions(spark, n=int(s["n"]), users=max(int(s["users"] or 1), 1),
                                  products_n=max(int(n_products), 1), seed=seed, as_of=s["as_of"])
