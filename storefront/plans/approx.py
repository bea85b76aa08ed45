"""Approximate-statistics jobs; their answers are checked against exact counts within stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import approx
from storefront.plans.reports import catalogue, cleaned_clicks, cleaned_transactions
from storefront.sources import files
from storefront.sources.storage import fresh_dir


def approx_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_viewers(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir))


def approx_distinct_buyers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_buyers_by_day(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


def approx_viewers_not_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, about how many visitors viewed its products and how many of them bought none, from stored sketches."""
    path = fresh_dir(spark, "category-visitors")
    files.write_parquet(approx.category_visitors(cleaned_clicks(spark, data_dir), cleaned_transactions(spark, data_dir), catalogue(spark, data_dir)), path)
    return approx.viewers_not_buying(files.read_parquet_dataset(spark, path))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.price_quantiles(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


def approx_heavy_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_viewed_products(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir))


def sampled_daily_revenue(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return approx.sampled_daily_revenue(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir),
                                        fraction, seed)
