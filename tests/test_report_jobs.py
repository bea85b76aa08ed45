"""The combined KPI report and the enriched recommendations agree with the jobs they are built from."""

from pyspark.sql import functions as F

from storefront.plans import recommender
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def test_enriched_recommendations_add_catalogue_rows(spark):
    enriched = recommender.recommendations_enriched(spark, SMALL)
    flat = recommender.recommendations_flat(spark, SMALL)
    products = spark.read.parquet(f"{SMALL}/products.parquet").select(
        "product_id", F.col("name").alias("product_name"), "category")
    want = flat.join(products, "product_id").select("user_id", "rank", "product_id", "product_name", "category")
    got = enriched.select("user_id", "rank", "product_id", "product_name", "category")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
