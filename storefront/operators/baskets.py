"""Products bought together.

A basket is the set of products that one buyer bought on one UTC day.  Each pair of products
in a basket counts once.  The pairs of a basket are listed in cells: its products are
dealt into parts of about ``PART``, and one task pairs one part with another, so the day of a
reseller who buys thousands of products is spread over as many tasks as it has cells.
Counts are summed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.times import utc_date
from storefront.operators import etl
from storefront.operators.topk import top_k_per_group

PART = 200


def baskets(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(user_id, date, product_id), once each, for typed purchases of catalogue products by known buyers at a known time."""
    known = etl.prepare_catalogue(catalogue).select("product_id")
    whole = purchases.where("user_id is not null and timestamp is not null")
    return whole.join(known, "product_id", "left_semi").select("user_id", utc_date("timestamp").alias("date"), "product_id").distinct()


def pair_counts(baskets: DataFrame, part: int = PART) -> DataFrame:
    """(product_id, other_product_id, baskets) for every pair found in a basket, the smaller id first."""
    basket = Window.partitionBy("user_id", "date")
    parts = F.ceil(F.col("size") / part).cast("int")
    dealt = (baskets.withColumn("size", F.count(F.lit(1)).over(basket)).where("size > 1")
             .withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("user_id", "date", F.col("own").alias("row"), every.alias("column"), "product_id")
    right = dealt.select("user_id", "date", every.alias("row"), F.col("own").alias("column"), F.col("product_id").alias("other_product_id"))
    pairs = left.join(right, ["user_id", "date", "row", "column"]).where("product_id < other_product_id")
    return pairs.groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("baskets"))


def bought_together(purchases: DataFrame, catalogue: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that share most baskets with it, ties to the smaller id."""
    counts = pair_counts(baskets(purchases, catalogue))
    both = F.explode(F.array(F.struct(F.col("product_id").alias("a"), F.col("other_product_id").alias("b")),
                             F.struct(F.col("other_product_id").alias("a"), F.col("product_id").alias("b"))))
    listed = counts.select(both.alias("pair"), "baskets").select(F.col("pair.a").alias("product_id"), F.col("pair.b").alias("other_product_id"), "baskets")
    ranked = top_k_per_group(listed, ["product_id"], [F.desc("baskets"), F.asc("other_product_id")], k, identity_cols=["other_product_id"])
    return ranked.select("product_id", F.col("rank").cast("int").alias("rank"), "other_product_id", "baskets")
