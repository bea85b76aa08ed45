"""Exact numbers of distinct buyers for any range of days, from a small summary of each day.

Buyers get dense numbers, so a day's buyers fit into bitmaps of 32,768 bits each.  Bitmaps of several
days merge by OR, which counts every buyer once, however the days are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.times import utc_date
from storefront.operators import etl
from storefront.operators.recommend import dense_index


def daily_buyers(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(date, bucket, buyers): the bitmaps of known buyers of catalogue products on each UTC day."""
    known = etl.prepare_catalogue(catalogue).select("product_id")
    bought = purchases.where("user_id is not null and timestamp is not null").join(known, "product_id", "left_semi")
    days = bought.select(utc_date("timestamp").alias("date"), "user_id").distinct()
    numbered = days.join(dense_index(days, "user_id", "number"), "user_id")
    place = F.col("number").cast("long")
    return numbered.groupBy("date", F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("buyers"))


def buyers_in(summary: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (first and last date, and any other columns) with ``buyers``, the distinct buyers on those days."""
    asked = ranges.columns
    days = ranges.distinct().withColumn("date", F.explode(F.sequence("first", "last")))
    merged = days.join(summary, "date", "left").groupBy(*asked, "bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))
    return merged.groupBy(*asked).agg(F.coalesce(F.sum(F.when(F.col("bucket").isNotNull(), F.bitmap_count("buyers"))), F.lit(0)).alias("buyers"))
