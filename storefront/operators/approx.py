"""Approximate statistics with mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
use KLL sketches (``kll_sketch_agg_double``).  Both are built per product id
below the catalogue join, so a hot product is summarised on the map side, and
the per-product sketches are then merged per reporting key.  A product listed
twice in the catalogue merges its sketch twice, which weights it exactly as
the enriched rows would.

Viewers who did not buy are a set difference, which theta sketches can estimate.
Those are built per category at once, as a visitor may meet it through many products.

``heavy_viewed_products`` needs no sketch: per-product view totals are
already a small aggregate, so the threshold is applied to exact totals.
``sampled_daily_revenue`` estimates from a reproducible sample of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.draws import uniform01
from storefront.functions.money import line_amount, to_cents
from storefront.functions.times import utc_date
from storefront.operators.etl import prepare_catalogue
from storefront.operators.rollup import Measure, rollup

HLL_LG_K = 14      # relative standard error about 0.8%
THETA_LG_K = 15    # relative standard error about 0.6% of all visitors of either kind
KLL_K = 2000       # normalised rank error well under 0.5%


def _known_ids(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def distinct_viewers(clicks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimated distinct known visitors per viewed catalogue product."""
    sketches = clicks.where(F.col("user_id").isNotNull()).groupBy("product_id").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("s"))
    listed = sketches.join(_known_ids(catalogue), "product_id", "left_semi")
    return listed.select("product_id", F.hll_sketch_estimate("s").cast("long").alias("viewers"))


def distinct_buyers_by_day(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimated distinct known buyers per UTC purchase day (unparsed times left out)."""
    ts = F.col("timestamp")
    sketches = (
        purchases.where(ts.isNotNull())
        .groupBy(utc_date(ts).alias("date"), "product_id")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("s"))
    )
    listed = sketches.join(_known_ids(catalogue), "product_id", "left_semi")
    merged = listed.groupBy("date").agg(F.hll_union_agg("s", True).alias("s"))
    return merged.select("date", F.hll_sketch_estimate("s").cast("long").alias("buyers"))


def category_visitors(clicks: DataFrame, purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Theta sketches of each category's known viewers and buyers; merge them with ``theta_union_agg``.

    Categories without a viewer are left out.
    """
    cat = prepare_catalogue(catalogue).select("product_id", "category")
    seen = lambda facts, name: facts.where("user_id is not null").join(cat, "product_id").select("category", F.col("user_id").alias(name))
    both = seen(clicks, "viewer").unionByName(seen(purchases, "buyer"), allowMissingColumns=True)
    sketches = both.groupBy("category").agg(F.theta_sketch_agg("viewer", THETA_LG_K).alias("viewers"), F.theta_sketch_agg("buyer", THETA_LG_K).alias("buyers"))
    return sketches.where(F.theta_sketch_estimate("viewers") > 0)


def viewers_not_buying(sketches: DataFrame) -> DataFrame:
    """Estimated viewers per category, and how many of them bought none of its products."""
    left = F.theta_sketch_estimate(F.theta_difference("viewers", "buyers"))
    return sketches.select("category", F.theta_sketch_estimate("viewers").cast("long").alias("viewers"), left.cast("long").alias("not_buying"))


def price_quantiles(purchases: DataFrame, catalogue: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate price quantiles per category over enriched purchase lines."""
    sketches = purchases.groupBy("product_id").agg(F.kll_sketch_agg_double("price", KLL_K).alias("s"))
    cat = prepare_catalogue(catalogue).select("product_id", "category")
    merged = sketches.join(cat, "product_id").groupBy("category").agg(
        F.kll_merge_agg_double("s", KLL_K).alias("s"))
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return merged.select(
        "category", *[F.kll_sketch_get_quantile_double("s", F.lit(float(q))).alias(n) for q, n in zip(quantiles, names)]
    )


def heavy_viewed_products(clicks: DataFrame, catalogue: DataFrame | None, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of all page views, with their view totals."""
    per_product = rollup(clicks, catalogue, None, [],
                         [Measure("views", "sum", F.col("page_views").cast("long"))], keep_product_id=True)
    total = per_product.agg(F.sum("views")).scalar()
    return per_product.where(F.col("views") >= F.lit(float(share)) * total).select(
        "product_id", F.col("views").cast("long"))


def sampled_daily_revenue(purchases: DataFrame, catalogue: DataFrame, fraction: float = 0.1,
                          seed: int = 42) -> DataFrame:
    """Revenue per UTC day estimated from a sample of enriched purchase lines.

    A line is kept when a hash draw over its values falls below ``fraction``,
    so the same input and seed give the same sample on any layout; the
    sampled revenue is divided by ``fraction``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    ts = F.col("timestamp")
    keys = ["user_id", "product_id", "price", "quantity", "timestamp"]
    sample = purchases.where(ts.isNotNull() & (uniform01(seed, "sample", *keys) < F.lit(float(fraction))))
    out = rollup(sample, catalogue, {"date": utc_date(ts)}, [],
                 [Measure("sampled_lines", "count"), Measure("revenue", "sum", line_amount())])
    return out.select(
        "date",
        "sampled_lines",
        to_cents(F.col("revenue") / F.lit(float(fraction))).alias("estimated_revenue"),
        F.lit(float(fraction)).alias("fraction"),
    )
