"""Sales and traffic reports over clicks and purchases.

Every report takes the facts in one of two forms:

* ``catalogue`` given: cleaned typed facts (``etl.clean_*``) and the raw
  catalogue.  Facts are aggregated per product before the catalogue join
  (see ``rollup``), which is what a job reading the landing tables uses;
* ``catalogue=None``: already enriched facts, e.g. the Parquet datasets the
  ETL job wrote.

Both give the same result.  Group keys compare text exactly (case and
trailing spaces distinguish; NULL is a group of its own).  Money is summed
exactly in decimal and rounded half up to cents once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.money import line_amount, rate_percent, to_cents
from storefront.functions.times import utc_date, utc_hour, utc_midnight
from storefront.operators.rollup import Measure, rollup
from storefront.operators.topk import top_k, top_k_per_group


def _ts(df: DataFrame) -> Column:
    for name in ("transaction_timestamp", "click_timestamp", "timestamp"):
        if name in df.columns:
            return F.col(name)
    raise ValueError("facts have no time column")


def _as_of_column(as_of) -> Column:
    if as_of is None:
        return F.to_date(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()))
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(str(as_of)))


def since_midnight(as_of, days: int) -> Column:
    """00:00 UTC of ``as_of`` minus ``days`` days, the lower bound of a trailing window."""
    return utc_midnight(F.date_sub(_as_of_column(as_of), int(days)))


# ---------------------------------------------------------------- purchases


def units_by_product(purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Units sold per (product_id, product_name, category)."""
    out = rollup(purchases, catalogue, None, ["product_name", "category"],
                 [Measure("total_quantity", "sum", F.col("quantity").cast("long"))], keep_product_id=True)
    return out.select("product_id", "product_name", "category", "total_quantity")


def top_products(purchases: DataFrame, catalogue: DataFrame | None = None, k: int = 5) -> DataFrame:
    """The k product groups with most units; ties by product_id, product_name, category ascending."""
    order = [F.desc_nulls_last("total_quantity"), F.asc_nulls_first("product_id"),
             F.asc_nulls_first("product_name"), F.asc_nulls_first("category")]
    return top_k(units_by_product(purchases, catalogue), order, k)


def revenue_by_day(purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Revenue per UTC day (NULL day for unparsed times), exact and rounded to cents."""
    out = rollup(purchases, catalogue, {"date": utc_date(_ts(purchases))}, [],
                 [Measure("total_revenue", "sum", line_amount())])
    return out.select("date", to_cents("total_revenue").alias("total_revenue"))


def recent_transactions(purchases: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Rows at or after 00:00 UTC of ``as_of - days``; no upper bound, NULL times dropped.

    On a dataset partitioned by its UTC ``date`` the same bound is also put on
    the partition column, so only the days in the window are read.
    """
    kept = purchases.where(_ts(purchases) >= since_midnight(as_of, days))
    if "date" in purchases.columns:
        kept = kept.where(F.col("date") >= F.date_sub(_as_of_column(as_of), int(days)))
    return kept


def daily_revenue(purchases: DataFrame, catalogue: DataFrame | None = None, as_of=None, days: int = 30) -> DataFrame:
    """Revenue per day since midnight ``days`` before ``as_of`` (default today), newest first."""
    return revenue_by_day(recent_transactions(purchases, as_of, days), catalogue).orderBy(F.desc("date"))


def revenue_by_category(purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Units and revenue per category."""
    out = rollup(purchases, catalogue, None, ["category"],
                 [Measure("total_quantity", "sum", F.col("quantity").cast("long")),
                  Measure("total_revenue", "sum", line_amount())])
    return out.select("category", "total_quantity", to_cents("total_revenue").alias("total_revenue"))


def revenue_by_category_day(purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Revenue per (UTC day, category); unparsed times form a NULL day."""
    out = rollup(purchases, catalogue, {"date": utc_date(_ts(purchases))}, ["category"],
                 [Measure("total_revenue", "sum", line_amount())])
    return out.select("date", "category", to_cents("total_revenue").alias("total_revenue"))


LEVELS = {0: "product", 1: "week", 3: "category", 7: "total"}  # by grouping id


def sales_subtotals(purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Units and revenue in total, per category, per week (from Monday, UTC) within it and per product within that.

    ``level`` tells a subtotal, whose further columns are NULL, from a category or week that is NULL itself.
    """
    day = utc_date(_ts(purchases))
    parts = rollup(purchases, catalogue, {"week_start": F.date_sub(day, F.weekday(day))}, ["category"],
                   [Measure("units", "sum", F.col("quantity").cast("long")), Measure("revenue", "sum", line_amount())], keep_product_id=True)
    level = F.get(F.array(*(F.lit(LEVELS.get(i)) for i in range(8))), F.grouping_id().cast("int"))
    sums = parts.rollup("category", "week_start", "product_id").agg(level.alias("level"), F.sum("units").alias("units"), to_cents(F.sum("revenue")).alias("revenue"))
    return sums.select("level", "category", "week_start", "product_id", "units", "revenue")


def top_products_per_category(purchases: DataFrame, catalogue: DataFrame | None = None, k: int = 3) -> DataFrame:
    """The k best sellers by units within each category, ranked 1..k."""
    units = rollup(purchases, catalogue, None, ["category", "product_name"],
                   [Measure("total_quantity", "sum", F.col("quantity").cast("long"))], keep_product_id=True)
    order = [F.desc_nulls_last("total_quantity"), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name")]
    ranked = top_k_per_group(units, ["category"], order, k, identity_cols=["product_id", "product_name"])
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "total_quantity")


def buyer_totals(purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Per known buyer: lines, units, revenue, distinct products, first and last purchase time."""
    ts = _ts(purchases)
    per_pair = rollup(
        purchases.where(F.col("user_id").isNotNull()), catalogue, {"user_id": F.col("user_id")}, [],
        [Measure("lines", "count"), Measure("units", "sum", F.col("quantity").cast("long")),
         Measure("revenue", "sum", line_amount()), Measure("first_purchase", "min", ts),
         Measure("last_purchase", "max", ts)],
        keep_product_id=True,
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        to_cents(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("products"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )


# ------------------------------------------------------------------- clicks


def views_by_category(clicks: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Page views per category (NULL when every value of the group is NULL)."""
    out = rollup(clicks, catalogue, None, ["category"],
                 [Measure("total_page_views", "sum", F.col("page_views").cast("long"))])
    return out.select("category", "total_page_views")


def top_categories(clicks: DataFrame, catalogue: DataFrame | None = None, k: int = 3) -> DataFrame:
    """The k categories with most page views; ties by category ascending, NULL totals last."""
    order = [F.desc_nulls_last("total_page_views"), F.asc_nulls_first("category")]
    return top_k(views_by_category(clicks, catalogue), order, k)


def views_by_product(clicks: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Page views per (product_id, product_name)."""
    out = rollup(clicks, catalogue, None, ["product_name"],
                 [Measure("total_views", "sum", F.col("page_views").cast("long"))], keep_product_id=True)
    return out.select("product_id", "product_name", "total_views")


def top_viewed_products(clicks: DataFrame, catalogue: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k most-viewed (product_id, product_name) groups; ties by the keys ascending."""
    order = [F.desc_nulls_last("total_views"), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name")]
    return top_k(views_by_product(clicks, catalogue), order, k)


def views_by_hour(clicks: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Clicks and page views per UTC hour of day; unparsed times left out."""
    ts = _ts(clicks)
    out = rollup(clicks.where(ts.isNotNull()), catalogue, {"hour": utc_hour(ts)}, [],
                 [Measure("clicks", "count"), Measure("page_views", "sum", F.col("page_views").cast("long"))])
    return out.select("hour", "clicks", "page_views")


# ------------------------------------------------------------- conversions


def _units_per_product(purchases: DataFrame, catalogue: DataFrame | None) -> DataFrame:
    return rollup(purchases, catalogue, None, [],
                  [Measure("total_purchases", "sum", F.col("quantity").cast("long"))], keep_product_id=True)


def conversion_rates(
    clicks: DataFrame, purchases: DataFrame, catalogue: DataFrame | None = None, k: int = 10
) -> DataFrame:
    """Units bought per 100 page views for the k most-viewed products, highest rate first.

    Only purchases of the k products are aggregated: the k ids are broadcast
    (a bounded side) into a semi join, so the purchase scan is filtered before
    any shuffle and the final left join is between two k-row tables.
    """
    top = top_viewed_products(clicks, catalogue, k)
    ids = F.broadcast(top.select("product_id"))
    bought = _units_per_product(purchases.join(ids, "product_id", "left_semi"), catalogue)
    joined = top.join(F.broadcast(bought), "product_id", "left")
    total = F.coalesce(F.col("total_purchases"), F.lit(0).cast("long"))
    return joined.select(
        "product_id", "product_name", "total_views",
        total.alias("total_purchases"),
        rate_percent(total, F.col("total_views")).alias("conversion_rate_percent"),
    ).orderBy(F.desc_nulls_last("conversion_rate_percent"), F.asc_nulls_first("product_id"),
              F.asc_nulls_first("product_name"))


def conversion_all_products(clicks: DataFrame, purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Views, units and conversion rate for every viewed product group."""
    views = views_by_product(clicks, catalogue)
    bought = _units_per_product(purchases, catalogue)
    total = F.coalesce(F.col("total_purchases"), F.lit(0).cast("long"))
    return views.join(bought, "product_id", "left").select(
        "product_id", "product_name", "total_views",
        total.alias("total_purchases"),
        rate_percent(total, F.col("total_views")).alias("conversion_rate_percent"),
    )


def conversion_by_category(clicks: DataFrame, purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Views, units and conversion rate per category present on either side."""
    views = views_by_category(clicks, catalogue).select(
        F.col("category").alias("__vc"), "total_page_views", F.lit(True).alias("__v"))
    units = rollup(purchases, catalogue, None, ["category"],
                   [Measure("total_purchases", "sum", F.col("quantity").cast("long"))]).select(
        F.col("category").alias("__uc"), "total_purchases", F.lit(True).alias("__u"))
    joined = views.join(units, F.col("__vc").eqNullSafe(F.col("__uc")), "full")
    category = F.coalesce(F.col("__vc"), F.col("__uc"))
    total_views = F.when(F.col("__v"), F.col("total_page_views")).otherwise(F.lit(0).cast("long"))
    total_purchases = F.when(F.col("__u"), F.col("total_purchases")).otherwise(F.lit(0).cast("long"))
    return joined.select(
        category.alias("category"),
        total_views.alias("total_views"),
        total_purchases.alias("total_purchases"),
        rate_percent(total_purchases, total_views).alias("conversion_rate_percent"),
    )


def daily_funnel(clicks: DataFrame, purchases: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Per UTC day: page views, units, revenue and conversion rate; unparsed times left out."""
    cts, pts = _ts(clicks), _ts(purchases)
    views = rollup(clicks.where(cts.isNotNull()), catalogue, {"date": utc_date(cts)}, [],
                   [Measure("page_views", "sum", F.col("page_views").cast("long"))]).withColumn("__v", F.lit(True))
    sales = rollup(purchases.where(pts.isNotNull()), catalogue, {"date": utc_date(pts)}, [],
                   [Measure("units", "sum", F.col("quantity").cast("long")),
                    Measure("revenue", "sum", line_amount())]).withColumn("__u", F.lit(True))
    joined = views.join(sales, "date", "full")
    page_views = F.when(F.col("__v"), F.col("page_views")).otherwise(F.lit(0).cast("long"))
    units = F.when(F.col("__u"), F.col("units")).otherwise(F.lit(0).cast("long"))
    revenue = F.when(F.col("__u"), to_cents("revenue")).otherwise(F.lit(0.0))
    return joined.select(
        "date",
        page_views.alias("page_views"),
        units.alias("units"),
        revenue.alias("revenue"),
        rate_percent(units, page_views).alias("conversion_rate_percent"),
    )
