"""Report jobs over the landing tables: best sellers, revenue, traffic and conversion.

Each job reads the raw tables under ``data_dir``, types and cleans the facts,
and aggregates them below the catalogue join (see ``operators.rollup``).  The
purchase reports that look back from an as-of date default it to the UTC day
of the latest landed purchase row, i.e. the day the data is current to.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.times import utc_date
from storefront.operators import activity, etl, reports
from storefront.plans import sql_parts as q
from storefront.sources import files
from storefront.sources.storage import fresh_dir
from storefront.sources.tables import read_table


def cleaned_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.clean_clicks(etl.type_clicks(read_table(spark, data_dir, "click_log")))


def cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.clean_transactions(etl.type_transactions(read_table(spark, data_dir, "purchase_log")))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def purchase_as_of(spark: SparkSession, data_dir: str) -> _dt.date | None:
    """UTC day of the latest landed purchase row (one small aggregate over one column)."""
    return read_table(spark, data_dir, "purchase_log").select(utc_date(F.max("received_at"))).first()[0]


# -------------------------------------------------------------- purchases

def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.units_by_product(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


UNITS_BY_PRODUCT_SQL = f"""
SELECT product_id, product_name, category, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY product_id, product_name, category
"""


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_products(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir), k)


TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({UNITS_BY_PRODUCT_SQL})
ORDER BY total_quantity DESC, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 5
"""


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_day(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


REVENUE_BY_DAY_SQL = f"""
SELECT CAST(transaction_timestamp AS DATE) AS date, {q.REVENUE} AS total_revenue
FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY 1
"""


def recent_transactions(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    as_of = as_of or purchase_as_of(spark, data_dir)
    enriched = etl.enrich_transactions(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))
    return reports.recent_transactions(enriched, as_of, days)


RECENT_TRANSACTIONS_SQL = f"""
SELECT * FROM ({q.ENRICHED_TRANSACTIONS})
WHERE transaction_timestamp >= CAST({q.PURCHASE_AS_OF} - INTERVAL 30 DAY AS TIMESTAMP)
"""


def daily_revenue(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    as_of = as_of or purchase_as_of(spark, data_dir)
    return reports.daily_revenue(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir), as_of, days)


DAILY_REVENUE_SQL = f"""
SELECT CAST(transaction_timestamp AS DATE) AS date, {q.REVENUE} AS total_revenue
FROM ({q.ENRICHED_TRANSACTIONS})
WHERE transaction_timestamp >= CAST({q.PURCHASE_AS_OF} - INTERVAL 30 DAY AS TIMESTAMP)
GROUP BY 1 ORDER BY 1 DESC
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_category(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(SUM(quantity) AS BIGINT) AS total_quantity, {q.REVENUE} AS total_revenue
FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY category
"""


def revenue_by_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_category_day(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


REVENUE_BY_CATEGORY_DAY_SQL = f"""
SELECT CAST(transaction_timestamp AS DATE) AS date, category, {q.REVENUE} AS total_revenue
FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY 1, 2
"""


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.top_products_per_category(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir), k)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, total_quantity FROM (
  SELECT category, product_id, product_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
         row_number() OVER (PARTITION BY category ORDER BY SUM(quantity) DESC,
                            product_id ASC NULLS FIRST, product_name ASC NULLS FIRST) AS rank
  FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY category, product_id, product_name
) WHERE rank <= 3
"""


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales report with subtotals by category, week and product."""
    return reports.sales_subtotals(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


_WEEKLY = f"SELECT *, CAST(date_trunc('week', transaction_timestamp) AS DATE) AS week_start FROM ({q.ENRICHED_TRANSACTIONS})"

SALES_SUBTOTALS_SQL = f"""
SELECT CASE GROUPING_ID(category, week_start, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'week' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category, week_start, product_id, CAST(SUM(quantity) AS BIGINT) AS units, {q.REVENUE} AS revenue
FROM ({_WEEKLY}) GROUP BY ROLLUP (category, week_start, product_id)
"""


def active_buyers(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct buyers in the last 1, 7 and 30 days at each date with a purchase, answered from stored daily summaries."""
    path = fresh_dir(spark, "daily-buyers")
    files.write_parquet(activity.daily_buyers(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir)), path)
    summary = files.read_parquet_dataset(spark, path)
    ends = summary.select(F.col("date").alias("last"), F.explode(F.array(*map(F.lit, days))).alias("days"))
    asked = ends.select(F.date_sub("last", F.col("days") - 1).alias("first"), "last", "days")
    return activity.buyers_in(summary, asked).select(F.col("last").alias("date"), "days", "buyers")


ACTIVE_BUYERS_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS date FROM ({q.CLEAN_TRANSACTIONS})
                WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
asked AS (SELECT DISTINCT date, unnest([1, 7, 30]) AS days FROM bought)
SELECT a.date, a.days, COUNT(DISTINCT b.user_id) AS buyers
FROM asked a JOIN bought b ON b.date <= a.date AND b.date > a.date - a.days GROUP BY 1, 2
"""


def buyer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_totals(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


BUYER_TOTALS_SQL = f"""
SELECT user_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, {q.REVENUE} AS revenue,
       COUNT(DISTINCT product_id) AS products,
       MIN(transaction_timestamp) AS first_purchase, MAX(transaction_timestamp) AS last_purchase
FROM ({q.ENRICHED_TRANSACTIONS}) WHERE user_id IS NOT NULL GROUP BY user_id
"""


# ----------------------------------------------------------------- clicks

def views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.views_by_category(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir))


VIEWS_BY_CATEGORY_SQL = f"""
SELECT category, CAST(SUM(page_views) AS BIGINT) AS total_page_views
FROM ({q.ENRICHED_CLICKS}) GROUP BY category
"""


def top_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.top_categories(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir), k)


TOP_CATEGORIES_SQL = f"""
SELECT * FROM ({VIEWS_BY_CATEGORY_SQL})
ORDER BY total_page_views DESC NULLS LAST, category ASC NULLS FIRST LIMIT 3
"""


def views_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.views_by_product(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir))


VIEWS_BY_PRODUCT_SQL = f"""
SELECT product_id, product_name, CAST(SUM(page_views) AS BIGINT) AS total_views
FROM ({q.ENRICHED_CLICKS}) GROUP BY product_id, product_name
"""


def top_viewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_viewed_products(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir), k)


TOP_VIEWED_PRODUCTS_SQL = f"""
SELECT * FROM ({VIEWS_BY_PRODUCT_SQL})
ORDER BY total_views DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 10
"""


def views_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.views_by_hour(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir))


VIEWS_BY_HOUR_SQL = f"""
SELECT CAST(hour(click_timestamp) AS INTEGER) AS hour, COUNT(*) AS clicks,
       CAST(SUM(page_views) AS BIGINT) AS page_views
FROM ({q.ENRICHED_CLICKS}) WHERE click_timestamp IS NOT NULL GROUP BY 1
"""


# ------------------------------------------------------------ conversions

def conversion_rates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.conversion_rates(
        cleaned_clicks(spark, data_dir), cleaned_transactions(spark, data_dir), catalogue(spark, data_dir), k
    )


CONVERSION_RATES_SQL = f"""
WITH top AS ({TOP_VIEWED_PRODUCTS_SQL}),
bought AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY 1)
SELECT top.product_id, top.product_name, top.total_views,
       COALESCE(bought.units, 0) AS total_purchases,
       {q.rate('COALESCE(bought.units, 0)', 'top.total_views')} AS conversion_rate_percent
FROM top LEFT JOIN bought ON top.product_id = bought.product_id
ORDER BY conversion_rate_percent DESC NULLS LAST, top.product_id, top.product_name
"""


def conversion_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_all_products(
        cleaned_clicks(spark, data_dir), cleaned_transactions(spark, data_dir), catalogue(spark, data_dir)
    )


CONVERSION_ALL_PRODUCTS_SQL = f"""
WITH v AS ({VIEWS_BY_PRODUCT_SQL}),
bought AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY 1)
SELECT v.product_id, v.product_name, v.total_views,
       COALESCE(bought.units, 0) AS total_purchases,
       {q.rate('COALESCE(bought.units, 0)', 'v.total_views')} AS conversion_rate_percent
FROM v LEFT JOIN bought ON v.product_id = bought.product_id
"""


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_by_category(
        cleaned_clicks(spark, data_dir), cleaned_transactions(spark, data_dir), catalogue(spark, data_dir)
    )


CONVERSION_BY_CATEGORY_SQL = f"""
WITH v AS (SELECT category, CAST(SUM(page_views) AS BIGINT) AS views, TRUE AS present
           FROM ({q.ENRICHED_CLICKS}) GROUP BY category),
u AS (SELECT category, CAST(SUM(quantity) AS BIGINT) AS units, TRUE AS present
      FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY category),
j AS (SELECT COALESCE(v.category, u.category) AS category,
             CASE WHEN v.present THEN v.views ELSE 0 END AS total_views,
             CASE WHEN u.present THEN u.units ELSE 0 END AS total_purchases
      FROM v FULL JOIN u ON v.category IS NOT DISTINCT FROM u.category)
SELECT category, total_views, total_purchases, {q.rate('total_purchases', 'total_views')} AS conversion_rate_percent
FROM j
"""


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_funnel(
        cleaned_clicks(spark, data_dir), cleaned_transactions(spark, data_dir), catalogue(spark, data_dir)
    )


DAILY_FUNNEL_SQL = f"""
WITH v AS (SELECT CAST(click_timestamp AS DATE) AS date, CAST(SUM(page_views) AS BIGINT) AS views, TRUE AS present
           FROM ({q.ENRICHED_CLICKS}) WHERE click_timestamp IS NOT NULL GROUP BY 1),
u AS (SELECT CAST(transaction_timestamp AS DATE) AS date, CAST(SUM(quantity) AS BIGINT) AS units,
             {q.REVENUE} AS revenue, TRUE AS present
      FROM ({q.ENRICHED_TRANSACTIONS}) WHERE transaction_timestamp IS NOT NULL GROUP BY 1),
j AS (SELECT COALESCE(v.date, u.date) AS date,
             CASE WHEN v.present THEN v.views ELSE 0 END AS page_views,
             CASE WHEN u.present THEN u.units ELSE 0 END AS units,
             CASE WHEN u.present THEN u.revenue ELSE 0.0 END AS revenue
      FROM v FULL JOIN u ON v.date = u.date)
SELECT date, page_views, units, revenue, {q.rate('units', 'page_views')} AS conversion_rate_percent FROM j
"""
