"""Jobs about visitors over the landing tables: sessions, attribution, repeat purchases and deduplicated logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import paths, visitors
from storefront.plans import sql_parts as q
from storefront.plans.reports import catalogue, cleaned_clicks, cleaned_transactions
from storefront.sources import files
from storefront.sources.storage import fresh_dir, shared_dir
from storefront.sources.tables import read_table


def sessionized_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known visitor's sessions, split where 30 minutes pass without a click."""
    return visitors.sessions(cleaned_clicks(spark, data_dir))


SESSIONIZED_CLICKS_SQL = f"""
WITH timed AS (SELECT * FROM ({q.CLEAN_CLICKS}) WHERE timestamp IS NOT NULL),
gaps AS (SELECT *, epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)) AS gap FROM timed),
numbered AS (SELECT *, SUM(CASE WHEN gap < 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY timestamp) AS session FROM gaps)
SELECT user_id, MIN(timestamp) AS session_start, MAX(timestamp) AS session_end,
       CAST(epoch(MAX(timestamp)) - epoch(MIN(timestamp)) AS BIGINT) AS duration_seconds, COUNT(*) AS clicks,
       CAST(COALESCE(SUM(page_views), 0) AS BIGINT) AS page_views, COUNT(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, session
"""


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category sequences that at least one in a hundred sessions follow."""
    shared_dir(spark)
    return paths.common_paths(cleaned_clicks(spark, data_dir), catalogue(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers who buy again within 30 days, per week of first purchase."""
    return visitors.repeat_rates(cleaned_transactions(spark, data_dir), catalogue(spark, data_dir))


REPEAT_PURCHASE_RATE_SQL = f"""
WITH bought AS (SELECT user_id, timestamp FROM ({q.CLEAN_TRANSACTIONS})
                WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
first AS (SELECT user_id, MIN(timestamp) AS first FROM bought GROUP BY user_id),
buyers AS (SELECT f.first, EXISTS (SELECT 1 FROM bought b WHERE b.user_id = f.user_id AND b.timestamp > f.first
                                   AND b.timestamp <= f.first + INTERVAL 720 HOUR) AS again FROM first f)
SELECT CAST(date_trunc('week', first) AS DATE) AS week_start, COUNT(*) AS buyers,
       COUNT(*) FILTER (again) AS repeat_buyers, COUNT(*) FILTER (again) / COUNT(*) AS repeat_rate
FROM buyers GROUP BY 1
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the same buyer's last view of the product and the page views before it."""
    return visitors.attribute_purchases(cleaned_transactions(spark, data_dir), cleaned_clicks(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH bought AS (SELECT *, row_number() OVER () AS n FROM ({q.CLEAN_TRANSACTIONS}))
SELECT b.user_id, b.product_id, b.price, b.quantity, b.timestamp AS transaction_timestamp,
       MAX(c.timestamp) AS last_view, CAST(COALESCE(SUM(c.page_views), 0) AS BIGINT) AS page_views_before
FROM bought b LEFT JOIN ({q.TYPED_CLICKS}) c
  ON c.user_id = b.user_id AND c.product_id = b.product_id AND c.timestamp <= b.timestamp
GROUP BY b.n, b.user_id, b.product_id, b.price, b.quantity, b.timestamp
"""


def deduplicated_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw logs with each event once, written as tables of their own and read back."""
    out = fresh_dir(spark, "deduplicated-logs")
    parts = []
    for source, name in (("clicks", "click_log"), ("transactions", "purchase_log")):
        files.write_parquet(visitors.distinct_events(read_table(spark, data_dir, name)), f"{out}/{name}")
        parts.append(files.read_parquet_dataset(spark, f"{out}/{name}").withColumn("source", F.lit(source)))
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(
        "source", "user_id", "product_id", "timestamp", "page_views", "price", "quantity", "received_at", "copies")


DEDUPLICATED_LOGS_SQL = """
SELECT 'clicks' AS source, user_id, product_id, timestamp, page_views, CAST(NULL AS DOUBLE) AS price,
       CAST(NULL AS BIGINT) AS quantity, MIN(received_at) AS received_at, COUNT(*) AS copies
FROM click_log GROUP BY user_id, product_id, timestamp, page_views
UNION ALL
SELECT 'transactions', user_id, product_id, timestamp, NULL, price, quantity, MIN(received_at), COUNT(*)
FROM purchase_log GROUP BY user_id, product_id, timestamp, price, quantity
"""
