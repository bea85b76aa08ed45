"""Data-quality jobs over the raw landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import quality
from storefront.sources import files
from storefront.sources.storage import fresh_dir
from storefront.sources.tables import read_table

_BAD_CLICK_TIME = ("NOT coalesce(regexp_full_match(timestamp, "
                   "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}'), FALSE) "
                   "OR try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL")
_BAD_PURCHASE_TIME = ("NOT coalesce(regexp_full_match(timestamp, "
                      "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), FALSE) "
                      "OR try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NULL")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(read_table(spark, data_dir, "click_log"),
                                       read_table(spark, data_dir, "purchase_log"),
                                       read_table(spark, data_dir, "products"))


DATA_QUALITY_REPORT_SQL = f"""
WITH ids AS (SELECT DISTINCT product_id FROM products),
c AS (SELECT *, product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM ids) AS unknown FROM click_log),
p AS (SELECT *, product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM ids) AS unknown FROM purchase_log),
ct AS (SELECT COUNT(*) AS n FROM click_log),
pt AS (SELECT COUNT(*) AS n FROM purchase_log),
prt AS (SELECT COUNT(*) AS n FROM products)
SELECT 'click_log' AS source, 'null_user' AS "check", (SELECT COUNT(*) FROM c WHERE user_id IS NULL) AS failing_rows, (SELECT n FROM ct) AS total_rows
UNION ALL SELECT 'click_log', 'null_product', (SELECT COUNT(*) FROM c WHERE product_id IS NULL), (SELECT n FROM ct)
UNION ALL SELECT 'click_log', 'unknown_product', (SELECT COUNT(*) FROM c WHERE unknown), (SELECT n FROM ct)
UNION ALL SELECT 'click_log', 'bad_time', (SELECT COUNT(*) FROM c WHERE {_BAD_CLICK_TIME}), (SELECT n FROM ct)
UNION ALL SELECT 'click_log', 'bad_page_views', (SELECT COUNT(*) FROM c WHERE page_views IS NULL OR page_views < 1), (SELECT n FROM ct)
UNION ALL SELECT 'click_log', 'repeat', (SELECT n FROM ct) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM click_log)), (SELECT n FROM ct)
UNION ALL SELECT 'purchase_log', 'null_user', (SELECT COUNT(*) FROM p WHERE user_id IS NULL), (SELECT n FROM pt)
UNION ALL SELECT 'purchase_log', 'null_product', (SELECT COUNT(*) FROM p WHERE product_id IS NULL), (SELECT n FROM pt)
UNION ALL SELECT 'purchase_log', 'unknown_product', (SELECT COUNT(*) FROM p WHERE unknown), (SELECT n FROM pt)
UNION ALL SELECT 'purchase_log', 'bad_time', (SELECT COUNT(*) FROM p WHERE {_BAD_PURCHASE_TIME}), (SELECT n FROM pt)
UNION ALL SELECT 'purchase_log', 'bad_price', (SELECT COUNT(*) FROM p WHERE price IS NULL OR isnan(price) OR price <= 0), (SELECT n FROM pt)
UNION ALL SELECT 'purchase_log', 'bad_quantity', (SELECT COUNT(*) FROM p WHERE quantity IS NULL OR quantity <= 0), (SELECT n FROM pt)
UNION ALL SELECT 'purchase_log', 'repeat', (SELECT n FROM pt) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_log)), (SELECT n FROM pt)
UNION ALL SELECT 'products', 'repeated_id', (SELECT COALESCE(SUM(k), 0) FROM (SELECT COUNT(*) AS k FROM products GROUP BY product_id HAVING COUNT(*) > 1)), (SELECT n FROM prt)
UNION ALL SELECT 'products', 'null_category', (SELECT COUNT(*) FROM products WHERE category IS NULL), (SELECT n FROM prt)
UNION ALL SELECT 'products', 'repeat', (SELECT n FROM prt) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)), (SELECT n FROM prt)
"""


def quarantine_rows(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every dropped raw fact row with its reason to its own table and return that table."""
    path = path or fresh_dir(spark, "quarantine") + "/quarantine"
    rows = quality.quarantine_rows(read_table(spark, data_dir, "click_log"),
                                   read_table(spark, data_dir, "purchase_log"),
                                   read_table(spark, data_dir, "products"))
    files.write_parquet(rows, path)
    return files.read_parquet_dataset(spark, path, rows.schema)


QUARANTINE_ROWS_SQL = """
WITH ids AS (SELECT DISTINCT product_id FROM products)
SELECT 'clicks' AS source,
       CASE WHEN user_id IS NULL THEN 'anonymous' ELSE 'unknown_product' END AS reason,
       user_id, product_id, timestamp, timezone('UTC', received_at) AS received_at
FROM click_log
WHERE user_id IS NULL OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM ids)
UNION ALL
SELECT 'transactions',
       CASE WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            ELSE 'unknown_product' END,
       user_id, product_id, timestamp, timezone('UTC', received_at)
FROM purchase_log
WHERE price IS NULL OR isnan(price) OR price <= 0 OR quantity IS NULL OR quantity <= 0
   OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM ids)
"""


def orphan_product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_product_refs(read_table(spark, data_dir, "click_log"),
                                       read_table(spark, data_dir, "purchase_log"),
                                       read_table(spark, data_dir, "products"))


ORPHAN_PRODUCT_REFS_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS n FROM click_log WHERE product_id IS NOT NULL GROUP BY 1),
p AS (SELECT product_id, COUNT(*) AS n FROM purchase_log WHERE product_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(c.product_id, p.product_id) AS product_id, COALESCE(c.n, 0) AS click_rows, COALESCE(p.n, 0) AS purchase_rows
FROM c FULL JOIN p ON c.product_id = p.product_id
WHERE COALESCE(c.product_id, p.product_id) NOT IN (SELECT product_id FROM products)
"""


def duplicate_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_catalog_ids(read_table(spark, data_dir, "products"))


DUPLICATE_CATALOG_IDS_SQL = """
SELECT product_id, COUNT(*) AS catalogue_rows,
       COUNT(DISTINCT (category, name, features)) AS versions
FROM products GROUP BY product_id HAVING COUNT(*) >= 2
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(read_table(spark, data_dir, "click_log"), read_table(spark, data_dir, "purchase_log"))


LATE_ARRIVALS_SQL = """
WITH c AS (
  SELECT CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ev,
         timezone('UTC', received_at) AS rc FROM click_log),
p AS (
  SELECT CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ev,
         timezone('UTC', received_at) AS rc FROM purchase_log),
u AS (SELECT 'clicks' AS source, * FROM c UNION ALL SELECT 'transactions', * FROM p)
SELECT source, CAST(ev AS DATE) AS date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(rc) - epoch_us(ev) > 86400000000) AS late_rows,
       COUNT(*) FILTER (WHERE epoch_us(rc) < epoch_us(ev)) AS early_rows,
       MAX((epoch_us(rc) - epoch_us(ev)) / 3600000000.0) AS max_delay_hours
FROM u WHERE ev IS NOT NULL GROUP BY 1, 2
"""


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_rows(read_table(spark, data_dir, "click_log"), read_table(spark, data_dir, "purchase_log"))


REPEATED_ROWS_SQL = """
SELECT 'clicks' AS source, (SELECT COUNT(*) FROM click_log) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM click_log)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, product_id, timestamp, page_views FROM click_log)) AS distinct_events
UNION ALL
SELECT 'transactions', (SELECT COUNT(*) FROM purchase_log),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_log)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, product_id, price, quantity, timestamp FROM purchase_log))
"""
