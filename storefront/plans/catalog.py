"""Catalogue maintenance jobs: merge the change feed, and enrich with the merged catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import catalog, etl
from storefront.plans import sql_parts as q
from storefront.sources import files
from storefront.sources.storage import fresh_dir
from storefront.sources.tables import read_table


def current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.apply_changes(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "catalog_changes"))


def catalog_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the change feed into the catalogue, write the result as a table and return it."""
    path = path or fresh_dir(spark, "catalogue") + "/products_current"
    merged = current_catalogue(spark, data_dir)
    files.write_parquet(merged, path)
    return files.read_parquet_dataset(spark, path, merged.schema)


_LATEST = """
SELECT product_id, op, category, name, features, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) AS r
  FROM catalog_changes WHERE op IN ('insert', 'update', 'delete')) WHERE r = 1
"""

CATALOG_UPSERT_SQL = f"""
WITH latest AS ({_LATEST})
SELECT product_id, category, name, features, CAST(NULL AS TIMESTAMP) AS updated_at
FROM products WHERE product_id NOT IN (SELECT product_id FROM latest)
UNION ALL
SELECT product_id, category, name, features, timezone('UTC', changed_at) FROM latest WHERE op IN ('insert', 'update')
"""


def enrich_with_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = etl.clean_transactions(etl.type_transactions(read_table(spark, data_dir, "purchase_log")))
    return etl.enrich_transactions(purchases, current_catalogue(spark, data_dir).drop("updated_at"))


ENRICH_WITH_CURRENT_CATALOG_SQL = f"""
WITH cur AS ({CATALOG_UPSERT_SQL})
SELECT t.user_id, t.product_id, t.price, t.quantity, t.timestamp AS transaction_timestamp,
       cur.category, cur.name AS product_name, cur.features
FROM ({q.CLEAN_TRANSACTIONS}) t JOIN cur ON t.product_id = cur.product_id
"""


def enrich_with_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with the catalogue as it was when each was made, so that later changes do not rewrite past sales."""
    purchases = etl.clean_transactions(etl.type_transactions(read_table(spark, data_dir, "purchase_log")))
    return catalog.enrich_as_of(purchases, read_table(spark, data_dir, "products"), read_table(spark, data_dir, "catalog_changes"))


ENRICH_WITH_CATALOG_HISTORY_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS n FROM ({q.CLEAN_TRANSACTIONS}) WHERE timestamp IS NOT NULL),
changes AS (SELECT *, timezone('UTC', changed_at) AS valid_from FROM catalog_changes WHERE op IN ('insert', 'update', 'delete')),
latest AS (SELECT t.n, c.* FROM t JOIN changes c ON t.product_id = c.product_id AND c.valid_from <= t.timestamp
           QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY c.valid_from DESC, c.change_id DESC) = 1)
SELECT t.user_id, t.product_id, t.price, t.quantity, t.timestamp AS transaction_timestamp,
       l.category, l.name AS product_name, l.features, l.valid_from
FROM t JOIN latest l ON t.n = l.n WHERE l.op <> 'delete'
UNION ALL
SELECT t.user_id, t.product_id, t.price, t.quantity, t.timestamp, p.category, p.name, p.features, NULL
FROM t JOIN products p ON t.product_id = p.product_id WHERE t.n NOT IN (SELECT n FROM latest)
"""
