"""Declared schemas of every relation the jobs read or produce.

Raw landing tables are read with these schemas instead of inferring them, so a
changed landing file fails loudly instead of silently retyping a column.  Ids
are 64-bit everywhere.
"""

from pyspark.sql import types as T

# Raw landing tables, as delivered.
PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("features", T.StringType()),
])

CLICK_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("page_views", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

PURCHASE_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CATALOG_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("features", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

RAW_TABLES = {
    "products": PRODUCTS,
    "click_log": CLICK_LOG,
    "purchase_log": PURCHASE_LOG,
    "catalog_changes": CATALOG_CHANGES,
}

# Typed facts.
CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("page_views", T.IntegerType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Enriched facts: typed, cleaned and joined with the catalogue.
CLICKS_ENRICHED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("click_timestamp", T.TimestampType()),
    T.StructField("page_views", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("features", T.StringType()),
])

TRANSACTIONS_ENRICHED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("transaction_timestamp", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("features", T.StringType()),
])

ENRICHED = {
    "clicks_enriched": CLICKS_ENRICHED,
    "transactions_enriched": TRANSACTIONS_ENRICHED,
}


def same_columns(actual: T.StructType, expected: T.StructType) -> bool:
    """True when names and data types agree position by position (nullability ignored)."""
    a = [(f.name, f.dataType) for f in actual.fields]
    e = [(f.name, f.dataType) for f in expected.fields]
    return a == e
