"""Shared SQL fragments (DuckDB dialect) for the reference SQL of the jobs.

They restate the typing, cleaning and enrichment rules over views named
``products``, ``click_log``, ``purchase_log`` and ``catalog_changes``.
DuckDB's ``strptime`` is lenient about padding and digit counts, so the exact
layout is checked with a regular expression first.
"""

# Typed clicks: space or 'T' layout, UTC, anything else NULL.
TYPED_CLICKS = """
SELECT user_id, product_id,
       CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS timestamp,
       page_views
FROM click_log
"""

# Typed purchases: only the space layout parses.
TYPED_TRANSACTIONS = """
SELECT user_id, product_id, price, TRY_CAST(quantity AS INTEGER) AS quantity,
       CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp
FROM purchase_log
"""

CLEAN_CLICKS = f"SELECT * FROM ({TYPED_CLICKS}) WHERE user_id IS NOT NULL"

CLEAN_TRANSACTIONS = (
    f"SELECT * FROM ({TYPED_TRANSACTIONS}) "
    "WHERE price > 0 AND NOT isnan(price) AND quantity > 0"
)

ENRICHED_CLICKS = f"""
SELECT c.user_id, c.product_id, c.timestamp AS click_timestamp, c.page_views,
       p.category, p.name AS product_name, p.features
FROM ({CLEAN_CLICKS}) c JOIN products p ON c.product_id = p.product_id
"""

ENRICHED_TRANSACTIONS = f"""
SELECT t.user_id, t.product_id, t.price, t.quantity, t.timestamp AS transaction_timestamp,
       p.category, p.name AS product_name, p.features
FROM ({CLEAN_TRANSACTIONS}) t JOIN products p ON t.product_id = p.product_id
"""

# Exact revenue: price to 4 decimals, summed, rounded half up to cents once.
REVENUE = "CAST(ROUND(SUM(TRY_CAST(price AS DECIMAL(18,4)) * quantity), 2) AS DOUBLE)"


def rate(units: str, views: str) -> str:
    """100 x units / views rounded half up to 2 decimals, in integer arithmetic; NULL unless views > 0."""
    return f"CASE WHEN {views} > 0 THEN (({units} * 20000 + {views}) // (2 * {views})) / 100.0 END"


# As-of date of the purchase reports: the UTC day of the latest landed purchase row.
PURCHASE_AS_OF = "(SELECT CAST(timezone('UTC', max(received_at)) AS DATE) FROM purchase_log)"
