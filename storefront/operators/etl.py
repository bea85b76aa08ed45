"""Typing, cleaning and enrichment of the click and purchase facts.

* typing turns landing text into typed columns; a value that cannot be typed
  becomes NULL instead of failing the job;
* cleaning drops anonymous clicks and purchases without a positive
  price that is a number and a positive quantity - nothing else is removed or deduplicated;
* enrichment joins a fact to the catalogue on ``product_id``; a fact row yields
  one row per catalogue row with its id, so unknown ids vanish and re-exported
  ids multiply rows.

The catalogue is broadcast only when a measured size check allows it; beyond
that limit the join shuffles both sides and adaptive execution splits the
partition of a hot product.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.times import parse_event_time

# Catalogues whose string payload plus per-row overhead stays below this are broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def type_clicks(click_log: DataFrame) -> DataFrame:
    """Typed clicks: the event time accepts the space and the ISO 'T' layouts."""
    return click_log.select(
        F.col("user_id").try_cast("long").alias("user_id"),
        F.col("product_id").try_cast("long").alias("product_id"),
        parse_event_time("timestamp", allow_t_form=True).alias("timestamp"),
        F.col("page_views").try_cast("int").alias("page_views"),
    )


def type_transactions(purchase_log: DataFrame) -> DataFrame:
    """Typed purchases: only the space layout parses; price is kept as given (NaN included)."""
    return purchase_log.select(
        F.col("user_id").try_cast("long").alias("user_id"),
        F.col("product_id").try_cast("long").alias("product_id"),
        F.col("price").try_cast("double").alias("price"),
        F.col("quantity").try_cast("int").alias("quantity"),
        parse_event_time("timestamp", allow_t_form=False).alias("timestamp"),
    )


def known_user() -> Column:
    return F.col("user_id").isNotNull()


def valid_purchase() -> Column:
    """Positive price that is a number, and positive quantity; NULL in either fails."""
    price = F.col("price")
    return (price > 0) & ~F.isnan(price) & (F.col("quantity") > 0)


def clean_clicks(clicks: DataFrame) -> DataFrame:
    """Drop anonymous clicks, the only click cleaning rule."""
    return clicks.where(known_user())


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Keep purchases with a positive price that is a number and a positive quantity."""
    return transactions.where(valid_purchase())


_MEASURED: "weakref.WeakKeyDictionary[DataFrame, tuple[int, int]]" = weakref.WeakKeyDictionary()


def catalogue_stats(catalogue: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a catalogue: its row count and its measured size as a broadcast side.

    The size is the string bytes plus a per-row overhead.  Both come from one
    small aggregate job, remembered for as long as the same DataFrame object is
    alive, so one job's several joins measure once.
    """
    try:
        return _MEASURED[catalogue]
    except (KeyError, TypeError):
        pass
    lengths = [F.coalesce(F.octet_length(c), F.lit(0)) for c, t in catalogue.dtypes if t == "string"]
    payload = sum(lengths, F.lit(0)) if lengths else F.lit(0)
    row = catalogue.agg(F.count(F.lit(1)).alias("n"), F.sum(payload).alias("b")).first()
    rows = int(row["n"] or 0)
    stats = (rows, rows * _ROW_OVERHEAD_BYTES + int(row["b"] or 0))
    try:
        _MEASURED[catalogue] = stats
    except TypeError:
        pass
    return stats


def catalogue_bytes(catalogue: DataFrame) -> int:
    """Measured size of a catalogue as a broadcast side (see ``catalogue_stats``)."""
    return catalogue_stats(catalogue)[1]


def prepare_catalogue(catalogue: DataFrame, broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Catalogue columns as the build side of an enrichment join.

    Broadcast when its measured size is at most ``broadcast_bytes``; otherwise
    (or with ``None``) the join is left to Catalyst and adaptive execution,
    which shuffles both sides and splits a skewed product partition.
    A prepared catalogue (it has ``product_name``) is returned unchanged.
    """
    if "product_name" in catalogue.columns:
        return catalogue
    cat = catalogue.select(
        "product_id",
        "category",
        F.col("name").alias("product_name"),
        "features",
    )
    if broadcast_bytes is not None and catalogue_bytes(catalogue) <= broadcast_bytes:
        return F.broadcast(cat)
    return cat


def enrich_clicks(
    clicks: DataFrame, catalogue: DataFrame, broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Cleaned clicks joined to the catalogue (one row per catalogue match)."""
    cat = prepare_catalogue(catalogue, broadcast_bytes)
    return clicks.join(cat, "product_id", "inner").select(
        "user_id",
        "product_id",
        F.col("timestamp").alias("click_timestamp"),
        "page_views",
        "category",
        "product_name",
        "features",
    )


def enrich_transactions(
    transactions: DataFrame, catalogue: DataFrame, broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Cleaned purchases joined to the catalogue (one row per catalogue match)."""
    cat = prepare_catalogue(catalogue, broadcast_bytes)
    return transactions.join(cat, "product_id", "inner").select(
        "user_id",
        "product_id",
        "price",
        "quantity",
        F.col("timestamp").alias("transaction_timestamp"),
        "category",
        "product_name",
        "features",
    )
