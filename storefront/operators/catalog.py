"""Merging the catalogue change feed into the catalogue.

For each product id in the feed, the winning change is the one with the
latest ``changed_at``, ties going to the larger ``change_id``; landing order
is irrelevant.  The winner is found with ``max_by`` in a grouped aggregate,
which merges partial winners on the map side, so a product changed very often
does not gather its whole history in one task.  A winning ``delete`` removes
the product; ``insert`` or ``update`` gives exactly one row with the change's
values.  Products absent from the feed keep every catalogue row unchanged.
Merging the same feed again gives the same table.

``enrich_as_of`` goes back in time instead: each purchase meets the catalogue as
it was when the purchase was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.times import utc_date
from storefront.operators import etl

UPSERT_OPS = ("insert", "update")
DELETE_OP = "delete"


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per product id: (product_id, op, category, name, features, changed_at)."""
    valid = changes.where(F.col("op").isin(*UPSERT_OPS, DELETE_OP))
    win = valid.groupBy("product_id").agg(
        F.max_by(
            F.struct("op", "category", "name", "features", "changed_at"),
            F.struct("changed_at", "change_id"),
        ).alias("w")
    )
    return win.select("product_id", "w.*")


def apply_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The current catalogue: (product_id, category, name, features, updated_at).

    ``products`` may already carry ``updated_at`` (a catalogue merged before);
    unchanged rows keep it, otherwise it is NULL for them.
    """
    latest = latest_changes(changes)
    has_stamp = "updated_at" in products.columns
    unchanged = products.join(latest.select("product_id"), "product_id", "left_anti").select(
        "product_id", "category", "name", "features",
        (F.col("updated_at") if has_stamp else F.lit(None).cast("timestamp")).alias("updated_at"),
    )
    upserted = latest.where(F.col("op").isin(*UPSERT_OPS)).select(
        "product_id", "category", "name", "features", F.col("changed_at").alias("updated_at"))
    return unchanged.unionByName(upserted)


def enrich_as_of(purchases: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Typed purchases with category, product_name and features as they were at the time, and ``valid_from``.

    A change holds from its ``changed_at`` on, until the product's next one;
    before its first change, a product has its rows in ``products`` and ``valid_from``
    is NULL.  Purchases of deleted or unknown products, or without a time, give no row.

    Purchases and changes are put in order within one product's day only, so
    the best seller's history is spread over many tasks; a summary row per
    product and day then carries the last change over to later days.
    """
    version = F.struct("op", "category", F.col("name").alias("product_name"), "features", F.col("changed_at").alias("valid_from"))
    versions = changes.where(F.col("op").isin(*UPSERT_OPS, DELETE_OP)).select(
        "product_id", F.col("changed_at").alias("timestamp"), "change_id", version.alias("version"))
    bought = purchases.where("product_id is not null and timestamp is not null").select("user_id", "product_id", "price", "quantity", "timestamp")
    events = bought.withColumn("bought", F.lit(True)).unionByName(versions.withColumn("bought", F.lit(False)), allowMissingColumns=True)
    events = events.withColumn("day", utc_date("timestamp"))
    place = F.when(~F.col("bought"), F.struct("timestamp", "change_id"))
    days = events.groupBy("product_id", "day").agg(F.max_by("version", place).alias("closing"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("product_id", "day", F.last("closing", ignorenulls=True).over(earlier).alias("opening"))
    so_far = Window.partitionBy("product_id", "day").orderBy("timestamp", "bought", "change_id").rowsBetween(Window.unboundedPreceding, 0)
    latest = events.withColumn("latest", F.last("version", ignorenulls=True).over(so_far)).where("bought")
    dated = latest.join(opening, ["product_id", "day"]).withColumn("version", F.coalesce("latest", "opening"))
    sale = ["user_id", "product_id", "price", "quantity", F.col("timestamp").alias("transaction_timestamp")]
    changed = dated.where(F.col("version.op").isin(*UPSERT_OPS)).select(*sale, "version.category", "version.product_name", "version.features", "version.valid_from")
    unchanged = etl.enrich_transactions(dated.where("version is null"), products)
    return changed.unionByName(unchanged.withColumn("valid_from", F.lit(None).cast("timestamp")))
