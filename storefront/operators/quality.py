"""Data-quality measurements of the raw landing tables.

Cleaning in the ETL is deliberately narrow, so these reports explain and
monitor what it loses: defect counts per check, the dropped rows themselves
with a reason, catalogue references that cannot resolve, repeated catalogue
ids, landing delays and repeated rows.

Most checks first collapse a table to its distinct rows with a count
(partial aggregation merges a huge group of copies on the map side), then
roll those up per product id before meeting the catalogue, so no row-level
join and no single task holds a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.times import delay_hours, parse_event_time, utc_date

_DAY_MICROS = 24 * 3600 * 1_000_000


def catalogue_ids(products: DataFrame) -> DataFrame:
    """Distinct product ids of the catalogue."""
    return products.select("product_id").where(F.col("product_id").isNotNull()).distinct()


def _stack(df: DataFrame, source: str, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return df.selectExpr(
        f"'{source}' AS source", f"stack({len(checks)}, {pairs}) AS (check, failing_rows)", "total_rows"
    ).select("source", "check", F.col("failing_rows").cast("long"), F.col("total_rows").cast("long"))


def _fact_checks(raw: DataFrame, ids: DataFrame, checks: dict[str, Column], source: str) -> DataFrame:
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    per_product = distinct_rows.groupBy("product_id").agg(
        F.sum(n).alias("__rows"),
        F.count(F.lit(1)).alias("__distinct"),
        *[F.sum(F.when(rule, n).otherwise(0)).alias(name) for name, rule in checks.items()],
    )
    known = ids.select("product_id", F.lit(True).alias("__known"))
    joined = per_product.join(known, "product_id", "left")
    unknown = F.when(F.col("product_id").isNotNull() & F.col("__known").isNull(), F.col("__rows")).otherwise(0)
    totals = joined.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("total_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in checks],
        F.coalesce(F.sum(unknown), F.lit(0)).alias("unknown_product"),
        (F.coalesce(F.sum("__rows"), F.lit(0)) - F.coalesce(F.sum("__distinct"), F.lit(0))).alias("repeat"),
    )
    order = ["null_user", "null_product", "unknown_product"] + [c for c in checks if c not in
                                                               ("null_user", "null_product")] + ["repeat"]
    return _stack(totals, source, order)


def data_quality_report(click_log: DataFrame, purchase_log: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (source, check): rows failing the check and the source's total rows."""
    ids = catalogue_ids(products)
    clicks = _fact_checks(click_log, ids, {
        "null_user": F.col("user_id").isNull(),
        "null_product": F.col("product_id").isNull(),
        "bad_time": parse_event_time("timestamp", allow_t_form=True).isNull(),
        "bad_page_views": F.coalesce(F.col("page_views") < 1, F.lit(True)),
    }, "click_log")
    price = F.col("price")
    purchases = _fact_checks(purchase_log, ids, {
        "null_user": F.col("user_id").isNull(),
        "null_product": F.col("product_id").isNull(),
        "bad_time": parse_event_time("timestamp").isNull(),
        "bad_price": F.coalesce(F.isnan(price) | (price <= 0), F.lit(True)),
        "bad_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
    }, "purchase_log")
    per_row = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = per_row.groupBy("product_id").agg(
        F.sum("__n").alias("__rows"),
        F.count(F.lit(1)).alias("__distinct"),
        F.sum(F.when(F.col("category").isNull(), F.col("__n")).otherwise(0)).alias("__null_cat"),
    )
    prod_totals = per_id.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("__rows") > 1, F.col("__rows")).otherwise(0)), F.lit(0)).alias("repeated_id"),
        F.coalesce(F.sum("__null_cat"), F.lit(0)).alias("null_category"),
        (F.coalesce(F.sum("__rows"), F.lit(0)) - F.coalesce(F.sum("__distinct"), F.lit(0))).alias("repeat"),
    )
    prods = _stack(prod_totals, "products", ["repeated_id", "null_category", "repeat"])
    return clicks.unionByName(purchases).unionByName(prods)


def quarantine_rows(click_log: DataFrame, purchase_log: DataFrame, products: DataFrame,
                    broadcast_bytes: int | None = None) -> DataFrame:
    """Every raw fact row that cleaning or enrichment drops, with the first reason that drops it."""
    from storefront.operators.etl import DEFAULT_BROADCAST_BYTES, catalogue_bytes

    limit = DEFAULT_BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    ids = catalogue_ids(products).select("product_id", F.lit(True).alias("__known"))
    if catalogue_bytes(ids) <= limit:
        ids = F.broadcast(ids)

    def flagged(raw: DataFrame) -> DataFrame:
        return raw.join(ids, "product_id", "left")

    unknown = F.col("__known").isNull()
    clicks = flagged(click_log).select(
        F.lit("clicks").alias("source"),
        F.when(F.col("user_id").isNull(), "anonymous").when(unknown, "unknown_product").alias("reason"),
        "user_id", "product_id", "timestamp", "received_at",
    )
    price, qty = F.col("price"), F.col("quantity")
    purchases = flagged(purchase_log).select(
        F.lit("transactions").alias("source"),
        F.when(F.coalesce(F.isnan(price) | (price <= 0), F.lit(True)), "bad_price")
        .when(F.coalesce(qty <= 0, F.lit(True)), "bad_quantity")
        .when(unknown, "unknown_product").alias("reason"),
        "user_id", "product_id", "timestamp", "received_at",
    )
    return clicks.unionByName(purchases).where(F.col("reason").isNotNull())


def orphan_product_refs(click_log: DataFrame, purchase_log: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids referenced by either log but absent from the catalogue, with raw rows per log."""
    c = click_log.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("click_rows"))
    p = purchase_log.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"))
    refs = c.join(p, "product_id", "full").join(catalogue_ids(products), "product_id", "left_anti")
    return refs.select(
        "product_id",
        F.coalesce("click_rows", F.lit(0)).cast("long").alias("click_rows"),
        F.coalesce("purchase_rows", F.lit(0)).cast("long").alias("purchase_rows"),
    )


def duplicate_catalog_ids(products: DataFrame) -> DataFrame:
    """Product ids with two or more catalogue rows, and how many distinct versions they have."""
    versions = products.groupBy("product_id", "category", "name", "features").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("product_id")
        .agg(F.sum("n").cast("long").alias("catalogue_rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("catalogue_rows") >= 2)
    )


def late_arrivals(click_log: DataFrame, purchase_log: DataFrame) -> DataFrame:
    """Per source and UTC event day: rows, rows landing over 24 h late, rows landing early, worst delay."""

    def measure(raw: DataFrame, source: str, allow_t: bool) -> DataFrame:
        ev = parse_event_time("timestamp", allow_t_form=allow_t)
        timed = raw.select(ev.alias("event"), "received_at").where(F.col("event").isNotNull())
        lag = F.unix_micros("received_at") - F.unix_micros("event")
        return timed.groupBy(utc_date("event").alias("date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > F.lit(_DAY_MICROS)).alias("late_rows"),
            F.count_if(lag < 0).alias("early_rows"),
            F.max(delay_hours("received_at", "event")).alias("max_delay_hours"),
        ).select(F.lit(source).alias("source"), "date", "rows", "late_rows", "early_rows", "max_delay_hours")

    return measure(click_log, "clicks", True).unionByName(measure(purchase_log, "transactions", False))


def repeated_rows(click_log: DataFrame, purchase_log: DataFrame) -> DataFrame:
    """Per log: all rows, distinct rows, and distinct events (all columns but ``received_at``)."""

    def measure(raw: DataFrame, source: str) -> DataFrame:
        rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        events = [c for c in raw.columns if c != "received_at"]
        per_event = rows.groupBy(*events).agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("m"))
        return per_event.agg(
            F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_events"),
        ).select(F.lit(source).alias("source"), "rows", "distinct_rows", "distinct_events")

    return measure(click_log, "clicks").unionByName(measure(purchase_log, "transactions"))
