"""Seeded synthetic catalogue, clicks and purchases, generated on the cluster.

Rows come from ``spark.range``; every value is a hash draw keyed by (seed,
column, row id) (see ``functions.draws``), so the same parameters give the
same rows on any cluster and under any partitioning, and generation scales
out with the row count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.draws import pick, uniform01, uniform_int
from storefront.functions.times import utc_text

# Category labels of the synthetic catalogue (eight).
CATEGORIES = ["Garden", "Pets", "Office", "Audio & Video", "Kitchen", "Toys", "Sports", "Books"]

# Product name stems of the synthetic catalogue (forty); a name is a stem, a space and the id.
STEMS = [
    "Desk Lamp", "Water Bottle", "Garden Hose", "Dog Leash", "Stapler", "Headphones", "Frying Pan", "Kite",
    "Yoga Block", "Notebook", "Bird Feeder", "Cat Tree", "Speaker", "Kettle", "Puzzle Box", "Tennis Balls",
    "Atlas", "Planter", "Chew Toy", "Paper Tray", "Turntable", "Cutting Board", "Train Set", "Jump Rope",
    "Cookbook", "Rake", "Fish Tank", "Label Maker", "Microphone", "Teapot", "Marbles", "Bike Bell",
    "Poetry Book", "Watering Can", "Hamster Wheel", "Desk Fan", "Radio", "Spice Rack", "Yo-Yo", "Shin Guards",
]

# Feature tags of the synthetic catalogue (ten).
FEATURES = ["recycled", "compact", "wireless", "handmade", "foldable", "washable", "solar", "organic",
            "waterproof", "lightweight"]


def _rows(spark: SparkSession, n: int, start: int = 0, partitions: int | None = None) -> DataFrame:
    return spark.range(start, start + int(n), numPartitions=partitions).withColumnRenamed("id", "row")


def products(spark: SparkSession, n: int = 200, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """One row per product id 1..n with a drawn category, name stem and feature tag."""
    rows = _rows(spark, n, 1, partitions)
    return rows.select(
        F.col("row").alias("product_id"),
        pick(CATEGORIES, seed, "products.category", "row").alias("category"),
        F.concat_ws(" ", pick(STEMS, seed, "products.name", "row"), F.col("row").cast("string")).alias("name"),
        pick(FEATURES, seed, "products.features", "row").alias("features"),
    )


def _base(as_of) -> _dt.datetime:
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return (as_of - _dt.timedelta(days=60)).replace(microsecond=0)


def _event_time(seed: int, base: _dt.datetime, table: str):
    offset = F.make_dt_interval(
        uniform_int(seed, f"{table}.day", 0, 60, "row").cast("int"),
        uniform_int(seed, f"{table}.hour", 0, 23, "row").cast("int"),
        uniform_int(seed, f"{table}.minute", 0, 59, "row").cast("int"),
    )
    return F.lit(base) + offset


def clicks(spark: SparkSession, n: int = 50_000, users: int = 1_000, products_n: int = 200, seed: int = 42,
           as_of=None, partitions: int | None = None) -> DataFrame:
    """Clicks over the 60 days before ``as_of``; 5% have no user (anonymous visitors)."""
    base = _base(as_of)
    rows = _rows(spark, n, 0, partitions)
    user = uniform_int(seed, "clicks.user", 1, users, "row")
    return rows.select(
        F.when(uniform01(seed, "clicks.anonymous", "row") < F.lit(0.05), F.lit(None).cast("long")).otherwise(user)
        .alias("user_id"),
        uniform_int(seed, "clicks.product", 1, products_n, "row").alias("product_id"),
        _event_time(seed, base, "clicks").alias("timestamp"),
        uniform_int(seed, "clicks.page_views", 1, 10, "row").cast("int").alias("page_views"),
    )


def transactions(spark: SparkSession, n: int = 10_000, users: int = 1_000, products_n: int = 200, seed: int = 42,
                 as_of=None, partitions: int | None = None) -> DataFrame:
    """Purchases over the 60 days before ``as_of``; price and quantity are each invalid 3% of the time."""
    base = _base(as_of)
    rows = _rows(spark, n, 0, partitions)
    good_price = (uniform_int(seed, "transactions.price", 500, 50_000, "row") / F.lit(100.0)).cast("double")
    bad_price = F.when(uniform01(seed, "transactions.bad_price_kind", "row") < F.lit(0.5), F.lit(0.0)).otherwise(F.lit(-1.0))
    good_qty = uniform_int(seed, "transactions.quantity", 1, 5, "row").cast("int")
    bad_qty = F.when(uniform01(seed, "transactions.bad_quantity_kind", "row") < F.lit(0.5), F.lit(0)).otherwise(F.lit(-1))
    return rows.select(
        uniform_int(seed, "transactions.user", 1, users, "row").alias("user_id"),
        uniform_int(seed, "transactions.product", 1, products_n, "row").alias("product_id"),
        F.when(uniform01(seed, "transactions.bad_price", "row") < F.lit(0.03), bad_price).otherwise(good_price).alias("price"),
        F.when(uniform01(seed, "transactions.bad_quantity", "row") < F.lit(0.03), bad_qty).otherwise(good_qty).cast("int")
        .alias("quantity"),
        _event_time(seed, base, "transactions").alias("timestamp"),
    )


def as_landing(df: DataFrame, table: str, seed: int = 42, max_delay_minutes: int = 30) -> DataFrame:
    """Render synthetic clicks or purchases in the landing tables' layout.

    The event time becomes ``yyyy-MM-dd HH:mm:ss`` text in UTC and
    ``received_at`` is the event time plus a drawn delay of up to
    ``max_delay_minutes``; ``table`` is ``click_log`` or ``purchase_log``.
    The result can be written as a landing table and run through every job.
    """
    row = F.xxhash64(*[F.col(c) for c in df.columns])
    delay = F.make_dt_interval(F.lit(0), F.lit(0), uniform_int(seed, f"{table}.delay", 0, max_delay_minutes, row)
                               .cast("int"))
    out = df.withColumn("received_at", F.col("timestamp") + delay).withColumn("timestamp", utc_text("timestamp"))
    if table == "purchase_log":
        out = out.withColumn("quantity", F.col("quantity").cast("long"))
    from storefront import schemas

    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_TABLES[table].fields])
