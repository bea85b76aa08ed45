"""Streaming jobs over landing folders of click and purchase files.

Every ``start_*`` function starts one query and returns its
``StreamingQuery``.  ``trigger`` is a keyword dictionary for
``DataStreamWriter.trigger``; the default ``{"availableNow": True}``
processes everything that has landed, in batches of at most
``files_per_batch`` files, and stops - run it on a schedule, or pass
``{"processingTime": "1 minute"}`` to keep it running.

* enrichment appends to Parquet datasets through the file sink, whose
  metadata log makes the output exactly-once across restarts;
* running totals (views per category, revenue per day, units per product
  and hour) keep their state in the checkpointed state store and publish
  changed keys with ``sinks.publish_changes``; none uses a watermark, so a
  row counts however late it lands;
* top-k reports re-rank the complete (catalogue-sized) totals each batch and
  publish a snapshot;
* ``start_windowed_views`` counts views per category and hour and drops clicks
  that land after their window closed;
* ``start_view_links`` joins both logs, and forgets rows that can no longer find
  a partner;
* ``start_abandoned_views`` keeps what visitors viewed again and again without
  buying it; ``abandoned_views`` reads the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefront import schemas
from storefront.functions.money import line_amount, rate_percent, to_cents
from storefront.functions.times import utc_date
from storefront.operators import etl
from storefront.operators.topk import top_k
from storefront.streaming.sinks import current, publish_changes

DEFAULT_TRIGGER = {"availableNow": True}


def read_landing(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing under ``path`` (declared schema, no inference)."""
    r = spark.readStream.schema(schemas.RAW_TABLES[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    return r.parquet(path)


def enriched_click_stream(spark, landing, catalogue, files_per_batch=None) -> DataFrame:
    clicks = etl.clean_clicks(etl.type_clicks(read_landing(spark, landing, "click_log", files_per_batch)))
    return etl.enrich_clicks(clicks, catalogue)


def enriched_purchase_stream(spark, landing, catalogue, files_per_batch=None) -> DataFrame:
    purchases = etl.clean_transactions(
        etl.type_transactions(read_landing(spark, landing, "purchase_log", files_per_batch)))
    return etl.enrich_transactions(purchases, catalogue)


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, **sink) -> StreamingQuery:
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if "foreach_batch" in sink:
        return w.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"]).start()
    return w.outputMode("append").format("parquet").option("path", sink["path"]).start()


# ---------------------------------------------------------------- enrichment

def start_click_enrichment(spark: SparkSession, landing: str, catalogue: DataFrame, dataset: str, checkpoint: str,
                           files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append enriched clicks to the Parquet dataset at ``dataset``; late clicks are never dropped."""
    return _start(enriched_click_stream(spark, landing, catalogue, files_per_batch), "click_enrichment",
                  checkpoint, trigger, path=dataset)


def start_purchase_enrichment(spark: SparkSession, landing: str, catalogue: DataFrame, dataset: str,
                              checkpoint: str, files_per_batch: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Append cleaned, enriched purchases to the Parquet dataset at ``dataset``."""
    return _start(enriched_purchase_stream(spark, landing, catalogue, files_per_batch), "purchase_enrichment",
                  checkpoint, trigger, path=dataset)


# ------------------------------------------------------------ running totals

def start_views_by_category(spark, landing, catalogue, table, checkpoint, files_per_batch=None,
                            trigger=None) -> StreamingQuery:
    """Running page views per category; read the result with ``sinks.current(spark, table, ['category'])``."""
    totals = enriched_click_stream(spark, landing, catalogue, files_per_batch).groupBy("category").agg(
        F.sum(F.col("page_views").cast("long")).alias("total_page_views"))
    return _start(totals, "views_by_category", checkpoint, trigger, foreach_batch=publish_changes(table))


def start_daily_revenue(spark, landing, catalogue, table, checkpoint, files_per_batch=None,
                        trigger=None) -> StreamingQuery:
    """Running revenue per UTC purchase day, kept exact; late purchases update their day."""
    sales = enriched_purchase_stream(spark, landing, catalogue, files_per_batch).where(
        F.col("transaction_timestamp").isNotNull())
    totals = sales.groupBy(utc_date("transaction_timestamp").alias("date")).agg(
        F.sum(line_amount()).alias("exact_revenue"))
    publish = publish_changes(table, lambda b: b.select("date", to_cents("exact_revenue").alias("total_revenue")))
    return _start(totals, "daily_revenue", checkpoint, trigger, foreach_batch=publish)


def start_hourly_units(spark, landing, catalogue, table, checkpoint, files_per_batch=None,
                       trigger=None) -> StreamingQuery:
    """Units and lines per product in one-hour UTC event-time windows, with no lateness cutoff."""
    sales = enriched_purchase_stream(spark, landing, catalogue, files_per_batch).where(
        F.col("transaction_timestamp").isNotNull())
    totals = sales.groupBy(F.window("transaction_timestamp", "1 hour").alias("w"), "product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.count(F.lit(1)).alias("lines"))
    publish = publish_changes(table, lambda b: b.select(F.col("w.start").alias("window_start"), "product_id",
                                                          "units", "lines"))
    return _start(totals, "hourly_units", checkpoint, trigger, foreach_batch=publish)


# ---------------------------------------------------------------- rankings

def start_top_products(spark, landing, catalogue, table, checkpoint, k: int = 5, files_per_batch=None,
                       trigger=None) -> StreamingQuery:
    """After each batch, publish the current top-k product groups by units (``sinks.latest_snapshot``)."""
    totals = enriched_purchase_stream(spark, landing, catalogue, files_per_batch).groupBy(
        "product_id", "product_name", "category").agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
    order = [F.desc_nulls_last("total_quantity"), F.asc_nulls_first("product_id"),
             F.asc_nulls_first("product_name"), F.asc_nulls_first("category")]
    publish = publish_changes(table, lambda b: top_k(b, order, k))
    return _start(totals, "top_products", checkpoint, trigger, foreach_batch=publish, mode="complete")


def start_conversion_rates(spark, click_landing, purchase_landing, catalogue, table, checkpoint, k: int = 10,
                           files_per_batch=None, trigger=None) -> StreamingQuery:
    """After each batch, publish the conversion rates of the k most-viewed products.

    Both logs feed one stream: views per (product_id, product_name) and units
    per product_id are running totals in one state store, re-ranked each batch.
    """
    views = enriched_click_stream(spark, click_landing, catalogue, files_per_batch).select(
        F.lit("view").alias("kind"), "product_id", "product_name", F.col("page_views").cast("long").alias("amount"))
    buys = enriched_purchase_stream(spark, purchase_landing, catalogue, files_per_batch).select(
        F.lit("buy").alias("kind"), "product_id", F.lit(None).cast("string").alias("product_name"),
        F.col("quantity").cast("long").alias("amount"))
    totals = views.unionByName(buys).groupBy("kind", "product_id", "product_name").agg(
        F.sum("amount").alias("total"))

    def rank(batch: DataFrame) -> DataFrame:
        order = [F.desc_nulls_last("total_views"), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name")]
        top = top_k(batch.where(F.col("kind") == "view").select(
            "product_id", "product_name", F.col("total").alias("total_views")), order, k)
        top_ids = F.broadcast(top.select("product_id"))
        bought = batch.where(F.col("kind") == "buy").join(top_ids, "product_id", "left_semi").groupBy(
            "product_id").agg(F.sum("total").alias("units"))
        units = F.coalesce(F.col("units"), F.lit(0).cast("long"))
        return top.join(F.broadcast(bought), "product_id", "left").select(
            "product_id", "product_name", "total_views", units.alias("total_purchases"),
            rate_percent(units, F.col("total_views")).alias("conversion_rate_percent"))

    return _start(totals, "conversion_rates", checkpoint, trigger, foreach_batch=publish_changes(table, rank),
                  mode="complete")


# ------------------------------------------------------------ event windows

def start_windowed_views(spark, landing, catalogue, dataset, checkpoint, window: str = "1 hour",
                         lateness: str = "6 hours", files_per_batch=None, trigger=None) -> StreamingQuery:
    """Views and clicks per category and event-time window, appended once a window closes.

    Clicks whose event time is older than the watermark (latest event time
    seen minus ``lateness``) when they land are dropped; unparsed times are
    left out.
    """
    clicks = enriched_click_stream(spark, landing, catalogue, files_per_batch).where(
        F.col("click_timestamp").isNotNull())
    counts = (
        clicks.withWatermark("click_timestamp", lateness)
        .groupBy(F.window("click_timestamp", window).alias("w"), "category")
        .agg(F.sum(F.col("page_views").cast("long")).alias("page_views"), F.count(F.lit(1)).alias("clicks"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category",
                "page_views", "clicks")
    )
    return _start(counts, "windowed_views", checkpoint, trigger, path=dataset)


# -------------------------------------------------------- views and purchases

def _views(spark, landing, files_per_batch) -> DataFrame:
    clicks = etl.type_clicks(read_landing(spark, landing, "click_log", files_per_batch))
    return clicks.where("user_id is not null and product_id is not null and timestamp is not null")


def _purchases(spark, landing, files_per_batch) -> DataFrame:
    purchases = etl.clean_transactions(etl.type_transactions(read_landing(spark, landing, "purchase_log", files_per_batch)))
    return purchases.where("user_id is not null and product_id is not null and timestamp is not null")


def start_view_links(spark, click_landing, purchase_landing, dataset, checkpoint, within: str = "24 hours",
                     lateness: str = "14 days", files_per_batch=None, trigger=None) -> StreamingQuery:
    """Append each purchase with each view of the product by the same visitor at most ``within`` before it.

    Rows up to ``lateness`` behind the latest event time find all their partners.  The state keeps a
    view until no purchase on time can follow it in the range, and a purchase until no view on time can precede it.
    """
    views = _views(spark, click_landing, files_per_batch).select(
        "user_id", "product_id", F.col("timestamp").alias("click_timestamp"), "page_views").withWatermark("click_timestamp", lateness)
    bought = _purchases(spark, purchase_landing, files_per_batch).select(
        F.col("user_id").alias("buyer"), F.col("product_id").alias("bought"), F.col("timestamp").alias("transaction_timestamp"),
        "price", "quantity").withWatermark("transaction_timestamp", lateness)
    links = views.join(bought, F.expr(f"""user_id = buyer and product_id = bought and transaction_timestamp >= click_timestamp
                                          and transaction_timestamp <= click_timestamp + interval {within}"""))
    return _start(links.drop("buyer", "bought"), "view_links", checkpoint, trigger, path=dataset)


def start_abandoned_views(spark, click_landing, purchase_landing, table, checkpoint, least: int = 3, files_per_batch=None,
                          trigger=None) -> StreamingQuery:
    """Keep, per visitor and product, the days with ``least`` or more views and no purchase until a day after the last.

    The state holds the distinct times of views and purchases, as a purchase may land however late
    and withdraw a row.  Read the report with ``abandoned_views``.
    """
    time = F.col("timestamp")
    nothing = F.lit(None).cast("timestamp")
    events = _views(spark, click_landing, files_per_batch).select("user_id", "product_id", time.alias("viewed"), nothing.alias("bought")).unionByName(
        _purchases(spark, purchase_landing, files_per_batch).select("user_id", "product_id", nothing.alias("viewed"), time.alias("bought")))
    times = events.groupBy("user_id", "product_id").agg(F.collect_set("viewed").alias("viewed"), F.collect_set("bought").alias("bought"))

    def abandoned(batch: DataFrame) -> DataFrame:
        def day(date):
            views = F.filter("viewed", lambda t: utc_date(t) == date)
            return F.struct(date.alias("date"), F.array_min(views).alias("first_view"), F.array_max(views).alias("last_view"), F.size(views).cast("long").alias("views"))

        unsold = lambda d: (d["views"] >= least) & ~F.exists("bought", lambda t: (t >= d["first_view"]) & (t <= d["last_view"] + F.expr("interval 24 hours")))
        days = F.transform(F.array_distinct(F.transform("viewed", utc_date)), day)
        # A pair with fewer views was never reported, so there is nothing to withdraw.
        return batch.where(F.size("viewed") >= least).select("user_id", "product_id", F.filter(days, unsold).alias("days"))

    return _start(times, "abandoned_views", checkpoint, trigger, foreach_batch=publish_changes(table, abandoned))


def abandoned_views(spark: SparkSession, table: str, as_of=None, compacted: str | None = None) -> DataFrame:
    """The report of ``start_abandoned_views`` as it stands, one row per visitor, product and day.

    With ``as_of``, a time, only rows whose 24 hours after the last view have passed by then.
    """
    rows = current(spark, table, ["user_id", "product_id"], compacted).select("user_id", "product_id", F.inline("days"))
    return rows if as_of is None else rows.where(F.col("last_view") + F.expr("interval 24 hours") < F.lit(as_of))
