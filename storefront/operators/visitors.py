"""What visitors do over time: sessions, views before a purchase, repeat purchases and group comparisons.

All functions take typed facts (see ``operators.etl``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.times import utc_date
from storefront.operators import etl

SESSION_GAP_SECONDS = 30 * 60
ROWS_PER_TASK = 2_000_000


def clicks_in_sessions(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Clicks with ``session_start``: a session has less than ``gap_seconds`` between neighbouring clicks of a visitor.

    Clicks without a visitor or a time are left out.  Clicks are put in order
    within one visitor's day only, so a crawler's history is spread over many
    tasks; a summary row per visitor and day then carries sessions across midnight.
    """
    timed = clicks.where("user_id is not null and timestamp is not null").select(
        "user_id", "product_id", "page_views", "timestamp", utc_date("timestamp").alias("day"))
    in_day = Window.partitionBy("user_id", "day").orderBy("timestamp")
    apart = lambda later, earlier: F.unix_seconds(later) - F.unix_seconds(earlier) >= gap_seconds
    opened = timed.withColumn("opens", F.when(apart(F.col("timestamp"), F.lag("timestamp").over(in_day)), F.col("timestamp")))
    days = opened.groupBy("user_id", "day").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("opens").alias("last_open"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = F.lag("last").over(by_day)
    days = days.withColumn("fresh", F.when(before.isNull() | apart(F.col("first"), before), F.col("first")))
    carried = F.last(F.coalesce("last_open", "fresh"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.select("user_id", "day", F.coalesce("fresh", carried).alias("day_start"))
    placed = opened.withColumn("open", F.max("opens").over(in_day)).join(starts, ["user_id", "day"])
    return placed.select("user_id", F.coalesce("open", "day_start").alias("session_start"), "product_id", "page_views", "timestamp")


def sessions(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session of ``clicks_in_sessions``."""
    return clicks_in_sessions(clicks, gap_seconds).groupBy("user_id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        (F.unix_seconds(F.max("timestamp")) - F.unix_seconds(F.min("timestamp"))).alias("duration_seconds"),
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.sum("page_views"), F.lit(0)).cast("long").alias("page_views"),
        F.count_distinct("product_id").alias("products"),
    )


def repeat_rates(purchases: DataFrame, catalogue: DataFrame, days: int = 30) -> DataFrame:
    """Per week of first purchase: buyers, and those who bought again at most ``days`` x 24 hours later."""
    known = etl.prepare_catalogue(catalogue).select("product_id")
    bought = purchases.where("user_id is not null and timestamp is not null").join(known, "product_id", "left_semi").select("user_id", "timestamp")
    first = bought.groupBy("user_id").agg(F.min("timestamp").alias("first"))
    later = F.unix_seconds("timestamp") - F.unix_seconds("first")
    buyers = bought.join(first, "user_id").groupBy("user_id", "first").agg(F.max((later > 0) & (later <= days * 86400)).alias("again"))
    day = utc_date("first")
    weeks = buyers.groupBy(F.date_sub(day, F.weekday(day)).alias("week_start"))
    return weeks.agg(F.count(F.lit(1)).alias("buyers"), F.count_if("again").alias("repeat_buyers")).withColumn(
        "repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def attribute_purchases(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every purchase with the buyer's last view of the product up to then and the page views so far.

    Views and purchases of one buyer and product are read in time order once,
    with a running sum, so no purchase is joined to its views.  Purchases
    without a buyer, product or time have no views.
    """
    keyed = "user_id is not null and product_id is not null"
    views = clicks.where(keyed).where("timestamp is not null").groupBy("user_id", "product_id", "timestamp").agg(F.sum("page_views").alias("views"))
    columns = ["user_id", "product_id", "price", "quantity", F.col("timestamp").alias("transaction_timestamp")]
    whole = F.expr(f"{keyed} and timestamp is not null")
    events = purchases.where(whole).withColumn("bought", F.lit(True)).unionByName(views.withColumn("bought", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "product_id").orderBy("timestamp", "bought").rowsBetween(Window.unboundedPreceding, 0)
    last_view = F.max(F.when(~F.col("bought"), F.col("timestamp"))).over(so_far)
    seen = events.withColumn("last_view", last_view).withColumn("page_views_before", F.coalesce(F.sum("views").over(so_far), F.lit(0)))
    unseen = purchases.where(~whole).select(*columns, F.lit(None).cast("timestamp").alias("last_view"), F.lit(0).cast("long").alias("page_views_before"))
    return seen.where("bought").select(*columns, "last_view", "page_views_before").unionByName(unseen)


def compare_groups(visitors: DataFrame, purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Conversion and revenue per visitor of two groups, with a 95% interval for the difference.

    ``visitors``: user_id (once each) and ``treated``, true for the treatment group.
    """
    sold = etl.enrich_transactions(purchases, catalogue)
    spent = sold.groupBy("user_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("spent"))
    each = visitors.join(spent, "user_id", "left").select("treated", F.explode(F.create_map(
        F.lit("conversion"), F.col("spent").isNotNull().cast("double"), F.lit("revenue"), F.coalesce("spent", F.lit(0.0)))).alias("metric", "value"))
    of = {name: F.when(F.col("treated") == treated, F.col("value")) for name, treated in (("control", False), ("treatment", True))}
    sums = each.groupBy("metric").agg(*(f(c).alias(f"{name}_{what}") for name, c in of.items()
                                        for what, f in (("visitors", F.count), ("mean", F.mean), ("variance", F.var_samp))))
    metrics = visitors.sparkSession.range(1).select(F.explode(F.array(F.lit("conversion"), F.lit("revenue"))).alias("metric"))  # also without visitors
    sums = metrics.join(sums, "metric", "left").fillna(0, [f"{name}_visitors" for name in of])
    wide = 1.96 * F.sqrt(F.col("control_variance") / F.col("control_visitors") + F.col("treatment_variance") / F.col("treatment_visitors"))
    difference = F.col("treatment_mean") - F.col("control_mean")
    return sums.select("metric", "control_visitors", "treatment_visitors", "control_mean", "treatment_mean", difference.alias("difference"),
                       (difference - wide).alias("ci_low"), (difference + wide).alias("ci_high"))


def distinct_events(log: DataFrame) -> DataFrame:
    """Rows that agree in all but ``received_at`` as one, with the earliest ``received_at`` and their number, ``copies``.

    A task holds all distinct rows it gets, so a log too long for the session's number of
    shuffle partitions is dealt over more of them.
    """
    same = [c for c in log.columns if c != "received_at"]
    tasks = -(-log.count() // ROWS_PER_TASK)
    if tasks > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        log = log.repartition(tasks, *same)
    return log.groupBy(*same).agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
