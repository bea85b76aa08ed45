"""Which categories visitors look at one after another within a session."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators import etl, visitors

ANY_LENGTH = 2**31 - 1


def category_steps(clicks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per session that holds a path: ``sequence``, the sets of categories seen at each time, in order.

    Clicks without a catalogue category are left out, after they have counted for the session's gaps.
    Repeated clicks fall together, so a session has at most one set per second that it lasts.
    """
    seen = visitors.clicks_in_sessions(clicks).join(etl.prepare_catalogue(catalogue), "product_id").where("category is not null")
    at_once = seen.groupBy("user_id", "session_start", "timestamp").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    steps = at_once.groupBy("user_id", "session_start").agg(F.array_sort(F.collect_list(F.struct("timestamp", "categories"))).alias("steps"))
    return steps.where(F.size("steps") > 1).select(F.col("steps.categories").alias("sequence"))


def common_paths(clicks: DataFrame, catalogue: DataFrame, share: float = 0.01) -> DataFrame:
    """Paths of two or more categories that at least ``share`` of the sessions with any path hold.

    A session holds a path if its categories occur there in that order, each later than the one
    before; other clicks may lie between.  Returns ``path`` and ``sessions``.
    """
    steps = category_steps(clicks, catalogue).checkpoint()
    total = steps.count()
    # The search rounds the least number of sessions up from a product of fractions, so it gets a slightly smaller share.
    search = PrefixSpan(minSupport=share * (1 - 1e-9), maxPatternLength=ANY_LENGTH)
    found = search.findFrequentSequentialPatterns(steps)
    one_by_one = (F.size("sequence") > 1) & F.forall("sequence", lambda at_once: F.size(at_once) == 1)
    return found.where(one_by_one & (F.col("freq") / F.lit(max(total, 1)) >= share)).select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"))
