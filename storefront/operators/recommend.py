"""The product recommender: matrix factorisation with MLlib ALS, from purchases or from views.

* ``ratings``: one (user, product, quantity) row per enriched purchase by a
  known buyer; repeat purchases stay separate ratings.
* ``split``: about 80/20 training and test rows, the same for the same seed
  on any layout (see ``split`` for how copies of a rating are handled).
* ``IdMaps``: ALS takes 32-bit ids and user ids here exceed 32 bits, so both
  sides get dense integer indices, assigned by a deterministic distributed
  rank (hash bucket, then position within the bucket) rather than one global
  window.
* ``fit`` / ``predict`` / ``evaluate``: MLlib ALS with weighted-lambda
  regularisation, cold-start rows dropped, RMSE against a mean predictor.
* ``view_counts``: how often each visitor viewed each product, evidence for
  visitors who never bought (fit with ``implicit=True``).
* ``recommend_*``: top-k products by factor dot product (see ``matches``), mapped
  back to the 64-bit ids; ``recommend_unseen`` excludes products a user already rated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.functions.draws import uniform01
from storefront.operators.expand import expand_counts
from storefront.operators.matches import best_matches
from storefront.sources.storage import shared_dir

USER, ITEM = "__u", "__i"
MAX_INDEX = 2**31 - 1
LEAST_BLOCKS = 10
RATINGS_PER_BLOCK = 20_000_000


# ------------------------------------------------------------------ ratings

def ratings(enriched_purchases: DataFrame) -> DataFrame:
    """(user_id bigint, product_id bigint, rating int) for every enriched purchase with a known buyer."""
    return enriched_purchases.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("long"), F.col("product_id").cast("long"), F.col("quantity").cast("int").alias("rating"))


def view_counts(enriched_clicks: DataFrame) -> DataFrame:
    """(user_id, product_id, rating) with the page views of every pair that has any."""
    views = enriched_clicks.where(F.col("user_id").isNotNull()).groupBy("user_id", "product_id")
    return views.agg(F.sum(F.col("page_views").cast("long")).alias("rating")).where("rating > 0")


def split(rating_rows: DataFrame, train_weight: float = 0.8, seed: int = 42, method: str = "hash") -> DataFrame:
    """Every rating row once, with ``is_train``; about ``train_weight`` of rows train.

    ``method="random"`` uses Spark's ``randomSplit`` instead: one pass and no
    shuffle, but the assignment then depends on how the rows are partitioned.
    The default ``"hash"`` method is described below.

    Identical rows cannot be told apart, so each distinct rating row is
    counted (``n`` copies) and ``floor(train_weight * n + u)`` of its copies
    train, where ``u`` is a uniform draw keyed by (seed, row).  A single row
    trains with probability ``train_weight``; copies of a repeated purchase
    fall on both sides in the right proportion; and the assignment depends
    only on the data and the seed, never on partitioning or retries.  The
    copies are then listed again with ``expand_counts``.
    """
    cols = rating_rows.columns
    if method == "random":
        train, test = rating_rows.randomSplit([train_weight, 1.0 - train_weight], seed)
        return train.withColumn("is_train", F.lit(True)).unionByName(test.withColumn("is_train", F.lit(False)))
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    counted = rating_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    u = uniform01(seed, "split", *cols)
    n_train = F.floor(F.lit(float(train_weight)) * F.col("__n") + u).cast("long")
    sides = counted.select(*cols, n_train.alias("__t"), "__n").select(
        *cols, F.explode(F.array(
            F.struct(F.lit(True).alias("is_train"), F.col("__t").alias("__c")),
            F.struct(F.lit(False).alias("is_train"), (F.col("__n") - F.col("__t")).alias("__c")),
        )).alias("__s"))
    sides = sides.select(*cols, "__s.is_train", "__s.__c").where(F.col("__c") > 0)
    return expand_counts(sides, "__c")


# ------------------------------------------------------------------ id maps

def dense_index(ids: DataFrame, id_col: str, index_col: str, buckets: int | None = None) -> DataFrame:
    """Distinct ``id_col`` values with a dense 0-based ``index_col`` (int).

    Ids are hashed into ``buckets`` (default: the session's shuffle partition
    count, at least 64); each bucket ranks its own ids in its own task and the
    buckets' sizes give their offsets.  Only the per-bucket counts (one row per
    bucket) pass through a single task, and the result does not depend on how
    the input is partitioned.
    """
    if buckets is None:
        buckets = max(64, int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    b = distinct.withColumn("__b", F.pmod(F.xxhash64(id_col), F.lit(int(buckets))).cast("int"))
    ranked = b.withColumn("__pos", F.row_number().over(Window.partitionBy("__b").orderBy(id_col)) - 1)
    sizes = b.groupBy("__b").agg(F.count(F.lit(1)).alias("__size"))
    # One array of (bucket, size) pairs, one entry per bucket; each bucket's offset is the sum of the sizes before it.
    packed = sizes.agg(F.array_sort(F.collect_list(F.struct("__b", "__size"))).alias("__a"))
    prefix = F.transform("__a", lambda e, i: F.struct(
        e.getField("__b").alias("__b"),
        F.aggregate(F.slice("__a", 1, i), F.lit(0).cast("long"), lambda acc, x: acc + x.getField("__size"))
        .alias("__off")))
    offsets = packed.select(F.explode(prefix).alias("__o")).select("__o.__b", "__o.__off")
    out = ranked.join(F.broadcast(offsets), "__b").select(
        id_col, (F.col("__off") + F.col("__pos")).alias("__idx"))
    return out.select(
        id_col,
        F.when(F.col("__idx") <= MAX_INDEX, F.col("__idx").cast("int"))
        .otherwise(F.raise_error(F.lit("more distinct ids than a 32-bit index holds"))).alias(index_col),
    )


@dataclass
class IdMaps:
    """Dense indices for the users and products of a training set."""

    users: DataFrame      # user_id bigint, __u int
    products: DataFrame   # product_id bigint, __i int

    @classmethod
    def of(cls, training: DataFrame, buckets: int | None = None) -> "IdMaps":
        shared_dir(training.sparkSession)
        users = dense_index(training, "user_id", USER, buckets).checkpoint()
        products = dense_index(training, "product_id", ITEM, buckets).checkpoint()
        return cls(users, products)

    def to_index(self, rows: DataFrame) -> DataFrame:
        """Rows whose user and product both have an index, with ``__u`` and ``__i`` added (rows that have them stay as they are)."""
        if {USER, ITEM} <= set(rows.columns):
            return rows
        return rows.join(self.users, "user_id").join(self.products, "product_id")


# --------------------------------------------------------------------- model

class NoModel:
    """What a model fitted on no ratings would give: no factors, predictions or recommendations."""

    def __init__(self, spark: SparkSession):
        self.userFactors = self.itemFactors = spark.createDataFrame([], "id int, features array<float>")

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", F.lit(None).cast("float")).limit(0)


def block_count(ratings: int) -> int:
    """ALS blocks for so many ratings.  The factors' starting values depend on it, so the cluster's size must not."""
    return max(LEAST_BLOCKS, -(-ratings // RATINGS_PER_BLOCK))


@dataclass
class Recommender:
    """A fitted factorisation with its id maps and training mean."""

    model: ALSModel | NoModel
    ids: IdMaps
    mean_rating: float | None

    def user_factors(self) -> DataFrame:
        f = self.model.userFactors.withColumnRenamed("id", USER)
        return f.join(self.ids.users, USER).select(F.col("user_id").alias("id"), "features")

    def product_factors(self) -> DataFrame:
        f = self.model.itemFactors.withColumnRenamed("id", ITEM)
        return f.join(self.ids.products, ITEM).select(F.col("product_id").alias("id"), "features")

    def factors(self) -> DataFrame:
        """(side, id, features): one row per trained user ('user') and product ('product')."""
        return self.user_factors().select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.product_factors().select(F.lit("product").alias("side"), "id", "features"))


def fit(training: DataFrame, rank: int = 10, reg_param: float = 0.1, max_iter: int = 10, seed: int = 42,
        blocks: int | None = None, ids: IdMaps | None = None, implicit: bool = False) -> Recommender:
    """Fit ALS on (user_id, product_id, rating) rows.

    By default the factors predict the ratings.  With ``implicit`` a rating is
    evidence, not an opinion: the factors predict 1 for every pair with a
    rating and 0 for all others, and a pair weighs 1 + rating.

    Regularisation is weighted by each user's and product's rating count, as
    in ALS-WR.  ``blocks`` sets the user and item block counts; by default
    ``block_count`` derives it from the number of ratings.  The fitted factors are
    checkpointed by MLlib every 10 iterations when a checkpoint directory is set.
    Without ratings the result scores and recommends nothing.
    """
    ids = ids or IdMaps.of(training)
    indexed = ids.to_index(training).select(USER, ITEM, F.col("rating").cast("float").alias("rating"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, userCol=USER, itemCol=ITEM,
              ratingCol="rating", coldStartStrategy="drop", implicitPrefs=implicit, alpha=1.0, nonnegative=False)
    count, mean = training.agg(F.count("rating"), F.avg("rating")).first()
    if not count:
        return Recommender(NoModel(training.sparkSession), ids, None)
    blocks = blocks or block_count(count)
    als = als.setNumUserBlocks(int(blocks)).setNumItemBlocks(int(blocks))
    model = als.fit(indexed)
    return Recommender(model, ids, float(mean))


def predict(rec: Recommender, rows: DataFrame) -> DataFrame:
    """Score rows whose user and product were trained; others (cold start) are dropped."""
    scored = rec.model.transform(rec.ids.to_index(rows))
    return scored.select("user_id", "product_id", "rating", F.col("prediction").cast("float").alias("prediction"))


def rmse_of(predictions: DataFrame, mean_rating: float | None) -> DataFrame:
    """One row: scored rows, RMSE of the predictions and of always predicting ``mean_rating``."""
    err = F.col("rating") - F.col("prediction")
    base = F.col("rating") - F.lit(mean_rating).cast("double")
    return predictions.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


# ----------------------------------------------------------- recommendations

def _listed(rec: Recommender, found: DataFrame) -> DataFrame:
    """Matches of user and product factors to (user_id, rank, product_id, rating)."""
    named = found.select(F.col("query").alias(USER), "rank", F.col("id").alias(ITEM), F.col("score").alias("rating"))
    return named.join(rec.ids.users, USER).join(rec.ids.products, ITEM).select("user_id", "rank", "product_id", "rating")


def recommend_flat(rec: Recommender, k: int = 5) -> DataFrame:
    """(user_id, rank, product_id, rating): every trained user's top-k products by score."""
    return _listed(rec, best_matches(rec.model.userFactors, rec.model.itemFactors, k))


def nest(flat: DataFrame) -> DataFrame:
    """(user_id, recommendations array<struct<product_id, rating>>) in rank order; lists hold k entries."""
    packed = flat.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "product_id", "rating"))).alias("l"))
    return packed.select("user_id", F.transform("l", lambda e: F.struct(
        e.getField("product_id").alias("product_id"), e.getField("rating").alias("rating"))).alias("recommendations"))


def recommend_all(rec: Recommender, k: int = 5) -> DataFrame:
    return nest(recommend_flat(rec, k))


def recommend_for(rec: Recommender, users: DataFrame, k: int = 5) -> DataFrame:
    """Top-k lists for the given users (a ``user_id`` column); untrained users are skipped."""
    subset = users.select("user_id").distinct().join(rec.ids.users, "user_id").select(USER)
    factors = rec.model.userFactors.join(subset.withColumnRenamed(USER, "id"), "id", "left_semi")
    return nest(_listed(rec, best_matches(factors, rec.model.itemFactors, k)))


def recommend_users(rec: Recommender, n: int = 10, k: int = 5) -> DataFrame:
    """Top-k lists for the n trained users with the smallest ids."""
    users = rec.ids.users.orderBy("user_id").limit(int(n)).select("user_id")
    return recommend_for(rec, users, k)


def recommend_unseen(rec: Recommender, seen: DataFrame, k: int = 5, tiers: tuple[int, ...] = (8, 64, 512, 4096)
                     ) -> DataFrame:
    """Top-k products per trained user among trained products the user has no rating for.

    ``tiers`` has no effect any more; callers may still pass it.
    """
    pairs = rec.ids.to_index(seen.select("user_id", "product_id").distinct())
    without = pairs.select(F.col(USER).alias("query"), F.col(ITEM).alias("id"))
    return _listed(rec, best_matches(rec.model.userFactors, rec.model.itemFactors, k, without))
