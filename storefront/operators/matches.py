"""The k best matches of factor vectors by inner product, exact, without scoring every pair.

For any invertible matrix L the product q.v is at most |L'q| |v / L|.  With L taken from the
vectors' second moments, ``reach``, the length of v / L, tells how high a vector can score for
anyone.  So queries first meet the vectors of the widest reach; those whose k-th best score is
above all that the other vectors can give them are done, and the rest go on to the next, larger
part.  A query that nothing rules out meets every vector in the end.

Queries and vectors are scored in blocks, one matrix product for a pair of blocks, so no task
holds more than a few blocks and the best entries of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.sources.storage import shared_dir

FIRST = 4096
GROWTH = 8
QUERIES, VECTORS = 1024, 4096
PARTNERS = 64  # blocks of vectors that one task may score a block of queries with
SLACK = 1e-5  # scores are rounded to floats


def _axes(vectors: DataFrame, rank: int) -> np.ndarray:
    """The lower triangular L with L L' the vectors' summed second moments, lifted a little so that it has an inverse."""
    cells = [(i, j) for i in range(rank) for j in range(i + 1)]
    entry = lambda i: F.get("features", F.lit(i)).cast("double")
    sums = vectors.agg(*(F.sum(entry(i) * entry(j)).alias(f"m{i}_{j}") for i, j in cells)).first()
    moments = np.zeros((rank, rank))
    for (i, j), x in zip(cells, sums, strict=True):
        moments[i, j] = moments[j, i] = x
    return np.linalg.cholesky(moments + (1e-9 * np.trace(moments) + 1e-30) * np.eye(rank))


def _length(matrix: np.ndarray):
    """The length of ``matrix`` times ``features``."""
    entry = lambda i: F.get("features", F.lit(i)).cast("double")
    parts = [sum((F.lit(float(x)) * entry(i) for i, x in enumerate(row)), F.lit(0.0)) for row in matrix]
    return F.sqrt(sum((part * part for part in parts), F.lit(0.0)))


def _blocks(rows: DataFrame, count: int, size: int, *more: str) -> DataFrame:
    """``rows`` dealt into blocks of about ``size``, each an array in the order of the ids."""
    blocks = max(1, -(-count // size))
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    return packed.agg(F.array_sort(F.collect_list(F.struct("id", "features", *more))).alias("rows"))


def best_in_rows(k: int) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function for the row and column of the k largest entries of each row, largest first, ties to the smaller column.

    It is made here so that it ships to Python workers by value, which need not have this package.
    """

    def best(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = scores.shape[1]
        if k < width:
            least = np.partition(scores, width - k, axis=1)[:, width - k, None]
            rows, columns = np.nonzero(scores >= least)
        else:
            rows, columns = (x.ravel() for x in np.indices(scores.shape))
        order = np.lexsort((columns, -scores[rows, columns], rows))
        rows, columns = rows[order], columns[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        return rows[first], columns[first]

    return best


def _scored(queries: DataFrame, asked: int, vectors: DataFrame, count: int, k: int) -> DataFrame:
    """(query, id, score): the k best of each pair of blocks."""
    left = _blocks(queries, asked, QUERIES, "skip").select(
        F.col("rows.id").alias("query_ids"), F.flatten("rows.features").alias("q"),
        F.transform("rows.skip", F.size).alias("skips"), F.flatten("rows.skip").alias("skip")).repartition(-(-asked // QUERIES) or 1)
    right = _blocks(vectors, count, VECTORS).select(F.col("rows.id").alias("ids"), F.flatten("rows.features").alias("v"))
    right = right.repartition(-(-count // (PARTNERS * VECTORS)) or 1)
    best = best_in_rows(k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_ids, q, skips, skip, ids, v in batch.itertuples(index=False):
                q, v = (np.asarray(x, np.float64).reshape(len(i), -1) for x, i in ((q, query_ids), (v, ids)))
                scores = (q @ v.T).astype(np.float32)
                places = np.minimum(np.searchsorted(ids, skip), len(ids) - 1)
                here = ids[places] == skip
                scores[np.repeat(np.arange(len(q)), skips)[here], places[here]] = -np.inf
                rows, columns = best(scores)
                left = scores[rows, columns] > -np.inf
                rows, columns = rows[left], columns[left]
                yield pd.DataFrame({"query": np.asarray(query_ids)[rows], "id": np.asarray(ids)[columns], "score": scores[rows, columns]})

    return left.crossJoin(right).mapInPandas(run, "query int, id int, score float")


def best_matches(queries: DataFrame, vectors: DataFrame, k: int, without: DataFrame | None = None) -> DataFrame:
    """(query, rank, id, score float): for each query the k vectors with the largest inner products, ties to the smaller id.

    Both sides are (id int, features array<float>) with distinct ids and vectors of one length.
    ``without`` lists pairs (query, id) that are no matches.
    """
    spark = queries.sparkSession
    none = F.array().cast("array<int>")
    if without is None:
        queries = queries.withColumn("skip", none)
    else:
        skipped = without.groupBy(F.col("query").alias("id")).agg(F.collect_set("id").alias("skip"))
        queries = queries.join(skipped, "id", "left").withColumn("skip", F.coalesce("skip", none))
    shared_dir(spark)
    count, rank = vectors.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    if not count:
        return spark.createDataFrame([], "query int, rank int, id int, score float")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
    best = lambda scored: scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
    sizes = [max(FIRST, GROWTH * k)]  # how many vectors each part and those before it hold
    while sizes[-1] * GROWTH < count:
        sizes.append(sizes[-1] * GROWTH)
    asked = queries.count()
    if sizes[0] >= count:
        return best(_scored(queries, asked, vectors, count, k))

    axes = _axes(vectors, rank)
    vectors = vectors.withColumn("reach", _length(np.linalg.inv(axes))).checkpoint()
    queries = queries.withColumn("length", _length(axes.T)).checkpoint()
    limits = vectors.agg(F.percentile_approx("reach", [1 - n / count for n in sizes], 100_000)).first()[0]
    found, done, above = None, [], None
    for limit in [*limits, None]:
        part = vectors if limit is None else vectors.where(F.col("reach") >= limit)
        part = part if above is None else part.where(F.col("reach") < above)
        scored = _scored(queries, asked, part, part.count(), k)
        found = best(scored if found is None else scored.unionByName(found.drop("rank")))
        if limit is None:
            break
        found = found.checkpoint()
        kth = found.where(F.col("rank") == k).select(F.col("query").alias("id"), "score")
        beaten = kth.join(queries, "id").where(F.col("score") >= F.col("length") * limit * (1 + SLACK)).select("id")
        beaten = beaten.checkpoint()
        done.append(found.join(beaten.withColumnRenamed("id", "query"), "query", "left_semi"))
        queries = queries.join(beaten, "id", "left_anti").checkpoint()
        found = found.join(beaten.withColumnRenamed("id", "query"), "query", "left_anti")
        asked, above = queries.count(), limit
        if not asked:
            found = None
            break
    for rows in done:
        found = rows if found is None else found.unionByName(rows)
    return found
