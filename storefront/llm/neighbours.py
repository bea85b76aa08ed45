"""Nearest neighbours by inner product through a tree of k-means cells.

The tree is fitted on a bounded sample and every vector is filed in one of its leaves.
A query visits leaves best bin first: a priority queue always opens the nearest cell not
yet opened.  How many leaves are visited is calibrated: for some queries the true
neighbours are found by brute force over all vectors, and visits widen until they cover
the wanted share of them.  A query goes on while its leaves hold too few vectors.  Inside a leaf every vector is scored exactly, in double precision.

Largest inner product becomes smallest distance by one more coordinate that lifts every
vector to the same length.  Vectors that are null, zero, hold nulls or non-finite numbers, or
are not of the table's usual length take no part; so do rows without an id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.common import kept

SAMPLE = 20_000
TRIALS = 128
BRANCHES = 8
LEAF_SAMPLE = 100
CHUNK = 4_000
CLOSE = 1e-9


def usable(df: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that take part."""
    rows = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)")
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (usual["size"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64) if len(column) else np.empty((0, 0))


class Tree:
    """K-means cells within cells.  ``children`` of a node, or its leaf number in ``leaf``."""

    def __init__(self, x: np.ndarray, seed: int = 5):
        self.draw = np.random.Generator(np.random.PCG64(seed))
        self.centres, self.children, self.leaf, self.leaves = [x.mean(axis=0)], [[]], [-1], 0
        waiting = [(0, x)]
        while waiting:
            node, own = waiting.pop()
            near = self._cells(own) if len(own) > LEAF_SAMPLE else np.zeros(len(own), np.int64)
            if near.max() == near.min():
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            for k in np.unique(near):
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), own[near == k]))
                self.centres.append(own[near == k].mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    def _cells(self, x: np.ndarray) -> np.ndarray:
        centres = x[self.draw.choice(len(x), BRANCHES, replace=False)]
        for _ in range(8):
            near = ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
            centres = np.array([x[near == k].mean(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
        return near

    def file(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out, waiting = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while waiting:
            node, own = waiting.pop()
            if self.leaf[node] >= 0:
                out[own] = self.leaf[node]
            elif len(own):
                c = self.centres[self.children[node]]
                near = ((c ** 2).sum(axis=1) - 2 * x[own] @ c.T).argmin(axis=1)
                waiting += [(child, own[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, most: int, others: np.ndarray | None = None, k: int = 0) -> list[int]:
        """The first ``most`` leaves, best bin first, and further ones until their ``others`` add up to k."""
        out, queue, held = [], [(0.0, 0)], 0
        while queue and (len(out) < most or held < k):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                out.append(self.leaf[node])
                held += others[self.leaf[node]] if others is not None else 0
                continue
            own = self.children[node]
            for distance, child in zip(((self.centres[own] - query) ** 2).sum(axis=1).tolist(), own, strict=True):
                heapq.heappush(queue, (distance, child))
        return out


def best(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """For each query, its k best of the vectors x but itself; ties go to smaller ids."""
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ x.T
        scores[query_ids[at:at + 256, None] == ids[None]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        for i, (row, low) in enumerate(zip(scores, least, strict=True)):
            near = np.flatnonzero((row >= low - CLOSE * max(1.0, abs(low))) & (row > -np.inf) if low > -np.inf else row > -np.inf)
            exact = (x[near] * queries[at + i]).sum(axis=1)  # summed alike for equal vectors, so that ties stay ties
            order = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(order), query_ids[at + i]), ids[near][order], exact[order]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True))).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _visits_needed(filed: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """The number of leaves that holds the wanted share of the true neighbours of some queries."""
    trial = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(TRIALS).toArrow()
    trial_ids, trials = trial["query_id"].to_numpy(), _matrix(trial["query"].combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("vec_id").to_numpy()
                rows = best(ids, _matrix(batch.column("embedding")), trial_ids, trials, k)
                order = np.argsort(ids, kind="stable")
                rows["leaf"] = batch.column("leaf").to_numpy()[order[np.searchsorted(ids[order], rows["vec_id"])]]
                yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    true = _first(filed.mapInArrow(run, "query_id long, vec_id long, score double, leaf long"), k).toPandas()
    place = {q: {leaf: i for i, leaf in enumerate(tree.visits(np.append(v, 0.0), tree.leaves))} for q, v in zip(trial_ids.tolist(), trials, strict=True)}
    needed = sorted(place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"], strict=True))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def _first(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(df: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest vectors found for each query row but itself."""
    rows = usable(df)
    longest = rows.agg(F.max(F.expr("aggregate(embedding, 0d, (s, x) -> s + x * x)"))).first()[0]
    if longest is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    lift = lambda x: np.column_stack((x, np.sqrt(np.maximum(longest - (x ** 2).sum(axis=1), 0))))
    tree = Tree(lift(_matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks())))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.file(lift(_matrix(batch.column("embedding"))))))

    filed = kept(rows.mapInArrow(file, "vec_id long, embedding array<double>, leaf long"))
    queries = filed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    most = _visits_needed(filed, queries, tree, k, recall)
    others = np.zeros(tree.leaves, np.int64)  # vectors in each leaf besides those of any one id
    for leaf, n in filed.groupBy("leaf", "vec_id").count().groupBy("leaf").agg(F.sum("count") - F.max("count")).collect():
        others[leaf] = n

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("query"))
            for at in range(0, batch.num_rows, 200):
                leaves = [tree.visits(np.append(v, 0.0), most, others, k) for v in x[at:at + 200]]
                owner = np.repeat(np.arange(at, at + len(leaves)), [len(v) for v in leaves])
                yield pa.RecordBatch.from_arrays([batch.column("query_id").take(pa.array(owner)), pa.array(np.concatenate(leaves).astype(np.int64))], names=["query_id", "leaf"])

    visits = kept(queries.mapInArrow(visit, "query_id long, leaf long"))
    # Both sides of a crowded leaf are cut into chunks, and every chunk of one meets every chunk of the other.
    sizes = filed.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK).alias("parts")).join(visits.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK).alias("groups")), "leaf")
    sizes = F.broadcast(sizes)  # a row for each leaf
    spread = lambda id_, own, other, name, other_name: [F.pmod(F.xxhash64(id_), F.col(own)).alias(name), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other_name)]
    vectors = filed.join(sizes, "leaf").select("leaf", "vec_id", "embedding", *spread("vec_id", "parts", "groups", "part", "group"))
    asked = visits.join(queries, "query_id").join(sizes, "leaf").select("leaf", "query_id", "query", *spread("query_id", "groups", "parts", "group", "part"))

    def match(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best(own["vec_id"].to_numpy(), np.stack(own["embedding"]), asking["query_id"].to_numpy(), np.stack(asking["query"]), k)

    cell = ["leaf", "part", "group"]
    found = vectors.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(match, "query_id long, vec_id long, score double")
    return _first(found, k).select("query_id", "rank", "vec_id", "score")
