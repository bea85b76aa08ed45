"""Exact top-k cosine neighbours between learned factor vectors.

Vectors are cut into blocks of ``block_size`` by a dense index.  Every block
is paired with every block, a task taking one block and up to about ``PARTNERS``
others, and each pair is scored as one matrix product in an Arrow-batched pandas
function that keeps only the k best partners of each vector.  The per-pair
candidates are then merged per vector with the two-phase top-k, so no task
ever holds more than two blocks or k candidates per block and vector.
Ties are broken by the smaller partner id, which keeps the answer exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators.matches import PARTNERS, best_in_rows
from storefront.operators.recommend import dense_index
from storefront.operators.topk import top_k_per_group
from storefront.sources.storage import shared_dir

_OUT = "product_id long, similar_product_id long, similarity double"


def _block_top_k(k: int, rank: int):
    """The per-batch scorer; self-contained so it ships to Python workers by value."""
    best = best_in_rows(k)

    def run(batches):
        import numpy as np
        import pandas as pd

        def unit_rows(flat):
            m = np.asarray(flat, dtype=np.float64).reshape(-1, rank)
            norms = np.linalg.norm(m, axis=1, keepdims=True)
            return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)

        for pdf in batches:
            out = []
            for a_ids, a_vec, b_ids, b_vec in zip(pdf["a_ids"], pdf["a_vec"], pdf["b_ids"], pdf["b_vec"]):
                a_ids = np.asarray(a_ids, dtype=np.int64)
                b_ids = np.asarray(b_ids, dtype=np.int64)
                sims = np.round(unit_rows(a_vec) @ unit_rows(b_vec).T, 12)
                sims[a_ids[:, None] == b_ids[None, :]] = -np.inf
                rows, columns = best(sims)  # a block's ids ascend, so ties go to the smaller one
                keep = sims[rows, columns] > -np.inf
                rows, columns = rows[keep], columns[keep]
                out.append(pd.DataFrame({
                    "product_id": a_ids[rows],
                    "similar_product_id": b_ids[columns],
                    "similarity": sims[rows, columns],
                }))
            if out:
                yield pd.concat(out, ignore_index=True)
            else:
                yield pd.DataFrame({"product_id": pd.Series([], dtype="int64"),
                                    "similar_product_id": pd.Series([], dtype="int64"),
                                    "similarity": pd.Series([], dtype="float64")})

    return run


def _pairs(blocks: DataFrame) -> DataFrame:
    """Every block beside every block, in at least as many tasks as there are blocks, however few bytes they hold."""
    count = max(blocks.count(), 1)
    left = blocks.select(F.col("ids").alias("a_ids"), F.col("vec").alias("a_vec")).repartition(count)
    right = blocks.select(F.col("ids").alias("b_ids"), F.col("vec").alias("b_vec")).repartition(-(-count // PARTNERS))
    return left.crossJoin(right)


def similar(vectors: DataFrame, k: int = 10, rank: int = 10, block_size: int = 2048) -> DataFrame:
    """(product_id, rank, similar_product_id, similarity) from (id, features array<float>) rows.

    For each vector, the k others with the highest cosine similarity
    (descending, ties by smaller id); a zero vector has similarity 0 with all.
    """
    idx = dense_index(vectors, "id", "__x")
    v = vectors.join(idx, "id").withColumn("__blk", (F.col("__x") / F.lit(int(block_size))).cast("int"))
    packed = v.groupBy("__blk").agg(F.array_sort(F.collect_list(F.struct("id", "features"))).alias("items"))
    blocks = packed.select(
        F.transform("items", lambda e: e.getField("id")).alias("ids"),
        F.flatten(F.transform("items", lambda e: e.getField("features"))).alias("vec"),
    )
    shared_dir(vectors.sparkSession)
    pairs = _pairs(blocks.checkpoint())
    cand = pairs.mapInPandas(_block_top_k(int(k), int(rank)), _OUT)
    order = [F.desc("similarity"), F.asc("similar_product_id")]
    ranked = top_k_per_group(cand, ["product_id"], order, k, identity_cols=["product_id", "similar_product_id"])
    return ranked.select("product_id", F.col("rank").cast("int"), "similar_product_id", "similarity")
