"""Toxicity from a linear model over character n-grams scaled by naive Bayes ratios.

For every hashed n-gram, the labelled texts give the log ratio of how often toxic and
other texts hold it.  The n-grams whose ratio is significant become features, with the
ratio as their value where a text holds them, and logistic regression weighs them.

The model is fitted on at most ``most`` labelled documents, picked by a hash of their id.
All documents are scored whole.  Null and empty texts hold no n-gram and get the base
rate; without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm import texts

LENGTH = 5
BITS = 20
FEATURES = 4096
MOST = 40_000
BLOCK_CHARS = 1 << 19
BLOCK_FEATURES = 1 << 17
SLICES = 64


def held(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the n-gram at each place (lower case, a blank at either end), and the text it belongs to."""
    raw = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "replace"), np.uint32) for t in run]
    sizes = np.array([len(r) for r in raw])
    codes = np.concatenate(raw).astype(np.uint64)
    codes[(codes == 10) | (codes == 9) | (codes == 13)] = 32
    n = len(codes) - LENGTH + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = np.zeros(n, np.uint64)
    for k in range(LENGTH):
        mixed = (mixed + codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    owner = np.repeat(np.arange(len(run)), sizes)
    whole = owner[:n] == owner[LENGTH - 1:]
    return ((mixed * np.uint64(0xD1342543DE82EF95)) >> np.uint64(64 - BITS)).astype(np.int64)[whole], owner[:n][whole]


def _class_counts(known: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts of either class each n-gram lies: int arrays of two rows, and the class sizes."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sizes = np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
        for batch in batches:
            y = batch.column("y").to_numpy(zero_copy_only=False)
            for first, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                grams, owner = held(block)
                distinct = np.unique(owner << BITS | grams)
                kind = y[first + (distinct >> BITS)]
                for k in (0, 1):
                    counts[k] += np.bincount(distinct[kind == k] & ((1 << BITS) - 1), minlength=1 << BITS).astype(np.int32)
                sizes += np.bincount(y[first:first + len(block)], minlength=2)
        if sizes.any():
            cut = counts.reshape(2, SLICES, -1)
            for s in range(SLICES):
                yield pa.RecordBatch.from_arrays([pa.array([s]), pa.array([cut[:, s].tobytes()]), pa.array([sizes.tolist()])], names=["slice", "counts", "sizes"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((2 << BITS) // SLICES, np.int32)
        for part in parts["counts"]:
            total += np.frombuffer(part, np.int32)
        return pd.DataFrame({"slice": parts["slice"][:1], "counts": [total.tobytes()], "sizes": [np.sum(np.stack(parts["sizes"]), axis=0)]})

    schema = "slice long, counts binary, sizes array<long>"
    rows = known.select("text", "y").mapInArrow(partial, schema).groupBy("slice").applyInPandas(add, schema).toPandas().sort_values("slice")
    if not len(rows):
        return np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
    return np.concatenate([np.frombuffer(c, np.int32).reshape(2, -1) for c in rows["counts"]], axis=1), np.array(rows["sizes"].iloc[0])


def _fit(value: np.ndarray, starts: np.ndarray, feature: np.ndarray, y: np.ndarray, size: int, ridge: float = 0.1, steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; row i holds features feature[starts[i]:starts[i + 1]].

    Rows are gone through in blocks, so that beside ``feature`` only a block's worth of numbers is held.
    """
    lengths = np.diff(starts)
    cuts = np.unique([0, *np.searchsorted(starts, np.arange(0, starts[-1], BLOCK_FEATURES)), len(y)])

    def parts() -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for a, b in zip(cuts, cuts[1:]):
            yield slice(a, b), np.repeat(np.arange(b - a), lengths[a:b]), feature[starts[a]:starts[b]]

    steep = np.zeros(size)
    for rows, owner, which in parts():
        steep += np.bincount(which, np.bincount(owner, np.abs(value)[which], rows.stop - rows.start)[owner], size)
    rate = 4 / (ridge + np.abs(value) * steep)  # a bound on the curvature of each weight
    rate_bias = 4 / len(y)
    w, bias = np.zeros(size), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    ahead, bias_ahead, t = w, bias, 1.0
    for _ in range(steps):
        slope, slope_bias, scaled = np.zeros(size), 0.0, value * ahead
        for rows, owner, which in parts():
            total = np.bincount(owner, scaled[which], rows.stop - rows.start) + bias_ahead
            miss = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - y[rows]
            slope += np.bincount(which, miss[owner], size)
            slope_bias += miss.sum()
        new = ahead - 0.5 * rate * (value * slope + ridge * ahead)
        new_bias = bias_ahead - 0.5 * rate_bias * slope_bias
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        pull = (before - 1) / t
        ahead, bias_ahead = new + pull * (new - w), new_bias + pull * (new_bias - bias)
        w, bias = new, new_bias
    return w, bias


def score(df: DataFrame, labels: DataFrame, most: int = MOST) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every document.  ``labels``: doc_id and y, 1 for toxic; null labels are left out."""
    source = df.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    picked = labels.where("doc_id is not null and y is not null").select("doc_id", F.col("y").cast("int").alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(most)
    known = source.join(F.broadcast(picked), "doc_id")  # at most ``most`` rows of two numbers
    counts, sizes = _class_counts(known)
    if not all(sizes):
        return source.select("doc_id", F.lit(0.0).alias("score"))
    share = (counts + 0.5) / (sizes[:, None] + 1)
    ratio = np.log(share[1] / share[0])
    surprise = np.abs(ratio) / np.sqrt(1 / (counts[1] + 0.5) + 1 / (counts[0] + 0.5))
    chosen = np.argsort(-surprise, kind="stable")[:FEATURES]
    chosen = np.sort(chosen[surprise[chosen] > 3])
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def found(block: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct features: owner and feature, in order."""
        grams, owner = held(block)
        which = place[grams]
        hit = np.unique(owner[which >= 0] * FEATURES + which[which >= 0])
        return hit // FEATURES, hit % FEATURES

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                owner, which = found(block)
                ends = np.searchsorted(owner, np.arange(len(block) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(which, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("y").slice(first, len(block)), lists], names=["y", "features"])

    sample = known.select("text", "y").mapInArrow(features, "y int, features array<int>").toArrow()  # as bounded as ``picked``
    lists = sample["features"].combine_chunks()
    feature = lists.flatten().to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    value = ratio[chosen]
    weights, bias = _fit(value, starts, feature, sample["y"].combine_chunks().to_numpy(zero_copy_only=False), len(chosen))
    weights = weights * value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                owner, which = found(block)
                total = bias + np.bincount(owner, weights[which], len(block))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(block)), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
