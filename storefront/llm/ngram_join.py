"""Documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

Two such sets of n and m shingles share a shingle among the first n - ceil(0.8 n) + 1 and
m - ceil(0.8 m) + 1, whatever order the shingles are put in.  So candidates are pairs that
share such a prefix shingle in each of several orders, and only pairs that pass in all of
them are compared exactly.  Every order starts with rare shingles, by counts over the whole
corpus; within a class of equal frequency it follows its own hash.  Passages that many
documents share thus stay out of the prefixes.

Equal sets count as one node.  In a group of near copies, all are first compared with
its most typical member (the one with the fewest rare shingles); after that only pairs whose
classes are still apart are looked at, so no link between classes is missed and the
pairs within a class are never listed.  Where many unlike documents share a shingle, such as
one of a common passage, their pairs are not listed either: these documents meet again by their
rarest shingles, by exact counts among them, which leaves such passages out.

Null and empty texts have no shingles and are linked with nothing, and so are rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm import texts
from storefront.llm.common import stored
from storefront.llm.components import components

BITS = 24
SLICES = 256
OFTEN = 12  # times that a common shingle occurs at least
SHINGLES_AT_ONCE = 1 << 22
FEW_IDS = 1_000_000
CROWD = 32
BLOCK_CHARS = 1 << 20


def _frequency_classes(source: DataFrame) -> np.ndarray:
    """A class for each of 2**BITS groups of shingles: 0 unless it has a common shingle, more for more frequent ones.

    Each shingle is counted for itself, so one that few texts share stands out in a corpus of any
    size.  Half of each hash goes with its slice, which is enough to tell shingles apart here.
    """

    def split(found: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.sort(np.concatenate(found))
        starts = np.arange(1, SLICES, dtype=np.uint64) * np.uint64(2**64 // SLICES)
        parts = [(x >> np.uint64(24)).astype(np.uint32).tobytes() for x in np.split(shingles, np.searchsorted(shingles, starts))]
        return pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "found"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for _, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                found.append(texts.runs(texts.word_hashes(block)[0]))
                held += len(found[-1])
                if held >= SHINGLES_AT_ONCE:
                    yield split(found)
                    found, held = [], 0
        if held:
            yield split(found)

    def count(parts: pd.DataFrame) -> pd.DataFrame:
        shingles, counts = np.unique(np.frombuffer(b"".join(parts["found"]), np.uint32), return_counts=True)
        common = counts >= OFTEN
        cells = np.zeros((1 << BITS) // SLICES, np.uint8)
        np.maximum.at(cells, shingles[common] >> np.uint32(40 - BITS), np.round(4 * np.log2(counts[common])).astype(np.uint8))
        return pd.DataFrame({"slice": parts["slice"][:1], "classes": [cells.tobytes()]})

    rows = source.select("text").mapInArrow(partial, "slice int, found binary").groupBy("slice").applyInPandas(count, "slice int, classes binary").toPandas().sort_values("slice")
    return np.frombuffer(b"".join(rows["classes"]), np.uint8) if len(rows) else np.zeros(1 << BITS, np.uint8)


def _ordered(shingles: np.ndarray, classes: np.ndarray, order: int) -> tuple[np.ndarray, int]:
    """The prefix of a set in one of the orders, and how many shingles of the set are rare."""
    kind = classes[(shingles >> np.uint64(64 - BITS)).astype(np.int64)].astype(np.uint64)
    place = np.argsort(kind << np.uint64(56) | texts.mix(shingles, order) >> np.uint64(8), kind="stable")
    return shingles[place[:len(shingles) - (4 * len(shingles) + 4) // 5 + 1]], int((kind == 0).sum())


def _key(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(texts.mix(np.array([texts.mix(shingles, 99).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _longs(values: list[np.ndarray | None]) -> pa.Array:
    return pa.array([None if v is None else v.view(np.int64) for v in values], pa.list_(pa.int64()))


def _measured(source: DataFrame, classes: np.ndarray) -> DataFrame:
    """doc_id, key and size n of each set; where the task first sees the set in a row with an id, also its prefixes.

    ``second`` and ``third``, the prefixes in two more orders, only serve to rule pairs out, so half of each hash will do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                keys, sizes, rare, prefixes, others = [], [], [], [], ([], [])
                named = batch.column("doc_id").slice(first, len(block)).is_valid().to_pylist()
                for shingles, has_id in zip(texts.shingle_sets(block), named, strict=True):
                    key = _key(shingles) if len(shingles) else None
                    new = has_id and key is not None and key not in seen
                    prefix, n = _ordered(shingles, classes, 1) if new else (None, None)
                    if len(seen) > 1_000_000:
                        seen.clear()
                    if new:
                        seen.add(key)
                    keys.append(key)
                    sizes.append(len(shingles))
                    rare.append(n)
                    prefixes.append(prefix)
                    for k, column in enumerate(others, 2):
                        column.append((_ordered(shingles, classes, k)[0] >> np.uint64(32)).astype(np.uint32).view(np.int32) if new else None)
                columns = [batch.column("doc_id").slice(first, len(block)), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(rare, pa.int64()), _longs(prefixes), *(pa.array(c, pa.list_(pa.int32())) for c in others)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "n", "rare", "prefix", "second", "third"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, key long, n long, rare long, prefix array<long>, second array<int>, third array<int>")


def _sets(source: DataFrame) -> DataFrame:
    """The key and the whole set of each text, once in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                sets = {_key(s): s for s in texts.shingle_sets(block) if len(s)}
                new = [k for k in sets if k not in seen]
                seen.update(new)
                yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), _longs([sets[k] for k in new])], names=["key", "shingles"])

    return source.select("text").mapInArrow(run, "key long, shingles array<long>")


def _may_link(n: str, at: str, m: str, there: str):
    """Whether sets of n and m shingles, whose first common one has these places, can share enough."""
    return F.expr(f"9 * least({n} - {at}, {m} - {there}) >= 4 * ({n} + {m})")


def _few(numbers: DataFrame) -> DataFrame:
    """``numbers``, for a broadcast if they are counted to be few enough; else joins deal both sides by them."""
    numbers = stored(numbers)
    return F.broadcast(numbers) if numbers.count() <= FEW_IDS else numbers


def _sets_of(keys: DataFrame, docs: DataFrame, source: DataFrame) -> DataFrame:
    """The whole sets with these keys, each made from one of its documents."""
    chosen = _few(docs.where("doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(keys, "key").select("doc_id").distinct())
    return stored(_sets(source.join(chosen, "doc_id")).dropDuplicates(["key"]))


def _linked(pairs: DataFrame, docs: DataFrame, source: DataFrame) -> DataFrame:
    """The pairs (a, b) that share prefix shingles in the other orders too and are similar."""
    met = _few(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    short = docs.where("second is not null").join(met, "key", "left_semi").groupBy("key").agg(F.first("second").alias("second"), F.first("third").alias("third"))
    side = lambda rows, name, *columns: rows.select(F.col("key").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    passed = stored(pairs.join(side(short, "a", "second", "third"), "a").join(side(short, "b", "second", "third"), "b")
                    .where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")).select("a", "b"))
    sets = _sets_of(passed.select(F.col("a").alias("key")).union(passed.select("b")).distinct(), docs, source)
    both = passed.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    common = both.select("a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common"), (F.size("shingles_a") + F.size("shingles_b")).alias("sizes"))
    return stored(common.where("100 * common >= 80 * (sizes - common)").select("a", "b").distinct())


def _pairs(prefixes: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes that share a prefix shingle and may be similar.  ``prefixes``: shingle, key, n, at, class."""
    other = prefixes.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("key", "n", "at", "class")))
    met = prefixes.join(other, "shingle").where("class < class_b").where(_may_link("n", "at", "n_b", "at_b"))
    return met.select(F.col("key").alias("a"), F.col("key_b").alias("b")).distinct()


def _crowded_pairs(crowd: DataFrame, docs: DataFrame, source: DataFrame) -> DataFrame:
    """``_pairs`` among the sets of ``crowd`` (key and class), whose prefixes begin with what fewest of them share."""
    sets = _sets_of(crowd.select("key"), docs, source)
    group = Window.partitionBy("shingle")
    tokens = sets.join(crowd, "key").select("key", "class", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = tokens.withColumn("sets", F.count("*").over(group)).withColumn("low", F.min("class").over(group)).withColumn("high", F.max("class").over(group))
    ordered = spread.where("low < high").groupBy("key", "class", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    alone = F.col("n") - F.size("shared")  # shingles of a single class link nothing, so they come first in the order
    length = F.expr("n - cast(ceil(0.8 * n) as int) + 1") - alone
    cut = ordered.where(length > 0).select("key", "class", "n", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), length)).alias("place", "token"))
    return _pairs(stored(cut.select("token.shingle", "key", "n", (F.col("alone") + F.col("place")).alias("at"), "class")))


def link_documents(df: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) of every row."""
    source = df.select("doc_id", F.col("text").cast("string").alias("text"))
    classes = _frequency_classes(source)
    docs = stored(_measured(source, classes))
    tokens = docs.where("prefix is not null and doc_id is not null").select("key", "n", "rare", F.posexplode("prefix").alias("at", "shingle"))
    group = Window.partitionBy("shingle")
    shared = stored(tokens.withColumn("low", F.min("key").over(group)).withColumn("high", F.max("key").over(group)).withColumn("typical", F.min(F.struct("rare", "key", "n", "at")).over(group))
                  .where("low < high").select("shingle", "key", "n", "at", "typical"))
    stars = stored(shared.where("key <> typical.key").where(_may_link("n", "at", "typical.n", "typical.at")).select(F.col("typical.key").alias("a"), F.col("key").alias("b")).distinct())
    links = _linked(stars, docs, source)
    classed = shared.join(components(links).withColumnRenamed("node", "key"), "key", "left").select("shingle", "key", "n", "at", F.coalesce("component", "key").alias("class"))
    met = classed.withColumn("low", F.min("class").over(group)).withColumn("high", F.max("class").over(group)).withColumn("sets", F.count("*").over(group))
    apart = stored(met.where("low < high").drop("low", "high"))
    crowd = stored(apart.where(F.col("sets") > CROWD).select("key", "class").distinct())
    crossing = stored(_pairs(apart.where(F.col("sets") <= CROWD)).union(_crowded_pairs(crowd, docs, source)).distinct())
    found = components(links.union(_linked(crossing, docs, source))).withColumnRenamed("node", "key")
    classed = docs.select("doc_id", "n", F.when(F.col("doc_id").isNotNull(), F.col("key")).alias("key")).join(found, "key", "left").withColumn("class", F.coalesce("component", "key"))
    smallest = classed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return classed.join(smallest, "class", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))
