"""One copy of every line: exact and near copies of a line are removed across documents.

A line's shingles are the ``SIZE`` characters from each of its places; a shorter line is one
shingle.  Its signature is the four smallest shingle hashes, and lines that share any two of
the four meet in a bucket: at a similarity of 0.8 that finds well over nine pairs in ten.

In a bucket every line is first compared with the most frequent one, exactly, by Jaccard
similarity.  Where a bucket's other lines are then still in several classes, those of different
classes meet too, first by their sketches: each shingle flips one of ``64 * WORDS`` bits, so two
sketches never differ in more bits than their sets do in shingles, and no similar pair is ruled out.
In a crowded bucket only lines that share one of their first shingles, in an order of their own,
meet: of two similar sets of n and m shingles, the first n - ceil(0.8 n) + 1
and m - ceil(0.8 m) + 1 have one in common.  So every pair of a bucket that may be similar is
compared or already linked through others.  Linked lines form components, and each component
keeps its first line: the one in the smallest doc_id, and there the first place.

Blank lines stay.  Rows that share a doc_id count as one document; rows without an id, null
texts and empty texts stay as they are.  Everything runs as SQL expressions.  Joins move lines,
not their shingles, which are several times as large and made where they are needed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.common import stored
from storefront.llm.components import components

SIZE = 10
KEPT_HASHES = 4
SLOTS = 1 << 20
CROWD = 256
WORDS = 8  # a power of two
SKETCH = [f"bits{i}" for i in range(WORDS)]


def _shingles(line: Column) -> Column:
    def at_each_place(codes: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(codes) - 4 * SIZE + 1, F.lit(1)), F.lit(4))
        return F.transform(places, lambda i: F.xxhash64(F.substring(codes, i, F.lit(4 * SIZE))))

    # Four bytes for each character, so that no place is searched for from the line's start.  The outer
    # transform over one element binds them, so that they are made once.
    hashes = F.transform(F.array(F.encode(line, "UTF-32")), at_each_place)
    return F.array_distinct(F.get(hashes, F.lit(0)))


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, place, line and its hash, for lines that are not blank."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    return lines.where("trim(line) <> ''").withColumn("hash", F.xxhash64("line"))


def _linked(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of line hashes whose lines are similar."""
    side = lambda name: lines.select(F.col("hash").alias(name), F.col("line").alias(f"line_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")

    def similar(sets: Column) -> Column:
        common, sizes = F.size(F.array_intersect(sets["a"], sets["b"])), F.size(sets["a"]) + F.size(sets["b"])
        return common * (1 + similarity) >= similarity * sizes - 1e-6

    # The transform binds both sets, so that they are made once.
    sets = F.array(F.struct(_shingles(F.col("line_a")).alias("a"), _shingles(F.col("line_b")).alias("b")))
    return stored(both.where(F.get(F.transform(sets, similar), F.lit(0))).select("a", "b"))


def _alike(n: str, m: str, similarity: float) -> Column:
    """Whether sets of n and m shingles may be similar."""
    return F.least(n, m) >= similarity * F.greatest(n, m) - 1e-6


def _sketch(found: Column) -> Column:
    """The parity of the shingles that fall on each bit, in ``WORDS`` numbers."""
    nothing = F.lit(0).cast("long")

    def word(i: int) -> Column:
        bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(F.lit(63)).cast("int"))
        here = lambda x: x.bitwiseAND(F.lit(64 * (WORDS - 1))) == 64 * i
        return F.aggregate(found, nothing, lambda bits, x: bits.bitwiseXOR(F.when(here(x), bit(x)).otherwise(nothing)))

    return F.struct(*(word(i).alias(name) for i, name in enumerate(SKETCH)))


def _pairs(rows: DataFrame, key: str, similarity: float) -> DataFrame:
    """Pairs (a, b) of lines of different classes that share ``key`` and may be similar.

    ``left`` is how many shingles a line has from the shared one on, in the order that found it.
    """
    other = rows.select(key, *(F.col(c).alias(f"{c}_b") for c in ("hash", "class", "left", "n", *SKETCH)))
    sizes = F.col("n") + F.col("n_b")
    enough = (1 + similarity) * F.least("left", "left_b") >= similarity * sizes - 1e-6
    apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
    near = (1 + similarity) * apart <= (1 - similarity) * sizes + 1e-6
    return rows.join(other, key).where("class < class_b").where(enough & near).select(F.col("hash").alias("a"), F.col("hash_b").alias("b"))


def _crossing(buckets: DataFrame, classes: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of one bucket but different classes that may be similar and were not compared yet."""
    bucket = Window.partitionBy("bucket")
    others = buckets.where("hash <> typical").join(classes.withColumnRenamed("node", "hash"), "hash", "left").select("bucket", "hash", "n", F.coalesce("component", "hash").alias("class"))
    spread = others.withColumn("lines", F.count("*").over(bucket)).withColumn("low", F.min("class").over(bucket)).withColumn("high", F.max("class").over(bucket))
    apart = stored(spread.where("low < high").drop("low", "high"))
    sketched = lines.join(apart.select("hash").distinct(), "hash", "left_semi").select("hash", F.get(F.transform(F.array(_shingles(F.col("line"))), _sketch), F.lit(0)).alias("s"))
    sketches = stored(sketched.select("hash", "s.*"))
    few, crowd = apart.where(F.col("lines") <= CROWD).withColumn("left", F.col("n")), apart.where(F.col("lines") > CROWD)

    def first(found: Column) -> Column:
        length = F.floor(F.size(found) * (1 - similarity) + 1e-6).cast("int") + 1
        ordered = F.sort_array(F.transform(found, lambda x: F.xxhash64(x)))
        return F.transform(F.slice(ordered, F.lit(1), length), lambda x, i: F.struct(x.alias("shingle"), (F.size(found) - i).alias("left")))

    prefixes = F.explode(F.get(F.transform(F.array(_shingles(F.col("line"))), first), F.lit(0)))
    cut = lines.join(crowd.select("hash").distinct(), "hash", "left_semi").select("hash", prefixes.alias("p")).select("hash", "p.*")
    place = Window.partitionBy("place")
    met = crowd.join(cut, "hash").select(F.xxhash64("bucket", "shingle").alias("place"), "hash", "class", "left", "n")
    met = stored(met.withColumn("low", F.min("class").over(place)).withColumn("high", F.max("class").over(place)).where("low < high").drop("low", "high"))
    return stored(_pairs(few.join(sketches, "hash"), "bucket", similarity).union(_pairs(met.join(sketches, "hash"), "place", similarity)).distinct())


def repeated_places(df: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id and ``dropped``, the places (from 0, in order) of the lines that another copy stands for."""
    docs = df.select("doc_id", F.col("text").cast("string").alias("text"))
    own = [f"s{i}" for i in range(KEPT_HASHES)]
    sign = lambda found: F.struct(F.size(found).alias("n"), F.slice(F.sort_array(found), 1, KEPT_HASHES).alias("least"))
    signed = _lines(docs).select("doc_id", "hash", F.get(F.transform(F.array(_shingles(F.col("line"))), sign), F.lit(0)).alias("signature"))
    signed = signed.select("doc_id", "hash", "signature.n", *(F.get("signature.least", F.lit(i)).alias(s) for i, s in enumerate(own)))
    lines = stored(signed.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), *(F.min(c).alias(c) for c in ("n", *own))))
    pairs = F.array(*(F.when(F.col(b).isNotNull(), F.xxhash64(a, b)) for a, b in combinations(own, 2)))
    keys = F.when(F.col("s1").isNull(), F.array("s0")).otherwise(F.array_compact(pairs))
    bucket = Window.partitionBy("bucket")
    placed = lines.select("hash", "copies", "n", F.explode(keys).alias("bucket")).withColumn("lines", F.count("*").over(bucket))
    typical = F.max(F.struct("copies", "hash", "n")).over(bucket)
    buckets = stored(placed.withColumn("most", typical).where("lines > 1").select("bucket", "hash", "n", F.col("most.hash").alias("typical"), F.col("most.n").alias("typical_n")))
    met = buckets.select("hash").distinct()
    slot = F.pmod("hash", F.lit(SLOTS)).alias("slot")
    slots = F.broadcast(met.select(slot).distinct())  # at most SLOTS numbers; keeps most other lines out of the shuffle
    texts = stored(_lines(docs).select("hash", "line", slot).join(slots, "slot", "left_semi").join(met, "hash", "left_semi").groupBy("hash").agg(F.first("line").alias("line")))
    stars = buckets.where("typical <> hash").where(_alike("n", "typical_n", similarity)).select(F.col("typical").alias("a"), F.col("hash").alias("b")).distinct()
    links = _linked(stars, texts, similarity)
    more = _linked(_crossing(buckets, components(links), texts, similarity), texts, similarity)
    classed = lines.join(components(links.union(more)).withColumnRenamed("node", "hash"), "hash", "left").where("copies > 1 or component is not null").withColumn("class", F.coalesce("component", "hash"))
    keeper = classed.groupBy("class").agg(F.min(F.struct("first", "hash")).alias("keeper"))
    decided = classed.join(keeper, "class").select("hash", F.when(F.col("keeper.hash") == F.col("hash"), F.col("first")).alias("kept_in"))
    # Places are gathered before the join, so that adaptive execution can split the copies of a common line.
    copies = _lines(docs).groupBy("doc_id", "hash").agg(F.sort_array(F.collect_list("place")).alias("places")).join(decided, "hash")
    dropped = F.when(F.col("doc_id") == F.col("kept_in"), F.slice("places", 2, F.size("places"))).otherwise(F.col("places"))
    return copies.select("doc_id", dropped.alias("places")).where("size(places) > 0").groupBy("doc_id").agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("dropped"))


def dedup_lines(df: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``df`` with repeated lines cut from ``text``, and ``lines_dropped``, their number (replacing a column of that name)."""
    joined = df.join(repeated_places(df, similarity).withColumnRenamed("dropped", "_dropped_places"), "doc_id", "left").select(*df.columns, "_dropped_places")
    places = F.col("_dropped_places")

    def left(lines: Column) -> Column:
        """The runs of lines between the dropped ones."""
        starts, ends = F.concat(F.array(F.lit(-1)), places), F.concat(places, F.array(F.size(lines)))
        return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 2, F.greatest(b - a - 1, F.lit(0)))))

    # The outer transform binds the lines, so that they are split once.
    cut = F.array_join(F.get(F.transform(F.array(F.split("text", "\n", -1)), left), F.lit(0)), "\n")
    out = joined.withColumn("text", F.when(places.isNull(), F.col("text")).otherwise(cut))
    return out.withColumn("lines_dropped", F.when(places.isNull(), F.lit(0)).otherwise(F.size(places))).drop("_dropped_places")
