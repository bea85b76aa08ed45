"""Document fingerprints that add up over paragraphs.

A fingerprint is the sum of one wide vector for each paragraph (line) of the text, so the order
of paragraphs does not matter and a changed paragraph is one subtraction and one
addition (``combine``), without the rest of the text.  The vector has two parts:

* 8 lanes modulo 2**64, hashed from the paragraph's exact bytes: equal sums mean equal
  multisets of paragraphs;
* 128 lanes modulo 2**32, in which every three neighbouring words add or take one
  (a line of fewer words does so as a whole): the angle
  between two such sums estimates how much of the wording two texts share.

Null texts count as empty; an empty text is one empty paragraph.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from storefront.llm import texts
from storefront.llm.common import kept

EXACT, LIKE = 8, 128
RUN = 3
SHIFT = 128
BLOCK_CHARS = 1 << 18


def _packed(lanes: np.ndarray) -> bytes:
    """Likeness lanes with all lowest bytes first, then the next: the higher ones are mostly alike and compress well."""
    return lanes.astype("<i4").view(np.uint8).reshape(LIKE, 4).T.tobytes()


def _lanes(fingerprint: bytes) -> np.ndarray:
    return np.frombuffer(fingerprint[8 * EXACT:], np.uint8).reshape(4, LIKE).T.copy().view("<i4").ravel()


def fingerprints(run: list[str]) -> list[bytes]:
    """Each text's fingerprint: the exact lanes, then the likeness lanes, little-endian."""
    cut = [t.split("\n") for t in run]
    lines = [x for c in cut for x in c]
    first = np.concatenate(([0], np.cumsum([len(c) for c in cut])))
    hashed = b"".join([hashlib.blake2b(x.encode("utf-8", "replace")).digest() for x in lines])
    exact = np.add.reduceat(np.frombuffer(hashed, "<u8").reshape(-1, EXACT), first[:-1], axis=0)
    words, counts = texts.word_hashes(lines)
    owner = np.repeat(np.repeat(np.arange(len(run)), np.diff(first)), counts)
    line = np.repeat(np.arange(len(lines)), counts)
    n = max(0, len(words) - RUN + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(RUN):
        joined = texts.mix(joined * np.uint64(3) + words[k:k + n])
    whole = line[:n] == line[len(line) - n:]
    short = np.flatnonzero((counts > 0) & (counts < RUN))
    start, alone = (np.cumsum(counts) - counts)[short], counts[short].astype(np.uint64)
    for k in range(RUN - 1):
        more = counts[short] > k
        alone[more] = texts.mix(alone[more] * np.uint64(3) + words[start[more] + k])
    joined = np.concatenate((joined[whole], alone))
    owner = np.concatenate((owner[:n][whole], np.repeat(np.arange(len(run)), np.diff(first))[short]))
    lane = (joined & np.uint64(LIKE - 1)).astype(np.int64)
    sign = 1.0 - 2.0 * ((joined >> np.uint64(20)) & np.uint64(1)).astype(np.float64)
    like = np.bincount(owner * LIKE + lane, sign, len(run) * LIKE).astype(np.int64).astype("<i4").reshape(-1, LIKE)
    return [a.tobytes() + _packed(b) for a, b in zip(exact.astype("<u8"), like, strict=True)]


def shifted(fingerprint: bytes, by: int) -> bytes:
    """The fingerprint with ``by`` added to its likeness lanes: with ``SHIFT``, small ones differ in their lowest byte only and compress better."""
    return fingerprint[:8 * EXACT] + _packed(_lanes(fingerprint) + np.int32(by))


def combine(a: bytes, b: bytes, sign: int = 1) -> bytes:
    """The fingerprint of both texts' paragraphs together, or with ``sign`` -1 of a's without b's."""
    exact = [np.frombuffer(x[:8 * EXACT], "<u8") for x in (a, b)]
    like = [_lanes(x) for x in (a, b)]
    exact, like = (x + y if sign > 0 else x - y for x, y in (exact, like))
    return exact.tobytes() + _packed(like)


def likeness(a: bytes, b: bytes) -> float:
    """How much wording two fingerprinted texts share, from 0 to 1; equal fingerprints give 1."""
    if a == b:
        return 1.0
    x, y = (_lanes(v).astype(np.float64) for v in (a, b))
    size = x @ x + y @ y
    return float(min(1.0, max(0.0, 2 * (x @ y) / size))) if size else 0.0


def fingerprinted(df: DataFrame, text: str = "text", name: str = "fingerprint", shift: int = 0) -> DataFrame:
    """``df`` with the binary column ``name`` in place of ``text``, ``shifted`` if asked for."""
    rest = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in texts.blocks(batch.column(text), BLOCK_CHARS):
                found = fingerprints(block)
                found = pa.array([shifted(x, shift) for x in found] if shift else found, pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, len(block)) for c in rest), found], names=[*rest, name])

    return df.mapInArrow(run, StructType([*(df.schema[c] for c in rest), StructField(name, BinaryType())]))


def followers(ids: DataFrame) -> DataFrame:
    """Each distinct doc_id with the next larger one as next_id; the largest gets the smallest."""
    ranged = kept(ids.where("doc_id is not null").select("doc_id").distinct().repartitionByRange("doc_id")).withColumn("part", F.spark_partition_id())
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))  # a row for each partition
    order = Window.orderBy("part")
    after = firsts.select("part", F.coalesce(F.lead("first").over(order), F.min("first").over(Window.partitionBy())).alias("after"))
    return (ranged.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
            .join(F.broadcast(after), "part").select("doc_id", F.coalesce("next_id", "after").alias("next_id")))


def _compared(edited: DataFrame) -> DataFrame:
    """``edited`` with the fingerprints of ``text`` and ``edited`` in their place, and how alike the first is to the second and to next_fingerprint.

    All of it is made in one pass, so a task needs one Python worker and each text is sent there once.
    """
    rest = ["doc_id", "n_chars", "edited_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                rows = batch.slice(first, len(block))
                own, changed = fingerprints(block), fingerprints(list(texts.values(rows.column("edited"))))
                following = [None if x is None else shifted(x, -SHIFT) for x in rows.column("next_fingerprint").to_pylist()]
                near = [[None if b is None else likeness(a, b) for a, b in zip(own, other, strict=True)] for other in (changed, following)]
                found = [pa.array(own, pa.binary()), pa.array(changed, pa.binary()), *(pa.array(x, pa.float64()) for x in near)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in rest), *found], names=[*rest, *(c.name for c in added)])

    added = [StructField("fingerprint", BinaryType()), StructField("edited_fingerprint", BinaryType()), StructField("near_edited", DoubleType()), StructField("near_next", DoubleType())]
    return edited.mapInArrow(run, StructType([*(edited.schema[c] for c in rest), *added]))


def compare_with_edits(df: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, whose last quarter comes from the next document's start.

    Rows without an id have no next document: their copy loses its last quarter, and
    near_next is null.  Of rows that share an id, the smallest start and the smallest
    fingerprint stand for the next document.
    """
    docs = df.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    named = docs.where("doc_id is not null")
    sizes = named.select("doc_id", F.length("text").alias("n")).groupBy("doc_id").agg(F.floor(F.max("n") / 4).cast("int").alias("room"))
    pairs = kept(followers(named).join(sizes, "doc_id").withColumnRenamed("doc_id", "for_id").withColumnRenamed("next_id", "doc_id"))
    following = fingerprinted(named.join(pairs, "doc_id").select(F.col("for_id").alias("doc_id"), F.expr("left(text, room)").alias("tail"), "text"), name="next_fingerprint", shift=SHIFT)
    starts = following.groupBy("doc_id").agg(F.min("tail").alias("tail"), F.min("next_fingerprint").alias("next_fingerprint"))
    joined = named.join(starts, "doc_id").unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    size = F.length("text")
    edited = joined.select("doc_id", size.cast("long").alias("n_chars"), "text", "next_fingerprint",
                           F.concat(F.left("text", size - F.floor(size / 4).cast("int")), F.left(F.coalesce("tail", F.lit("")), F.floor(size / 4).cast("int"))).alias("edited"))
    both = _compared(edited.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)))
    return both.select("doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"), F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")
