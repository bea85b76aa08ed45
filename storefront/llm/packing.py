"""Packing documents into training sequences of at most ``room`` tokens.

Documents are tokenized, closed with an end id, and cut into full sequences and one
remainder.  Only the histogram of piece lengths decides how pieces share sequences:
lengths are placed longest first, each into the sequences with the most room left
("shortest pack first"), a whole group of equal sequences at a time.  The result is a
list of patterns with counts, whose size depends on ``room`` and not on the number of
documents.  Pieces find their place by their rank among pieces of equal length.

Null and empty texts hold the end id alone.  Repeated rows are packed each on their own.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storefront.llm import texts
from storefront.llm.common import kept

TABLE_WORDS = 300_000
BLOCK_CHARS = 1 << 20


def _latin_pieces() -> re.Pattern:
    """What the tokenizer encodes on its own, in lower-case texts of Latin letters only."""
    letters, numbers = ("".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == kind) for kind in "LN")
    return re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{letters}]+|[{numbers}]|[^\\t-\\r \\x85\\xa0{letters}{numbers}]+")


LATIN_PIECES = _latin_pieces()
NOT_LATIN = re.compile("[^\\x00-\\u012f\\u0131-\\u024f]")  # nor a capital that is two characters in lower case


class WordCodec:
    """Token ids of texts whose tokens never cross a blank, with a bounded table of what was seen."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.table: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[str], pieces: bool) -> None:
        """Add new words to the table.  Pieces are encoded in one text, since each ends with a token that only ends one."""
        if pieces:
            ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
            upto = 4 * (np.flatnonzero(self.ends[ids]) + 1)
            if len(upto) == len(words):
                raw = ids.tobytes()
                self.table.update(zip(words, map(raw.__getitem__, map(slice, [0, *upto[:-1].tolist()], upto.tolist())), strict=True))
                return
        for word, x in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.table[word] = np.array(x.ids, "<u4").tobytes()

    def encode(self, run: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        plain = [NOT_LATIN.search(t) is None and not any(s in t for s in self.special) for t in run]
        words = [LATIN_PIECES.findall(t.lower()) if simple else t.replace("\n", " ").split(" ") for t, simple in zip(run, plain, strict=True)]
        seen = [{w for ws, simple in zip(words, plain, strict=True) if simple == kind for w in ws} for kind in (True, False)]
        if len(self.table) + sum(w not in self.table for kind in seen for w in kind) > TABLE_WORDS:
            self.older, self.table = self.table, {}
        for kind, pieces in zip(seen, (True, False), strict=True):
            new = [w for w in kind if w not in self.table]
            self.table |= {w: self.older[w] for w in new if w in self.older}
            new = [w for w in new if w not in self.table]
            for at in range(0, len(new), 10_000):
                self._learn(new[at:at + 10_000], pieces)
        return [b"".join(map(self.table.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=2)
def word_codec(path: str) -> WordCodec:
    """This Python process's codec for a tokenizer file."""
    return WordCodec(path)


def cut(df: DataFrame, path: str, end_id: int, room: int, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, start, length, ids_crc32, doc_tokens and, if asked for, ids."""
    source = df.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, end = word_codec(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                rows = []
                for i, ids in enumerate(codec.encode(block)):
                    ids += end
                    for start in range(0, len(ids) // 4, room):
                        piece = ids[4 * start:4 * (start + room)]
                        rows.append((first + i, start, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if with_ids else None))
                row, *columns = zip(*rows, strict=True)
                arrays = [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns[:4])]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    arrays, names = [*arrays, pa.array(columns[4], pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids)


def plan(histogram: dict[int, int], room: int) -> pd.DataFrame:
    """Where pieces go, by length and rank: length, rank, sequence, offset, times; sorted by length and rank.

    From ``rank`` on, each sequence from ``sequence`` on takes ``times`` pieces of that
    length, beginning at ``offset``.
    """
    heap: list[tuple[int, int, int, tuple]] = []  # (tokens held, tie, count of sequences, their lengths)
    ties = iter(range(1 << 60))
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and heap and heap[0][0] + length <= room:
            held, _, count, lengths = heapq.heappop(heap)
            took = min(count, left)
            if took < count:
                heapq.heappush(heap, (held, next(ties), count - took, lengths))
            times = 1
            if took == count and took * 2 <= left:  # while these stay the emptiest, they take this length again
                ahead = heap[0][0] if heap else room
                times = max(1, min(left // took, (min(ahead, room - length) - held) // length))
            left -= took * times
            heapq.heappush(heap, (held + length * times, next(ties), took, (*lengths, (length, times))))
        for times, count in ((room // length, left // (room // length)), (left % (room // length), 1)):
            if left and times and count:  # no sequence has room: open new ones, each as full of this length as it gets
                heapq.heappush(heap, (length * times, next(ties), count, ((length, times),)))
    rows, used, sequence = [], dict.fromkeys(histogram, 0), 0
    for _, _, count, lengths in heap:
        offset = 0
        for length, times in lengths:
            rows.append((length, used[length], sequence, offset, times))
            used[length] += count * times
            offset += length * times
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset", "times"], dtype="int64").sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """``pieces`` (one row each, with a ``length`` up to ``room``) with sequence_id and offset."""
    pieces, columns = kept(pieces), pieces.columns
    placed = pieces.withColumn("part", F.spark_partition_id())
    counts = kept(placed.groupBy("length", "part").count())
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``room`` rows
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = [c for c in ("doc_id", "start", "ids_crc32") if c in columns]
    ranked = (placed.withColumn("row", F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1)
              .join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("row")))
    places = plan(histogram, room)
    starts = places["length"].to_numpy() << 45 | places["rank"].to_numpy()
    at = {c: places[c].to_numpy() for c in ("length", "rank", "sequence", "offset", "times")}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            i = np.searchsorted(starts, length << 45 | rank, "right") - 1
            sequence, turn = np.divmod(rank - at["rank"][i], at["times"][i])
            found = [pa.array(at["sequence"][i] + sequence), pa.array(at["offset"][i] + turn * length)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *found], names=[*columns, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.select(*columns, "rank").mapInArrow(find, schema)


def pack_documents(df: DataFrame, path: str, room: int = 4096, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Documents cut into pieces and placed in sequences: one row per piece."""
    return pack(cut(df, path, end_id, room, with_ids), room)
