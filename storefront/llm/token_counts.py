"""How many tokens each text has, counted without making its ids.

Merges never cross the border between two pre-tokens (a word with the blank before it, a
number, a run of marks), so a text has as many tokens as its pre-tokens have together.
Every distinct pre-token of the corpus is encoded once, and each text only needs to know
how often it holds which.

Few pre-tokens make up most of any text.  Those with at least one in ``SHARE`` of all
occurrences go to every task as a table: they are at most ``SHARE``, and about a fifteenth of
that in natural text, however large the corpus.  The others meet their counts in a join,
where none of them is frequent enough to crowd a task.

Reads the JSON file of a byte-level BPE tokenizer whose splitter uses the usual English
contractions pattern.  Its special tokens count as one where a text spells them out.
Null texts count as empty.  Repeated rows are counted each on their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storefront.llm import bpe, texts
from storefront.llm.common import stored

SHARE = 1 << 22
TABLE_WORDS = 300_000
BLOCK_CHARS = 1 << 20


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _pre_tokens(path: str) -> Callable[[str], Counter]:
    """A function from a text to how often it holds each pre-token; special tokens are some too."""
    special = {t.content for t in _tokenizer(path).get_added_tokens_decoder().values()}
    border = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def count(text: str) -> Counter:
        found: Counter = Counter()
        for part in border.split(text) if border else [text]:
            if part in special:
                found[part] += 1
                continue
            for piece in texts.pieces(part, BLOCK_CHARS):
                found.update(bpe.words_of(piece))
        return found

    return count


def piece_counts(source: DataFrame, path: str) -> DataFrame:
    """Every distinct pre-token of the texts: word, times (its occurrences) and n_tokens."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, found = _pre_tokens(path), Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "times"])
        for batch in batches:
            for text in texts.values(batch.column("text")):
                found.update(count(text))
                if len(found) > TABLE_WORDS:
                    yield table()
                    found.clear()
        yield table()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = _tokenizer(path).encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
            yield batch.append_column("n_tokens", pa.array(map(len, encoded), pa.int64()))

    distinct = source.select("text").mapInArrow(words, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    return distinct.mapInArrow(encode, "word string, times long, n_tokens long")


def count_tokens(df: DataFrame, path: str, share: int = SHARE) -> DataFrame:
    """doc_id, n_bytes (in UTF-8) and n_tokens of every row of ``df``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = df.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    sizes = stored(piece_counts(source, path))
    least = (sizes.agg(F.sum("times")).first()[0] or 0) / share
    often = sizes.where(F.col("times") >= least).select("word", "n_tokens").toArrow()  # at most ``share`` rows
    known = dict(zip(often["word"].to_pylist(), often["n_tokens"].to_pylist(), strict=True))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text the tokens of its frequent pre-tokens, and a row for each other pre-token."""
        count = _pre_tokens(path)
        for batch in batches:
            for first, run in texts.blocks(batch.column("text"), BLOCK_CHARS):
                rows, words, times = [], [], []
                for i, text in enumerate(run, first):
                    total = 0
                    for word, n in count(text).items():
                        if (size := known.get(word)) is not None:
                            total += n * size
                        else:
                            rows.append(i)
                            words.append(word)
                            times.append(n)
                    rows.append(i)
                    words.append(None)
                    times.append(total)
                place = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(place) for c in ("row", "doc_id", "n_bytes")), pa.array(words, pa.string()), pa.array(times, pa.int64())],
                                                 names=["row", "doc_id", "n_bytes", "word", "n"])

    kind = source.schema["doc_id"].dataType.simpleString()
    parts = stored(source.mapInArrow(add_up, f"row long, doc_id {kind}, n_bytes long, word string, n long"))
    rare = parts.where("word is not null").join(sizes.where(F.col("times") < least).select("word", "n_tokens"), "word")
    both = parts.where("word is null").select("row", "doc_id", "n_bytes", "n").union(rare.select("row", "doc_id", "n_bytes", F.col("n") * F.col("n_tokens")))
    return both.groupBy("row", "doc_id", "n_bytes").agg(F.sum("n").alias("n_tokens")).drop("row")
