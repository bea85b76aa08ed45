"""Byte-pair encoding of texts by guessing and checking, and decoding.

A word's encoding is right exactly when every two neighbouring tokens are
compatible: encoding the two tokens' joined bytes gives the two tokens back.  So
each new word is first cut greedily into the longest tokens; all neighbouring
pairs of a block of new words are then checked at once with numpy; and only words
with an incompatible pair go through the exact merge loop.  Encoded words are kept
in a bounded table, since most words of a text have been seen before.

Reads the JSON file of a byte-level BPE tokenizer whose splitter uses the usual
English contractions pattern.  Null texts count as empty and have no ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from storefront.llm import texts

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _latin_words() -> re.Pattern:
    """WORDS for texts of Latin letters only, with the classes spelled out, which is twice as fast."""
    letters, numbers = ("".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == kind) for kind in "LN")
    blank = r"\t-\r \x85\xa0"
    return re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?(?:[{letters}]+|[{numbers}]+|[^{blank}{letters}{numbers}]+)|[{blank}]+(?![^{blank}])|[{blank}]+")


LATIN_WORDS = _latin_words()
NOT_LATIN = re.compile("[^\\x00-\\u024f]")
# Outside these blocks, libraries of different Unicode versions may class a character differently.
UNSETTLED = regex.compile("[^\\u0000-\\u0557\\u1e00-\\u206f\\u20a0-\\u2bff\\u3000-\\u9fff\\uac00-\\ud7a3]")
TABLE_WORDS = 300_000
BLOCK_CHARS = 1 << 19
NEVER = 2**31 - 1


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(b if b in plain else next(others)): b for b in range(256)}


@lru_cache(maxsize=1)
def _other_words():
    from tokenizers.pre_tokenizers import ByteLevel

    return ByteLevel(add_prefix_space=False, use_regex=True)


def words_of(text: str) -> list[str]:
    """The pieces of ``text`` that merges never cross."""
    if text.isascii() or NOT_LATIN.search(text) is None:
        return LATIN_WORDS.findall(text)
    if UNSETTLED.search(text) is None:
        return WORDS.findall(text)
    return [text[a:b] for _, (a, b) in _other_words().pre_tokenize_str(text)]


class Codec:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        vocab = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.pieces = [b""] * size
        for t, i in [*vocab.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.pieces[i] = t
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1)
        keys, self.made = [], []
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = (vocab[bytes(letters[c] for c in x)] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = vocab[self.pieces[a] + self.pieces[b]]
            if self.born[whole] < 0:
                self.left[whole], self.right[whole], self.born[whole] = a, b, rank
            keys.append(a * size + b)
            self.made.append(whole)
        self.size = size
        self.merge_rank = {k: r for r, k in reversed(list(enumerate(keys)))}
        self.pair_keys, first = np.unique(np.array(keys, np.int64), return_index=True)
        self.pair_ranks = first
        self.usable = self._usable(vocab)
        self.tokens = {t: i for t, i in vocab.items() if self.usable[i]}
        self.starts = {t[:k]: -1 for t in self.tokens for k in range(1, len(t))} | self.tokens
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.table: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.path = path

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, joined: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge across the border of tokens a and b comes before those inside them.

        Walks back in time: the later-made of the two border tokens is undone until
        both are single bytes.  ``joined`` gives the rank of the merge that joins a
        and b on purpose; no other merge across the border may come before it.
        """
        a, b = a.copy(), b.copy()
        until_a = np.full(len(a), NEVER) if joined is None else joined.copy()
        until_b = until_a - (joined is not None)
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            r = self._ranks(x, y)
            clash = (r < until_a[live]) & (r <= until_b[live])
            good[live[clash]] = False
            bx, by = self.born[x], self.born[y]
            on = ~clash & ((bx >= 0) | (by >= 0))
            live, x, y, bx, by = live[on], x[on], y[on], bx[on], by[on]
            back = by >= bx
            until_b[live[back]], b[live[back]] = by[back], self.left[y[back]]
            until_a[live[~back]], a[live[~back]] = bx[~back], self.right[x[~back]]
        return good

    def _usable(self, vocab: dict[bytes, int]) -> np.ndarray:
        """Tokens that encoding their own bytes gives back."""
        usable = np.zeros(self.size, bool)
        usable[[i for t, i in vocab.items() if len(t) == 1]] = True
        made = np.flatnonzero(self.born >= 0)
        made = made[np.argsort(self.born[made])]
        fits = self.compatible(self.left[made], self.right[made], self.born[made])
        for i, ok in zip(made.tolist(), fits.tolist(), strict=True):
            usable[i] = ok and usable[self.left[i]] and usable[self.right[i]]
        return usable

    def _guess(self, word: bytes) -> list[int]:
        """The longest usable token, again and again."""
        out, at, n, starts = [], 0, len(word), self.starts
        while at < n:
            end = at + 1
            while (found := starts.get(word[at:end])) is not None:
                if found >= 0:
                    best, upto = found, end
                if end == n:
                    break
                end += 1
            out.append(best)
            at = upto
        return out

    def merged(self, word: bytes) -> list[int]:
        """The exact merge loop: the earliest merge, leftmost first, until none applies."""
        rank, size = self.merge_rank, self.size
        out = [self.tokens[word[i:i + 1]] for i in range(len(word))]
        ranks = [rank.get(a * size + b, NEVER) for a, b in zip(out, out[1:], strict=False)]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best) if len(ranks) < 1000 else -1
            if i < 0:  # a very long word: all places of this merge in one pass
                kept, i = [], 0
                while i < len(out):
                    joins = i < len(ranks) and ranks[i] == best
                    kept.append(self.made[best] if joins else out[i])
                    i += 1 + joins
                out = kept
                ranks = [rank.get(a * size + b, NEVER) for a, b in zip(out, out[1:], strict=False)]
                continue
            out[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank.get(out[i - 1] * size + out[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank.get(out[i] * size + out[i + 1], NEVER)
        return out

    def learn(self, words: list[str]) -> None:
        """Add the encodings of new words (pieces that merges never cross) to the table."""
        raw = [w.encode() for w in words]
        guesses = [self._guess(w) for w in raw]
        sizes = np.array([len(g) for g in guesses])
        flat = np.fromiter((i for g in guesses for i in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failing = np.zeros(len(words), bool)
        failing[owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]] = True
        for i in np.flatnonzero(failing).tolist():
            guesses[i] = self.merged(raw[i])
        for w, g in zip(words, guesses, strict=True):
            self.table[w] = np.array(g, "<u4").tobytes()

    def _look_up(self, words: set[str]) -> None:
        """Make sure that the table has ``words``; when it is full, it becomes the older table and a new one begins."""
        new = [w for w in words if w not in self.table]
        if len(self.table) + len(new) > TABLE_WORDS:
            self.older, self.table = self.table, {}
            new = list(words)
        self.table |= {w: self.older[w] for w in new if w in self.older}
        if new := [w for w in new if w not in self.table]:
            self.learn(new)

    def _encode_all(self, parts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        words = [words_of(p) for p in parts]
        self._look_up({w for ws in words for w in ws})
        return [b"".join(map(self.table.__getitem__, ws)) for ws in words]

    def encode(self, texts_: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts_]
        owners, parts, held = [], [], 0

        def settle() -> None:
            for i, ids in zip(owners, self._encode_all(parts), strict=True):
                out[i].append(ids)
            owners.clear()
            parts.clear()

        for i, text in enumerate(texts_):
            for part in self.splitter.split(text) if self.splitter else [text]:
                if part in self.special:
                    settle()
                    out[i].append(np.array([self.special[part]], "<u4").tobytes())
                    continue
                for piece in texts.pieces(part, BLOCK_CHARS):
                    owners.append(i)
                    parts.append(piece)
                    held += len(piece)
                    if held >= BLOCK_CHARS:
                        settle()
                        held = 0
        settle()
        return [b"".join(x) for x in out]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """This Python process's codec for a tokenizer file."""
    return Codec(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(df: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its key and ``ids``, packed as little-endian unsigned 32-bit integers."""
    source = df.select(df[key].alias("key"), df[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(path)
        for batch in batches:
            for first, run in texts.blocks(batch.column("text"), 4 * BLOCK_CHARS):
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, len(run)), pa.array(c.encode(run), pa.binary())], names=["key", "ids"])

    return source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the column ``text``, decoded from ``ids`` (null ids: an empty text)."""
    from pyspark.sql.types import StringType, StructType

    schema = StructType([*encoded.schema.fields]).add("text", StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts_ = pa.array([c.decode(x.as_py() or b"") for x in part.column("ids")], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts_], names=[*part.schema.names, "text"])

    return encoded.mapInArrow(run, schema)
