"""Reading texts inside Arrow tasks: row by row, in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

# A single space between two visible characters.
_WORD_GAP = regex.compile(r"\S \S")


def values(column: pa.Array) -> Iterator[str]:
    """The column's texts one at a time; null counts as empty."""
    for x in column:
        yield x.as_py() or ""


def pieces(text: str, size: int) -> Iterator[str]:
    """``text`` cut before single spaces between words, each piece about ``size`` characters."""
    at = 0
    while len(text) - at > size:
        gap = _WORD_GAP.search(text, at + size - 1)
        if gap is None:
            break
        yield text[at:gap.start() + 1]
        at = gap.start() + 1
    yield text[at:]


def blocks(column: pa.Array, size: int) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts of about ``size`` characters: (first row, texts)."""
    first, run, held = 0, [], 0
    for i, text in enumerate(values(column)):
        run.append(text)
        held += len(text)
        if held >= size:
            yield first, run
            first, run, held = i + 1, [], 0
    if run:
        yield first, run


_POWERS = np.ones(1, np.uint64)
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit scrambling of ``x``."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (ASCII white space between them, A-Z lower-cased) and each text's word count."""
    global _POWERS
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    ends_of_texts = np.cumsum([len(r) + 1 for r in raw])
    blank = _BLANK[data]
    inside = ~blank
    starts = np.flatnonzero(inside & np.concatenate(([True], blank[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    ends = np.flatnonzero(blank & np.concatenate(([False], inside[:-1])))
    lengths = ends - starts
    kept = _BYTE[_LOWER[data[inside]]]
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    if (longest := int(lengths.max())) > len(_POWERS):
        _POWERS = np.full(2 * longest, 0xD1342543DE82EF95, np.uint64)
        _POWERS[0] = 1
        _POWERS = np.cumprod(_POWERS, dtype=np.uint64)
    words = mix(np.add.reduceat(kept * _POWERS[place], first) + lengths.astype(np.uint64))
    upto = np.searchsorted(starts, ends_of_texts)
    return words, np.diff(np.concatenate(([0], upto)))


def runs(words: np.ndarray, width: int = 5) -> np.ndarray:
    """A hash of every ``width`` neighbouring words, also across texts."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(3) + words[k:k + n])
    return out


def shingle_sets(texts: list[str], width: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Fewer words make one shingle of the whole sequence; no words make none.
    """
    words, counts = word_hashes(texts)
    shingles = runs(words, width)
    out, at = [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(np.unique(shingles[at:at + n - width + 1]))
        elif n:
            short = np.uint64(n)
            for w in words[at:at + n]:
                short = mix(np.array([short], np.uint64) * np.uint64(3) + w, n)[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.empty(0, np.uint64))
        at += n
    return out
