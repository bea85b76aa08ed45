"""Secrets in texts: fixed patterns, and random strings told apart by character statistics.

Four kinds of span are found, in code points with exclusive ends:

* ``assign``: a password, secret, token or API key that is given a value of 12 or more characters
* ``access``: an access key id, AKIA and at least 14 capitals or digits
* ``hex``: 16 or more lower-case hexadecimal digits
* ``random``: any other string of 16 or more key characters that looks random, or what the spans above leave of one

For the last, two Markov models of neighbouring characters, one of random strings and one of
ordinary words and identifiers, are trained from labelled samples; a string is reported when
the first explains it better by ``MARGIN`` nats.  Everything runs as SQL expressions.

Null texts count as empty.  Without samples the models agree on everything and only
the fixed patterns report.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MARGIN = 12.0
SAMPLES = 100_000
PUT_INSTEAD = "[SECRET]"
BLOCK = 256
SPAN = "struct<start: int, kind: int, end: int, value: string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """The array in consecutive pieces of at most BLOCK items."""
    return _let(items, lambda all: F.transform(F.sequence(F.lit(0), F.floor(F.size(all) / BLOCK).cast("int")), lambda i: F.slice(all, i * BLOCK + 1, BLOCK)))


def _running(items: Column, begin: Column, result: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What a running pass gives: ``step`` of a state and an item is the next state and a result, null for none.

    An addition to an array copies it, so results gather in blocks; time then grows with the number of items.
    """
    none, no_blocks = (F.expr(f"cast(array() as {kind})") for kind in (f"array<{result}>", f"array<array<{result}>>"))

    def add(state: Column, item: Column) -> Column:
        following, found = step(state["now"], item)
        return _let(found, lambda f: F.struct(following.alias("now"), F.when(f.isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(f))).alias("found")))

    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["now"].alias("now"), none.alias("found")), add)
        return _let(done, lambda d: F.struct(d["now"].alias("now"), F.concat(state["found"], F.array(d["found"])).alias("found")))

    return F.flatten(F.aggregate(_blocks(items), F.struct(begin.alias("now"), no_blocks.alias("found")), add_block, lambda s: s["found"]))


def _span(start: Column, kind: int, end: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))


def _spans(text: Column, pattern: str, kind: int, long_enough: int | None = None) -> Column:
    """All matches, leftmost first, as structs of start, kind, end and value.

    The pieces between matches and the matches themselves add up to the text, which gives the
    places.  With ``long_enough``, the value is the pattern's second group and shorter ones are dropped.
    """
    rule = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, rule, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, rule, F.lit(2 if long_enough else 0)).alias("value"))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["match"])
        return F.coalesce(end, start), F.when(F.length(part["value"]) >= (long_enough or 1), _span(start, kind, end, part["value"]))

    return F.when(text.rlike(pattern), _running(parts, F.lit(0), SPAN, place)).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def fixed_spans(text: Column) -> Column:
    """The spans of the fixed patterns, by start and then kind."""
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, 12), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))


def _strings(text: Column, fixed: Column, whole: bool = False) -> Column:
    """What the fixed spans leave of long strings of key characters: whole strings, or the parts between and beside the spans.

    With ``whole``, only strings that no fixed span overlaps.  One pass in order of start carries the
    latest string and the place up to which it is dealt with.
    """
    state = lambda at, string: F.struct(at.alias("at"), string["start"].alias("start"), string["end"].alias("end"), string["value"].alias("value"))
    last = _span(F.length(text), 3, F.length(text), F.lit(""))

    def cut(now: Column, item: Column) -> tuple[Column, Column]:
        is_string = item["kind"] == 3
        stop = F.when(is_string, now["end"]).otherwise(F.least(now["end"], item["start"]))
        kept = (now["at"] == now["start"]) & (stop == now["end"]) & (stop > now["at"]) if whole else stop > now["at"]
        part = _span(now["at"], 3, stop, F.substring(now["value"], now["at"] - now["start"] + 1, stop - now["at"]))
        at = F.greatest(now["at"], F.when(is_string, item["start"]).otherwise(item["end"]))
        return F.when(is_string, state(at, item)).otherwise(state(at, now)), F.when(kept, part)

    items = F.array_sort(F.concat(fixed, _spans(text, STRING, 3), F.array(last)))
    found = _running(items, state(F.lit(0), _span(F.lit(0), 3, F.lit(0), F.lit(""))), SPAN, cut)
    return F.when(text.rlike(STRING), found).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def samples(df: DataFrame, most: int = SAMPLES) -> DataFrame:
    """Labelled strings from the texts: what the fixed patterns catch is random, other long strings are not.

    At most ``most`` distinct strings of either label, picked by hash.
    """
    both = (df.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("fixed", fixed_spans(F.col("text")))
            .select(F.explode(F.concat("fixed", _strings(F.col("text"), F.col("fixed"), whole=True))).alias("s"))
            .groupBy(F.col("s.value").alias("value"), (F.col("s.kind") < 3).alias("random")).count())
    picked = [both.where(label).orderBy(F.xxhash64("value"), "value").limit(most) for label in ("random", "not random")]
    return picked[0].union(picked[1]).select("value", "random")


def train(labelled: DataFrame) -> np.ndarray:
    """Log ratios of how likely each character follows another in random and in ordinary strings.

    ``labelled`` has value and random.  Entry a * n + b is for character b after a, in the order of LETTERS.
    """
    n = len(LETTERS)
    pair = F.explode(F.expr("transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))"))
    rows = labelled.where("length(value) > 1").select("random", pair.alias("pair")).groupBy("random", "pair").count().collect()  # at most 2 n * n rows
    counts = np.zeros((2, n, n))
    for r in rows:
        if all(c in LETTERS for c in r["pair"]):
            counts[int(r["random"]), LETTERS.index(r["pair"][0]), LETTERS.index(r["pair"][1])] += r["count"]
    if not all(c.sum() for c in counts):
        return np.zeros(n * n)
    single = counts.sum(axis=1, keepdims=True) + 0.5
    likely = (counts + 5 * single / single.sum(axis=2, keepdims=True)) / (counts.sum(axis=2, keepdims=True) + 5)
    likely[1] = (likely[1] + 1 / n) / 2  # random strings may use any character next
    return np.log(likely[1] / likely[0]).ravel()


def _advantage(value: Column, ratios: np.ndarray) -> Column:
    """By how many nats the random model explains the string better."""
    table, n, letters = F.lit(ratios), len(LETTERS), F.lit(LETTERS)
    codes = F.transform(F.split(value, ""), lambda c: F.instr(letters, c) - 1)
    steps = F.zip_with(codes, F.slice(codes, 2, F.length(value)), lambda a, b: F.when(b.isNull(), F.lit(0.0)).otherwise(F.get(table, a * n + b)))
    return F.aggregate(steps, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))


def find(df: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``df`` with ``secret_spans``: all spans by start and then kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fixed = df.withColumn("_fixed_spans", fixed_spans(text))
    random = F.filter(_strings(text, F.col("_fixed_spans")), lambda s: _advantage(s["value"], ratios) > MARGIN)
    return fixed.withColumn("secret_spans", F.array_sort(F.concat("_fixed_spans", random))).drop("_fixed_spans")


def redact(df: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``df`` with every secret in ``text`` replaced by PUT_INSTEAD; overlapping spans are replaced together."""
    found, text = find(df, ratios), F.col("text").cast("string")
    end = _span(F.length(text), 3, F.length(text), F.lit(""))

    def keep(at: Column, span: Column) -> tuple[Column, Column]:
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.struct(at.alias("start"), span["start"].alias("end")))

    def cut(block: Column) -> Column:  # from a short piece of the text, so that no place is counted from the text's start
        first = F.get(block, F.lit(0))["start"]
        piece = F.substring(text, first + 1, F.get(block, F.size(block) - 1)["end"] - first)
        return _let(piece, lambda p: F.transform(block, lambda k: F.substring(p, k["start"] - first + 1, k["end"] - k["start"])))

    kept = _running(F.concat("secret_spans", F.array(end)), F.lit(0), "struct<start: int, end: int>", keep)
    clean = F.array_join(F.flatten(F.transform(F.filter(_blocks(kept), lambda b: F.size(b) > 0), cut)), PUT_INSTEAD)
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text"))).drop("secret_spans")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
