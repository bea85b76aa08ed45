"""Chat formatting with any template, and the loss mask found by watching it render.

A template is a function from turns to text and is never looked into.  Each
conversation is rendered turn by turn: the output for k turns must hold the output for
k - 1 turns with one new span, which is the new turn's span.  A template that changes
what it wrote for earlier turns is reported (``rewrites_history``) and gets no loss
mask.  Inside an assistant turn, rendering it once more with a marker in place of the
text shows where the text itself lies.

``chatml`` is the template at hand.  It breaks up control strings inside texts with a
backslash, and ``parse_chatml`` takes the backslash out again.

A template sees every turn with its whole history, so long conversations cost more than
in proportion to their turns.  Turns are ordered by turn, role and text; null turns come first; null
texts and roles are empty.  Rows without a conversation id make up a conversation of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "\ue000"
Turns = list[tuple[str, str]]
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _CONTROL.sub(lambda m: f"<{m[1]}\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"<{m[1]}|", text)


def chatml(turns: Turns) -> str:
    return "".join([f"<|im_start|>{escape(role)}<|im_sep|>{escape(text)}<|im_end|>\n" for role, text in turns])


def parse_chatml(formatted: str) -> Turns:
    """The turns that ``chatml`` rendered."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _grown(before: str, upto: int, after: str) -> tuple[int, int] | None:
    """The span that ``after`` has more than ``before``, which holds turns up to ``upto``; None if it changed otherwise."""
    tail = len(before) - upto
    end = len(after) - tail
    if end < upto or not after.startswith(before[:upto]) or (tail and not after.endswith(before[upto:])):
        return None
    return upto, end


def render(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[dict] | None]:
    """The formatted text and each turn's role, span and text span; None for the spans if the template rewrites history."""
    before, upto, spans = template([]), None, []
    for k in range(1, len(turns) + 1):
        after = template(turns[:k])
        if upto is None:  # the first turn goes where the outputs begin to differ
            upto = next((i for i, (a, b) in enumerate(zip(before, after, strict=False)) if a != b), min(len(before), len(after)))
        found = _grown(before, upto, after)
        if found is None:
            return template(turns), None
        role, text = turns[k - 1]
        marked = template([*turns[:k - 1], (role, MARK)])
        start = marked.find(MARK, found[0])
        end = len(after) - (len(marked) - start - 1)
        if start < 0 or end < start or marked[:start] != after[:start] or marked[start + 1:] != after[end:]:
            return template(turns), None
        spans.append({"role": role, "start": found[0], "end": found[1], "text_start": start, "text_end": end})
        before, upto = after, found[1]
    return before, spans


SPANS = pa.list_(pa.struct([("role", pa.string()), *((c, pa.int32()) for c in ("start", "end", "text_start", "text_end"))]))
FORMATTED = "formatted string, rewrites_history boolean, turns array<struct<role string, start int, end int, text_start int, text_end int>>"


def format_chats(df: DataFrame, template: Callable[[Turns], str] = chatml) -> DataFrame:
    """One row per conversation: conv_id, the text and the spans of its turns in code points."""
    rows = df.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, turns = None, []

        def table(kind: pa.DataType, done: list[tuple]) -> pa.RecordBatch:
            keys, formatted, spans = zip(*done, strict=True)
            columns = [pa.array(keys, kind), pa.array(formatted), pa.array([s is None for s in spans]), pa.array(spans, SPANS)]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "rewrites_history", "turns"])

        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for this, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turns and this != key:
                    done.append((key, *render(turns, template)))
                    turns = []
                key = this
                turns.append((role, text))
            if done:
                yield table(kind, done)
        if turns:
            yield table(kind, [(key, *render(turns, template))])

    return dealt.mapInArrow(run, f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {FORMATTED}")


def read_back(examples: DataFrame, parse: Callable[[str], Turns] = parse_chatml, plain: Callable[[str], str] = unescape) -> DataFrame:
    """Digests of each conversation, read from its formatted text alone.

    n_turns and turns_sha256 cover role and text of every turn as parsed; loss_chars and
    loss_sha256 the assistant texts under the loss mask.
    """
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(formatted: str, spans: list[dict] | None) -> tuple:
        turns = parse(formatted)
        learned = "".join(plain(formatted[s["text_start"]:s["text_end"]]) for s in spans or [] if s["role"] == "assistant")
        hashed = [hashlib.sha256(text.encode()).hexdigest() for text in ("".join(f"{role}\n{text}\n" for role, text in turns), learned)]
        return len(turns), hashed[0], len(learned), hashed[1], len(formatted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [digests(x.as_py(), s.as_py()) for x, s in zip(batch.column("formatted"), batch.column("turns"), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, zip(*found, strict=True))], names=["conv_id", *names])

    kind = examples.schema["conv_id"].dataType.simpleString()
    return examples.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
