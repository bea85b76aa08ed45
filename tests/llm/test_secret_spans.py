"""Secret spans against Python's own pattern search, and on a text with very many of them.

All credentials here are made up for the test.
"""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from storefront.llm import secrets

ALL_RANDOM = np.full(len(secrets.LETTERS) ** 2, 100.0)  # every string of two key characters or more is reported
PIECES = ["password = '", "token:", "api_key=", "AKIA" + "Q7" * 8, "AKIAQ7", "0123456789abcdef" * 2, "0123abc", "kZ8xQ2mVb7Rt5WcY9LpD", "/", ".", " ", " ", "é", "🎉 ", "\n", '"', "river-of_stone", "="]


def expected(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every span, found character by character."""
    fixed = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text) if len(m[2]) >= 12]
    fixed += [(m.start(), kind, m.end()) for kind, rule in ((1, secrets.ACCESS), (2, secrets.HEX)) for m in re.finditer(rule, text)]
    covered = {i for start, _, end in fixed for i in range(start, end)}
    rests = []
    for m in re.finditer(secrets.STRING, text):
        shown = "".join("#" if i in covered else "." for i in range(*m.span()))
        rests += [(m.start() + r.start(), 3, m.start() + r.end()) for r in re.finditer(r"\.{2,}", shown)]
    return sorted(fixed + rests)


def test_spans_and_replacements_equal_a_plain_search(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(40))) for _ in range(300)]
    texts.append("".join(draw.choice(PIECES) for _ in range(4000)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secret_spans] for r in secrets.find(df, ALL_RANDOM).collect()}
    clean = {r.doc_id: r.text for r in secrets.redact(df, ALL_RANDOM).collect()}
    for i, text in enumerate(texts):
        assert spans[i] == expected(text), text
        at, want = 0, ""
        for start, _, end in spans[i]:
            want += text[at:start] + secrets.PUT_INSTEAD if start >= at else ""
            at = max(at, end)
        assert clean[i] == want + text[at:]


def test_a_text_with_fifty_thousand_secrets(spark):
    draw = random.Random(5)
    text = " ".join("".join(draw.choice("0123456789abcdef") for _ in range(20)) for _ in range(50_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secrets.find(df, ALL_RANDOM).select(F.size("secret_spans")).first()[0] == 50_000
    assert secrets.redact(df, ALL_RANDOM).first().text == " ".join([secrets.PUT_INSTEAD] * 50_000)
