"""Which lines of a bucket are compared, on lines of random words made up for the test."""

import random

from pyspark.sql import functions as F

from storefront.llm import line_dedup


def test_only_lines_that_may_be_similar_are_compared(spark):
    draw = random.Random(4)
    words = lambda n: " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n))
    passage = words(15)
    texts = [f"{passage} {words(15)}" for _ in range(30)]
    texts += [text[:-8] + "changed." for text in texts[:3]]
    lines = spark.createDataFrame(list(enumerate(texts)), "hash long, line string")
    buckets = lines.select(F.lit(1).cast("long").alias("bucket"), "hash", F.size(line_dedup._shingles(F.col("line"))).alias("n"), F.lit(-1).cast("long").alias("typical"))
    classes = spark.createDataFrame([], "node long, component long")
    found = line_dedup._crossing(buckets, classes, lines, 0.8).collect()
    assert sorted(map(tuple, found)) == [(0, 30), (1, 31), (2, 32)]
