"""Document quality from a kernel model over simple statistics of the text.

Each text becomes a short vector of statistics (``STATISTICS``).  Random Fourier
features make a linear model on them act like one with a Gaussian kernel; its ridge
weights solve normal equations that every partition sums for itself.  Isotonic
regression on labelled rows kept out of the fit turns the model's output into a
probability.

Null and empty texts have all statistics zero and are scored like any other text.  Without
any labels, every score is 0.5.  Repeated labels of a document each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm import texts
from storefront.llm.common import crc_group, kept

STATISTICS = ("log words", "log word length", "lower-case letters", "capitals", "digits", "blanks", "line breaks", "sentence marks",
              "other marks", "bytes beyond ASCII", "distinct words", "most frequent word", "repeats of the word before", "log words a line")
WAVES = 192
RIDGE = 1e-2
BINS = 512
BLOCK_CHARS = 1 << 20


def _classes() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    for k, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r", b"\n", b".,;:'\"?()-"), 1):
        kinds[[*members]] = k
    kinds[128:] = 7
    return kinds


CLASSES = _classes()


def statistics(run: list[str]) -> np.ndarray:
    """One row of STATISTICS for each text."""
    raw = [t.encode("utf-8", "replace") for t in run]
    sizes = np.array([len(r) for r in raw])
    owner = np.repeat(np.arange(len(run)), sizes)
    kinds = np.bincount(owner * 8 + CLASSES[np.frombuffer(b"".join(raw), np.uint8)], minlength=8 * len(run)).reshape(-1, 8)
    words, counts = texts.word_hashes(run)
    of = np.repeat(np.arange(len(run)), counts)
    ordered = np.lexsort((words, of))
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[ordered][1:] != words[ordered][:-1]) | (of[ordered][1:] != of[ordered][:-1])
    at = np.flatnonzero(fresh)
    times = np.diff(np.append(at, len(words)))
    most = np.zeros(len(run))
    np.maximum.at(most, of[ordered][at], times)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    n, size = np.maximum(counts, 1), np.maximum(sizes, 1)
    share = kinds / size[:, None]
    out = np.column_stack((np.log1p(counts), np.log1p((sizes - kinds[:, 4] - kinds[:, 5]) / n), share[:, 1], share[:, 2], share[:, 3], share[:, 4], share[:, 5], share[:, 6],
                           share[:, 0], share[:, 7], np.bincount(of[ordered][at], minlength=len(run)) / n, most / n, np.bincount(of[again], minlength=len(run)) / n,
                           np.log1p(counts / (1 + kinds[:, 5]))))
    out[sizes == 0] = 0
    return out


def measured(df: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text."""
    source = df.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in texts.blocks(batch.column("text"), BLOCK_CHARS):
                rows = pa.array(list(statistics(block)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(block)), rows], names=["doc_id", "x"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, x array<double>")


class Waves:
    """Random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 11):
        draw = np.random.Generator(np.random.PCG64(seed))
        self.mean, self.scale = mean, 1 / np.maximum(spread, 1e-3)
        self.tilt = draw.normal(size=(len(mean), WAVES)) / np.sqrt(2 * len(mean))
        self.shift = draw.uniform(0, 2 * np.pi, WAVES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) * self.scale, -6, 6)
        return np.column_stack((np.ones(len(x)), np.sqrt(2 / WAVES) * np.cos(z @ self.tilt + self.shift)))


def _normal_equations(train: DataFrame, waves: Waves) -> np.ndarray:
    """Sums over all rows of [features, label] times itself; each partition hands on one sum."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                z = np.column_stack((waves(np.stack(batch["x"])), batch["y"]))
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"][:1], "sums": [np.sum(np.stack(lines["sums"]), axis=0)]})

    schema = "line int, sums array<double>"
    rows = train.select("x", "y").mapInPandas(partial, schema).groupBy("line").applyInPandas(add, schema).toPandas().sort_values("line")
    return np.stack(rows["sums"]) if len(rows) else np.zeros((WAVES + 2, WAVES + 2))


def isotonic(x: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to good / count, as the mean x and the level of each step."""
    steps: list[list[float]] = []
    for a, g, n in zip(x, good, count, strict=True):
        steps.append([a * n, g, n])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [p + q for p, q in zip(steps[-1], last, strict=True)]
    found = np.array(steps)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def score(df: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every document.  ``labels``: doc_id and y, 1 for good; null labels are left out."""
    facts = kept(measured(df))
    known = kept(labels.where("doc_id is not null and y is not null").select("doc_id", F.col("y").cast("double").alias("y")).join(facts, "doc_id")
                 .withColumn("aside", crc_group("doc_id", 15) % 5 == 0))
    size = len(STATISTICS)
    moments = known.where("not aside").agg(*(f(F.col("x")[i]).alias(f"{n}{i}") for i in range(size) for n, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    if moments["m0"] is None:
        return facts.select("doc_id", F.lit(0.5).alias("score"))
    waves = Waves(*(np.array([moments[f"{n}{i}"] for i in range(size)]) for n in "ms"))
    sums = _normal_equations(known.where("not aside"), waves)
    weights = np.linalg.solve(sums[:-1, :-1] + RIDGE * np.eye(WAVES + 1), sums[:-1, -1])

    @F.pandas_udf("double")
    def output(x: pd.Series) -> pd.Series:
        return pd.Series(waves(np.stack(x)) @ weights if len(x) else [], dtype="float64")

    binned = F.round(F.least(F.greatest(F.col("out"), F.lit(-0.5)), F.lit(1.5)) * (BINS / 2))
    steps = known.where("aside").select("y", output("x").alias("out")).groupBy(binned.alias("bin")).agg(F.avg("out").alias("x"), F.sum("y").alias("good"), F.count("y").alias("n")).toPandas().sort_values("x")
    at, level = isotonic(steps["x"].to_numpy(), steps["good"].to_numpy() + 0.0, steps["n"].to_numpy()) if len(steps) else (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    @F.pandas_udf("double")
    def probability(x: pd.Series) -> pd.Series:
        out = waves(np.stack(x)) @ weights if len(x) else np.empty(0)
        return pd.Series(0.998 * np.interp(out, at, level) + 0.002 * np.clip((out + 1) / 3, 0, 1))  # the small part keeps the order within a step

    return facts.select("doc_id", probability("x").alias("score"))
