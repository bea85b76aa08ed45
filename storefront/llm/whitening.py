"""Whitening of embeddings: principal components scaled to unit variance.

Entries are taken to whole numbers, x = floor(1024 c) + 100000, so that every sum over the
table is exact, whatever the order.  Covariances come from variances alone: the variance of the
sum of two dimensions exceeds the sum of their variances by twice their covariance.  So the
tasks add up the squared centred values of every dimension and of every sum of two dimensions,
and the covariance matrix is put together from these few numbers.

Values are centred on the whole part of their mean, which keeps squares small; what that leaves
of the mean is taken off exactly in the end.

Vectors that are null, hold nulls, non-finite numbers or numbers of 2**30 and more, or are not of
the table's usual length take no part.  Components without variance (there are some when
vectors are fewer than dimensions) cannot be scaled and are left out.  Repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.common import kept

SCALE, SHIFT = 1024, 100_000
ROWS = 4_096
SMALL = 1 << 20  # squared sums of two smaller numbers add up over ROWS rows within 64 bits
LEAST_VARIANCE = 1e-12


def usable(df: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that take part."""
    rows = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < 1073741824)")
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (usual["size"] if usual else 0))


def _whole(vectors: pa.Array) -> np.ndarray:
    """The vectors' entries as whole numbers, a row each."""
    x = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.floor(SCALE * x).astype(np.int64) + SHIFT


def _exactly(x: np.ndarray, largest: int) -> np.ndarray:
    """``x`` as Python's unbounded integers if its entries exceed ``largest``."""
    return x.astype(object) if np.abs(x).max() > largest else x


def _sums(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Sums over all rows, exact: ``measure`` gives those of a block of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                total = total + measure(_whole(batch.column("embedding").slice(at, ROWS))).astype(object)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], names=["place", "total"])

    found = vectors.select("embedding").mapInArrow(add, "place int, total decimal(38, 0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in found.orderBy("place").collect()]  # a row for each sum


def _squares(z: np.ndarray) -> np.ndarray:
    """The sums of squares of each dimension and of each sum of two, in the order of combinations_with_replacement."""
    z = _exactly(z, SMALL)
    squared = lambda x: (x * x).sum(axis=0)
    return np.concatenate([part for i in range(z.shape[1]) for part in (squared(z[:, i:i + 1]), squared(z[:, i:i + 1] + z[:, i + 1:]))])


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, the sum of each dimension and the covariance matrix (divisor: their number)."""
    n, *sums = _sums(vectors, lambda x: np.concatenate(([len(x)], x.sum(axis=0)))) or [0]
    if not n:
        return 0, np.empty(0, object), np.empty((0, 0))
    middle = np.array([s // n for s in sums])
    rest = [s % n for s in sums]
    size = len(sums)
    squares = dict(zip(combinations_with_replacement(range(size), 2), _sums(vectors, lambda x: _squares(x - middle)), strict=True))
    # n times the sum of squares around the exact mean
    spread = {(i, j): n * q - (rest[i] if i == j else rest[i] + rest[j]) ** 2 for (i, j), q in squares.items()}
    out = np.empty((size, size))
    for i, j in squares:
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        out[i, j] = out[j, i] = twice / (2 * n * n)
    return n, np.array(sums, object), out


def whiten(df: DataFrame, components: int = 8) -> DataFrame:
    """A row per vector and component: vec_id, component (from 1, most variance first), n, deviation, whitened, explained, identity_error.

    n is the number of vectors; deviation the sum over dimensions of (n x - sum of x)**2, null
    where that exceeds 64 bits; explained the component's share of all variance; identity_error how far
    the covariances of the whitened values are at most from those of independent ones.
    """
    vectors = usable(df)
    n, sums, matrix = covariance(vectors)
    variances, axes = np.linalg.eigh(matrix) if n else (np.empty(0), np.empty((0, 0)))
    chosen = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_VARIANCE * variances.sum()]
    middle = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)
    scaled = axes[:, chosen] / np.sqrt(variances[chosen])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                z = _whole(part.column("embedding")) - middle
                whole = z.astype(object) if n * n * (int(np.abs(z).max()) + 1) ** 2 * len(middle) >= 2**63 else z
                deviation = ((n * whole - rest) ** 2).sum(axis=1)
                values = (z - rest / n) @ scaled
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array([d if d < 2**63 else None for d in deviation.tolist()], pa.int64()), pa.array(list(values), pa.list_(pa.float64()))],
                                                 names=["vec_id", "deviation", "values"])

    projected = kept(vectors.mapInArrow(project, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation long, values array<double>"))
    pairs = list(combinations_with_replacement(range(len(chosen)), 2))
    found = projected.agg(F.count("*"), *(F.covar_pop(F.get("values", F.lit(i)), F.get("values", F.lit(j))) for i, j in pairs)).first()[1:]
    error = max((abs(c - (i == j)) for (i, j), c in zip(pairs, found, strict=True)), default=0.0)
    explained = F.array(*(F.lit(float(variances[k] / variances.sum())) for k in chosen)).cast("array<double>")
    rows = projected.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))
