"""Seeded pseudo-random draws that depend only on their inputs.

``rand(seed)`` gives different values when the same rows are laid out in other
partitions.  These draws hash a seed, a stream name and a row key with
``xxhash64`` instead, so a row gets the same value on any cluster, under any
partitioning and after any task retry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform01(seed: int, stream: str, *keys) -> Column:
    """Uniform double in [0, 1) keyed by (seed, stream, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *[_col(k) for k in keys])
    # The low 53 bits of the hash give an evenly spread double.
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, stream: str, low: int, high, *keys) -> Column:
    """Uniform integer in [low, high] (inclusive) keyed by (seed, stream, keys)."""
    span = (_col(high) if isinstance(high, Column) else F.lit(int(high))) - F.lit(int(low)) + F.lit(1)
    return (F.floor(uniform01(seed, stream, *keys) * span) + F.lit(int(low))).cast("long")


def pick(values, seed: int, stream: str, *keys) -> Column:
    """One element of a fixed list, chosen uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = uniform_int(seed, stream, 1, len(values), *keys).cast("int")
    return F.element_at(arr, idx)
