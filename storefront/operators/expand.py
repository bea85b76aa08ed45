"""Turning counted rows back into rows.

Aggregating identical rows to ``(row, n)`` is how the jobs tame a huge group
of copies; some outputs must nevertheless list each copy.  ``expand_counts``
does that without building an n-element array in one task: counts above
``fanout`` are first split into at most ``fanout`` nearly equal parts per
level, and the parts are spread over the cluster before the next level, so
every generated array holds at most ``fanout`` elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_counts(df: DataFrame, count_col: str, fanout: int = 1024, levels: int = 4,
                  spread_partitions: int | None = None) -> DataFrame:
    """One row per unit of ``count_col`` (rows with a count of 0 or less vanish); ``count_col`` is dropped.

    Counts up to ``fanout ** (levels + 1)`` are expanded exactly.
    """
    n = F.col(count_col)
    spark = df.sparkSession
    parts = spread_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    light = df.where(n <= fanout)
    heavy = df.where(n > fanout)
    for level in range(levels):
        q = F.floor(n / F.lit(fanout))
        r = n - q * F.lit(fanout)
        sizes = F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)),
                            lambda i: q + F.when(i < r, F.lit(1)).otherwise(F.lit(0)))
        keep = [c for c in heavy.columns if c != count_col]
        split = (
            heavy.select(*keep, F.posexplode(sizes).alias("__part", count_col))
            .where(n > 0)
            .repartition(parts, F.xxhash64(*[F.col(c) for c in keep], F.col("__part"), F.lit(level)))
            .drop("__part")
        )
        light = light.unionByName(split.where(n <= fanout))
        heavy = split.where(n > fanout)
    rest = light.unionByName(heavy)
    return rest.where(n > 0).withColumn("__unit", F.explode(F.sequence(F.lit(1), n.cast("int")))).drop(
        "__unit", count_col)
