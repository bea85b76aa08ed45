"""Small DataFrame helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.sources import storage


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once, in the folder that all executors share, with its lineage cut."""
    storage.shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once like ``kept``, but as compressed files: for many rows, whose partitions may change."""
    out = storage.fresh_dir(df.sparkSession, "stored")
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def crc_group(column: str, groups: int):
    """The remainder of the CRC-32 of the column's text: a stable split of rows by their id."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % groups
