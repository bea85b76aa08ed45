"""Landing tables read by path with declared schemas.

A landing table lives at ``<base>/<name>.parquet`` (a file or a folder of
files).  Reading with the declared schema skips inference, keeps 64-bit ids and
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landing table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(base, name))
