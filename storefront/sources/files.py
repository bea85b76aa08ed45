"""CSV, JSON Lines and Parquet in and out, with text kept exactly.

* CSV uses RFC 4180 quoting (a quote inside a value is doubled), keeps
  leading and trailing spaces, and reads multi-line values.  NULL is written
  as a bare empty field and the empty string as ``""``; on reading, a bare
  empty field is NULL and ``""`` is the empty string, so both survive.
  Columns are bound by each file's own header, never by position.
* JSON Lines omits NULL keys and writes NaN as ``NaN``; values are read as
  text and cast, so ``"9.5"``, ``2.0`` and ``"2"`` are numbers too.
* Bucketed tables keep the rows of a key together, so that joins on it need no shuffle.
* Parquet overwrites replace a dataset in one job commit; a failed write
  leaves no success marker, and ``read_parquet_dataset`` refuses a folder
  without one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADERS_AT_ONCE = 16

_CSV_TEXT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write with a header line; text, NULLs and empty strings round-trip through ``read_csv``."""
    df.write.mode(mode).options(**_CSV_TEXT).csv(path)


def _typed(column: Column, kind: T.DataType) -> Column:
    """Text as ``kind``, NULL where it is none; whole numbers may be written with a fraction (``2.0``)."""
    if isinstance(kind, T.StringType):
        return column
    if isinstance(kind, T.IntegralType):
        return F.coalesce(column.try_cast(kind), column.try_cast("double").try_cast(kind))
    return column.try_cast(kind)


def _files_by_header(reader: DataFrameReader, path: str) -> list[list[str]]:
    """The CSV files under ``path``, grouped by their column names; of each file only the start is read."""
    files = sorted(unquote(f) for f in reader.text(path).inputFiles())
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = pool.map(lambda file: tuple(reader.csv(file).columns), files)
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header:
            groups.setdefault(header, []).append(file)
    return list(groups.values())


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True, one_header: bool = False) -> DataFrame:
    """Read CSV files by header name into ``schema``: columns are matched by name in any order.

    Every field is read as text and then cast; a value that cannot be cast
    becomes NULL.  A column named in ``schema`` but missing from the header is NULL.

    Files may differ in their column order; the start of each is read first to
    find its header, in a small job of its own.  ``one_header`` saves these where all files come
    from one writer; the read then fails if a file's header differs after all.  Large files
    are split among tasks only without ``multi_line``, which values holding line
    breaks need.
    """
    reader = spark.read.options(**_CSV_TEXT).option("multiLine", multi_line).option("nullValue", None).option("enforceSchema", False)
    parts = []
    for group in [path] if one_header else _files_by_header(reader, path):
        raw = reader.csv(group)
        present = set(raw.columns)
        text = {f.name: F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast("string") for f in schema.fields}
        parts.append(raw.select(*(_typed(text[f.name], f.dataType).alias(f.name) for f in schema.fields)))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


# Timestamps in JSON keep microseconds and an explicit offset, so they read back as the same instant.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line; NULL values are omitted, NaN is written as ``NaN``."""
    df.write.mode(mode).option("ignoreNullFields", "true").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines into ``schema``; missing keys are NULL, ``NaN`` is read as NaN.

    Simple values are read as text and then cast, so a number may be quoted or
    have a fraction of zero; a value that cannot be cast becomes NULL.
    """
    nested = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)
    as_text = T.StructType([f if isinstance(f.dataType, nested) else T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(as_text).option("allowNonNumericNumbers", "true").option("mode", "PERMISSIVE").json(path)
    return raw.select(*(F.col(f"`{f.name}`") if isinstance(f.dataType, nested) else _typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                        for f in schema.fields))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  replace_partitions_only: bool = False) -> None:
    """Write Parquet, replacing what is at ``path``.

    With ``replace_partitions_only`` only the partitions present in ``df`` are
    replaced and all others are kept.  A partitioned write first rebalances the
    rows on the partition columns, so adaptive execution cuts each partition's
    rows into files of about the advisory partition size instead of every task
    writing a small file into every partition folder.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
        if replace_partitions_only:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Write ``df`` as the session's table ``table``, replacing it, with all rows of a ``key`` in one of ``buckets``.

    Tables bucketed alike join on ``key`` without a shuffle.  The rows of a bucket are
    gathered first, so it has few files, and the bucket of a very frequent key is written by several tasks.
    """
    dealt = df.withColumn("__bucket", bucket_of(key, buckets)).hint("rebalance", "__bucket").drop("__bucket")
    dealt.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)


def bucket_of(key: str, buckets: int) -> Column:
    """The number of the bucket, from 0, that holds a row."""
    return F.pmod(F.hash(key), F.lit(buckets)).cast("int")


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset whose writing job committed (it has ``_SUCCESS``)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.text(path.rstrip("/") + "/_SUCCESS")
    except AnalysisException:
        return False
    return True


def read_parquet_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None,
                         require_marker: bool = True) -> DataFrame:
    """Read a committed Parquet dataset; raise when the last write did not commit.

    Writes that replace only some partitions move their files into place at
    commit but leave no marker; read those with ``require_marker=False``.
    """
    if require_marker and not committed(spark, path):
        raise FileNotFoundError(f"no committed dataset at {path}")
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def register_views(views: dict[str, DataFrame]) -> None:
    """Register (or replace) each DataFrame as a session view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``views`` and run ``sql`` over them."""
    register_views(views)
    return spark.sql(sql)
