"""ETL jobs: raw landing tables to typed, cleaned and enriched relations and datasets.

``etl_to_parquet`` is the batch job: one scan of each fact types, cleans and
enriches it and writes it, while ``DataFrame.observe`` counts the rows at each
stage inside that same scan.  The other functions expose each stage on its own,
check written datasets, and move data through CSV, JSON Lines and Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront import schemas
from storefront.functions.times import utc_date
from storefront.operators import etl
from storefront.plans import sql_parts as q
from storefront.sources import files
from storefront.sources.storage import fresh_dir
from storefront.sources.tables import read_table

STAGES = (
    "products_loaded",
    "clicks_loaded",
    "clicks_cleaned",
    "clicks_enriched",
    "transactions_loaded",
    "transactions_cleaned",
    "transactions_enriched",
)


def _stage_rows(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(s, int(counts[s])) for s in STAGES if s in counts], "stage string, rows bigint")


# ---------------------------------------------------------------- stages

def ingest_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read per input after typing: nothing is dropped at this stage."""
    typed = {
        "clicks": etl.type_clicks(read_table(spark, data_dir, "click_log")),
        "transactions": etl.type_transactions(read_table(spark, data_dir, "purchase_log")),
        "products": read_table(spark, data_dir, "products"),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in typed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INGEST_INPUTS_SQL = """
SELECT 'clicks' AS "table", COUNT(*) AS rows FROM click_log
UNION ALL SELECT 'transactions', COUNT(*) FROM purchase_log
UNION ALL SELECT 'products', COUNT(*) FROM products
"""


def type_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.type_clicks(read_table(spark, data_dir, "click_log"))


TYPE_CLICKS_SQL = q.TYPED_CLICKS


def type_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.type_transactions(read_table(spark, data_dir, "purchase_log"))


TYPE_TRANSACTIONS_SQL = q.TYPED_TRANSACTIONS


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.clean_clicks(type_clicks(spark, data_dir))


CLEAN_CLICKS_SQL = q.CLEAN_CLICKS


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.clean_transactions(type_transactions(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = q.CLEAN_TRANSACTIONS


def enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.enrich_clicks(clean_clicks(spark, data_dir), read_table(spark, data_dir, "products"))


ENRICH_CLICKS_SQL = q.ENRICHED_CLICKS


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.enrich_transactions(clean_transactions(spark, data_dir), read_table(spark, data_dir, "products"))


ENRICH_TRANSACTIONS_SQL = q.ENRICHED_TRANSACTIONS


def stage_counts_of(click_log: DataFrame, purchase_log: DataFrame, products: DataFrame) -> DataFrame:
    """Rows at each ETL stage, from one scan of each fact.

    Each fact is aggregated per product id (loaded and cleaned rows) and only
    those partial counts meet the catalogue's per-id row counts, so the
    enriched count - cleaned rows times catalogue matches - needs no row-level join.
    """
    spark = click_log.sparkSession
    matches = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("matches"))

    def fact(raw: DataFrame, clean_rule, prefix: str) -> DataFrame:
        per_id = raw.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count_if(F.coalesce(clean_rule, F.lit(False))).alias("cleaned"),
        )
        totals = per_id.join(matches, "product_id", "left").agg(
            F.sum("loaded").alias("loaded"),
            F.sum("cleaned").alias("cleaned"),
            F.sum(F.col("cleaned") * F.coalesce(F.col("matches"), F.lit(0))).alias("enriched"),
        )
        return totals.selectExpr(
            f"stack(3, '{prefix}_loaded', loaded, '{prefix}_cleaned', cleaned, '{prefix}_enriched', enriched)"
            " AS (stage, rows)")

    loaded = products.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("products_loaded").alias("stage"), "rows")
    out = loaded.unionByName(fact(etl.type_clicks(click_log), etl.known_user(), "clicks")).unionByName(
        fact(etl.type_transactions(purchase_log), etl.valid_purchase(), "transactions"))
    return out.select("stage", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_counts_of(read_table(spark, data_dir, "click_log"), read_table(spark, data_dir, "purchase_log"),
                           read_table(spark, data_dir, "products"))


STAGE_COUNTS_SQL = f"""
SELECT 'products_loaded' AS stage, COUNT(*) AS rows FROM products
UNION ALL SELECT 'clicks_loaded', COUNT(*) FROM click_log
UNION ALL SELECT 'clicks_cleaned', COUNT(*) FROM ({q.CLEAN_CLICKS})
UNION ALL SELECT 'clicks_enriched', COUNT(*) FROM ({q.ENRICHED_CLICKS})
UNION ALL SELECT 'transactions_loaded', COUNT(*) FROM purchase_log
UNION ALL SELECT 'transactions_cleaned', COUNT(*) FROM ({q.CLEAN_TRANSACTIONS})
UNION ALL SELECT 'transactions_enriched', COUNT(*) FROM ({q.ENRICHED_TRANSACTIONS})
"""


# ------------------------------------------------------------ batch ETL

def write_enriched(
    click_log: DataFrame,
    purchase_log: DataFrame,
    products: DataFrame,
    clicks_path: str,
    transactions_path: str,
    by_date: bool = False,
) -> dict[str, int]:
    """Type, clean, enrich and write both facts as Parquet, replacing old output.

    Returns the stage counts.  When the catalogue is broadcast, scan, typing,
    cleaning, join and write form one result stage, so loaded, cleaned and
    enriched rows are counted with observations inside the write itself: each
    raw fact is scanned once, and result-stage metrics count every partition
    exactly once even when tasks are retried.  When the catalogue is too big to
    broadcast, the join adds a shuffle (where retried map tasks could count
    twice), so the counts come from ``stage_counts_of`` instead.

    With ``by_date`` each dataset gains a ``date`` column (the UTC day of its
    event time, NULL for unparsed times) and is partitioned by it, so reports
    over a trailing window read only the days they need.  The partitioned
    write rebalances rows on the date, which adds a shuffle, so its counts also
    come from ``stage_counts_of``.
    """
    rows, size = etl.catalogue_stats(products)
    counts: dict[str, int] = {"products_loaded": rows}
    catalogue = etl.prepare_catalogue(products)
    observed = size <= etl.DEFAULT_BROADCAST_BYTES and not by_date
    for prefix, raw, typer, cleaner, enricher, path, ts in (
        ("clicks", click_log, etl.type_clicks, etl.clean_clicks, etl.enrich_clicks, clicks_path, "click_timestamp"),
        ("transactions", purchase_log, etl.type_transactions, etl.clean_transactions, etl.enrich_transactions,
         transactions_path, "transaction_timestamp"),
    ):
        if by_date:
            enriched = enricher(cleaner(typer(raw)), catalogue).withColumn("date", utc_date(ts))
            files.write_parquet(enriched, path, partition_by=["date"])
            continue
        if not observed:
            files.write_parquet(enricher(cleaner(typer(raw)), catalogue), path)
            continue
        run = uuid.uuid4().hex[:8]
        seen = [Observation(f"{prefix}_{s}_{run}") for s in ("loaded", "cleaned", "enriched")]
        typed = typer(raw).observe(seen[0], F.count(F.lit(1)).alias("rows"))
        cleaned = cleaner(typed).observe(seen[1], F.count(F.lit(1)).alias("rows"))
        enriched = enricher(cleaned, catalogue).observe(seen[2], F.count(F.lit(1)).alias("rows"))
        files.write_parquet(enriched, path)
        for stage, ob in zip(("loaded", "cleaned", "enriched"), seen):
            counts[f"{prefix}_{stage}"] = int(ob.get.get("rows", 0))
    if not observed:
        counts.update({r.stage: int(r.rows) for r in stage_counts_of(click_log, purchase_log, products).collect()})
    return counts


def etl_to_parquet(spark: SparkSession, data_dir: str, clicks_path: str | None = None,
                   transactions_path: str | None = None) -> DataFrame:
    """Whole ETL job: write both enriched datasets and return the stage counts."""
    out = fresh_dir(spark, "etl")
    counts = write_enriched(
        read_table(spark, data_dir, "click_log"),
        read_table(spark, data_dir, "purchase_log"),
        read_table(spark, data_dir, "products"),
        clicks_path or f"{out}/clicks_enriched",
        transactions_path or f"{out}/transactions_enriched",
    )
    return _stage_rows(spark, counts)


ETL_TO_PARQUET_SQL = STAGE_COUNTS_SQL


def enriched_schema(name: str, by_date: bool = False) -> T.StructType:
    """Schema of an enriched dataset as written (with the ``date`` partition column when ``by_date``)."""
    base = schemas.ENRICHED[name]
    return T.StructType(base.fields + [T.StructField("date", T.DateType())]) if by_date else base


def verify_written(spark: SparkSession, expected: dict[str, int], paths: dict[str, str],
                   by_date: bool = False) -> DataFrame:
    """Read back each written enriched dataset and compare its rows and schema with what was written.

    A missing, uncommitted or unreadable dataset gives ``rows_read`` NULL and
    ``ok`` false instead of an error.
    """
    from pyspark.errors import PySparkException

    rows = []
    for name, path in paths.items():
        rows_read, schema_ok = None, False
        try:
            back = files.read_parquet_dataset(spark, path)
            schema_ok = schemas.same_columns(back.schema, enriched_schema(name, by_date))
            rows_read = back.count()
        except (PySparkException, FileNotFoundError, OSError):
            rows_read, schema_ok = None, False
        exp = expected.get(name)
        ok = rows_read is not None and exp is not None and rows_read == exp and schema_ok
        rows.append((name, exp, rows_read, schema_ok, ok))
    return spark.createDataFrame(
        rows, "dataset string, rows_expected bigint, rows_read bigint, schema_ok boolean, ok boolean")


def verify_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job into a fresh folder, then check both written datasets."""
    out = fresh_dir(spark, "verify")
    paths = {"clicks_enriched": f"{out}/clicks_enriched", "transactions_enriched": f"{out}/transactions_enriched"}
    counts = write_enriched(
        read_table(spark, data_dir, "click_log"),
        read_table(spark, data_dir, "purchase_log"),
        read_table(spark, data_dir, "products"),
        paths["clicks_enriched"],
        paths["transactions_enriched"],
    )
    return verify_written(spark, {k: counts[k] for k in paths}, paths)


VERIFY_OUTPUTS_SQL = f"""
SELECT 'clicks_enriched' AS dataset, COUNT(*) AS rows_expected, COUNT(*) AS rows_read, TRUE AS schema_ok, TRUE AS ok
FROM ({q.ENRICHED_CLICKS})
UNION ALL
SELECT 'transactions_enriched', COUNT(*), COUNT(*), TRUE, TRUE FROM ({q.ENRICHED_TRANSACTIONS})
"""


def enriched_tables_by_product(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Store both enriched datasets as tables bucketed by product; each product's bucket and rows, read back from them.

    Later jobs join ``clicks_by_product`` and ``transactions_by_product`` on product_id without moving a row.
    """
    out = fresh_dir(spark, "by-product")
    tables = {"clicks_by_product": enrich_clicks, "transactions_by_product": enrich_transactions}
    for table, enriched in tables.items():
        files.write_bucketed(enriched(spark, data_dir), table, f"{out}/{table}", "product_id", buckets)
    clicks, purchases = (spark.table(t).groupBy("product_id").agg(F.count(F.lit(1)).alias(name)) for t, name in zip(tables, ("clicks", "purchases"), strict=True))
    counts = clicks.join(purchases, "product_id", "full")
    return counts.select("product_id", files.bucket_of("product_id", buckets).alias("bucket"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("clicks", "purchases")))


# --------------------------------------------------------- file formats

def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched purchases twice to one path (overwrite) and read the path back."""
    path = fresh_dir(spark, "parquet-roundtrip") + "/transactions_enriched"
    enriched = enrich_transactions(spark, data_dir)
    files.write_parquet(enriched, path)
    files.write_parquet(enriched, path)
    return files.read_parquet_dataset(spark, path, schemas.TRANSACTIONS_ENRICHED)


PARQUET_ROUNDTRIP_SQL = q.ENRICHED_TRANSACTIONS


def partitioned_enriched_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched purchases partitioned by UTC purchase date; rows per partition read back.

    The write replaces only the dates it contains, so rewriting a day leaves
    every other day's files untouched.
    """
    from storefront.functions.times import utc_date

    path = fresh_dir(spark, "by-date") + "/transactions_enriched"
    enriched = enrich_transactions(spark, data_dir).withColumn("date", utc_date("transaction_timestamp"))
    files.write_parquet(enriched, path, partition_by=["date"], replace_partitions_only=True)
    schema = T.StructType(schemas.TRANSACTIONS_ENRICHED.fields + [T.StructField("date", T.DateType())])
    back = files.read_parquet_dataset(spark, path, schema, require_marker=False)
    return back.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


PARTITIONED_ENRICHED_WRITE_SQL = f"""
SELECT CAST(transaction_timestamp AS DATE) AS date, COUNT(*) AS rows FROM ({q.ENRICHED_TRANSACTIONS}) GROUP BY 1
"""


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as CSV with a header and read it back by header names."""
    path = fresh_dir(spark, "csv-roundtrip") + "/products"
    files.write_csv(read_table(spark, data_dir, "products"), path)
    return files.read_csv(spark, path, schemas.PRODUCTS, one_header=True)


CSV_ROUNDTRIP_SQL = "SELECT product_id, category, name, features FROM products"


def click_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks written as CSV in another column order, read back by header name and typed."""
    path = fresh_dir(spark, "click-csv") + "/clicks"
    raw = read_table(spark, data_dir, "click_log").select("page_views", "timestamp", "user_id", "product_id")
    files.write_csv(raw, path)
    text_schema = schemas.CLICK_LOG
    return etl.type_clicks(files.read_csv(spark, path, text_schema, multi_line=False))


CLICK_CSV_INGEST_SQL = q.TYPED_CLICKS


def purchase_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases written as JSON Lines (NULL keys omitted, NaN kept), read back with a declared schema."""
    path = fresh_dir(spark, "purchase-json") + "/purchases"
    raw = read_table(spark, data_dir, "purchase_log").select("user_id", "product_id", "price", "quantity", "timestamp")
    files.write_json_lines(raw, path)
    back = files.read_json_lines(spark, path, schemas.PURCHASE_LOG)
    return etl.type_transactions(back)


PURCHASE_JSON_INGEST_SQL = q.TYPED_TRANSACTIONS


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw purchase log written as JSON Lines and read back with its declared schema, unchanged."""
    path = fresh_dir(spark, "json-roundtrip") + "/purchase_log"
    files.write_json_lines(read_table(spark, data_dir, "purchase_log"), path)
    return files.read_json_lines(spark, path, schemas.PURCHASE_LOG)


JSON_ROUNDTRIP_SQL = """
SELECT user_id, product_id, price, quantity, timestamp, timezone('UTC', received_at) AS received_at FROM purchase_log
"""


def read_exports(spark: SparkSession, clicks_path: str, purchases_path: str) -> DataFrame:
    """Click exports (CSV) and purchase exports (JSON Lines) of several systems as one typed relation.

    The click files may order their columns differently, and numbers may stand plain,
    quoted or with a zero fraction.  ``source`` is 'clicks' or 'transactions'; columns that a
    source lacks are NULL, and so is a field whose text is no value of its type.
    """
    clicks = etl.type_clicks(files.read_csv(spark, clicks_path, schemas.CLICK_LOG, multi_line=False))
    purchases = etl.type_transactions(files.read_json_lines(spark, purchases_path, schemas.PURCHASE_LOG))
    both = clicks.withColumn("source", F.lit("clicks")).unionByName(purchases.withColumn("source", F.lit("transactions")), allowMissingColumns=True)
    return both.select("source", "user_id", "product_id", "page_views", "price", "quantity", "timestamp")


# ------------------------------------------------------------------- SQL

VIEWS_BY_CATEGORY_TEXT = "SELECT category, SUM(page_views) AS total_page_views FROM clicks GROUP BY category"


def sql_over_views(spark: SparkSession, data_dir: str, sql: str = VIEWS_BY_CATEGORY_TEXT) -> DataFrame:
    """Register enriched clicks and purchases as views ``clicks`` and ``transactions`` and run ``sql``."""
    return files.sql_over_views(
        spark,
        {"clicks": enrich_clicks(spark, data_dir), "transactions": enrich_transactions(spark, data_dir)},
        sql,
    )


SQL_OVER_VIEWS_SQL = f"""
SELECT category, CAST(SUM(page_views) AS BIGINT) AS total_page_views FROM ({q.ENRICHED_CLICKS}) GROUP BY category
"""
