"""Round trips through CSV, JSON Lines and Parquet, and checks of written datasets."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import etl
from storefront.plans.etl import read_exports, verify_written
from storefront.sources import files
from tests import fixtures


def test_csv_keeps_text_quirks_and_nulls(spark, scratch):
    rows = [(1, 'a, "quoted"', "  lead and trail  ", "x\ny"), (2, "", None, "Größe ü"), (2, "", None, "Größe ü"),
            (3, None, "back\\slash", "")]
    df = fixtures.products(spark, rows)
    files.write_csv(df, f"{scratch}/p")
    back = files.read_csv(spark, f"{scratch}/p", schemas.PRODUCTS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_binds_columns_by_header_name(spark, scratch):
    raw = fixtures.click_log(spark).select("page_views", "timestamp", "user_id", "product_id")
    files.write_csv(raw, f"{scratch}/c")
    back = etl.type_clicks(files.read_csv(spark, f"{scratch}/c", schemas.CLICK_LOG))
    want = etl.type_clicks(fixtures.click_log(spark))
    assert sorted(back.collect(), key=str) == sorted(want.collect(), key=str)


def test_csv_files_of_one_folder_may_differ_in_column_order(spark, scratch):
    files.write_csv(spark.createDataFrame([("1", "2", "t 1")], "user_id string, product_id string, timestamp string"), f"{scratch}/c")
    files.write_csv(spark.createDataFrame([("t 1", "2", "1")], "timestamp string, product_id string, user_id string"), f"{scratch}/c", mode="append")
    back = files.read_csv(spark, f"{scratch}/c", schemas.CLICK_LOG).select("user_id", "product_id", "timestamp", "page_views")
    assert [tuple(map(str, r)) for r in back.collect()] == [("1", "2", "t 1", "None")] * 2


def test_large_csv_files_are_split_without_multi_line(spark, scratch):
    files.write_csv(spark.range(200_000).selectExpr("id as user_id", "id as product_id").coalesce(1), f"{scratch}/c")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        back = files.read_csv(spark, f"{scratch}/c", schemas.CLICK_LOG, multi_line=False, one_header=True)
        tasks = back.select(F.spark_partition_id().alias("task"), "user_id").groupBy("task").agg(F.count("user_id").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(tasks) > 3 and sum(r.n for r in tasks) == 200_000


def test_json_numbers_may_be_quoted_or_have_a_fraction(spark, scratch):
    lines = ['{"user_id": "7", "product_id": 2.0, "price": "9.5", "quantity": "2"}', '{"user_id": "x7", "product_id": 9007199254740993, "price": 3, "quantity": 2.0}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/j")
    back = files.read_json_lines(spark, f"{scratch}/j", schemas.PURCHASE_LOG).select("user_id", "product_id", "price", "quantity")
    assert sorted(map(tuple, back.collect()), key=str) == [(7, 2, 9.5, 2), (None, 9007199254740993, 3.0, 2)]


def test_json_lines_keep_nan_and_missing_keys(spark, scratch):
    rows = [(1, 1, float("nan"), 2, "2024-03-01 00:00:00"), (None, 2, None, None, None)]
    raw = fixtures.purchase_log(spark, rows).drop("received_at")
    files.write_json_lines(raw, f"{scratch}/j")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/j").collect())
    assert "null" not in text and "NaN" in text
    back = files.read_json_lines(spark, f"{scratch}/j", schemas.PURCHASE_LOG).orderBy(F.col("product_id")).collect()
    assert math.isnan(back[0].price) and back[0].quantity == 2
    assert back[1].user_id is None and back[1].price is None and back[1].timestamp is None


def test_parquet_overwrite_replaces_instead_of_appending(spark, scratch):
    df = fixtures.products(spark)
    files.write_parquet(df, f"{scratch}/p")
    files.write_parquet(df, f"{scratch}/p")
    assert files.read_parquet_dataset(spark, f"{scratch}/p").count() == df.count()


def test_partition_rewrite_replaces_only_its_dates(spark, scratch):
    a = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "v int, date date")
    files.write_parquet(a, f"{scratch}/d", partition_by=["date"], replace_partitions_only=True)
    b = spark.createDataFrame([(3, dt.date(2024, 1, 2))], "v int, date date")
    files.write_parquet(b, f"{scratch}/d", partition_by=["date"], replace_partitions_only=True)
    got = sorted((r.v, r.date) for r in spark.read.parquet(f"{scratch}/d").collect())
    assert got == [(1, dt.date(2024, 1, 1)), (3, dt.date(2024, 1, 2))]


def test_verify_reports_missing_dataset_without_error(spark, scratch):
    clicks = etl.enrich_clicks(etl.clean_clicks(etl.type_clicks(fixtures.click_log(spark))), fixtures.products(spark))
    files.write_parquet(clicks, f"{scratch}/clicks")
    out = verify_written(spark, {"clicks_enriched": 5, "transactions_enriched": 5},
                         {"clicks_enriched": f"{scratch}/clicks", "transactions_enriched": f"{scratch}/nothing"})
    got = {r.dataset: (r.rows_read, r.schema_ok, r.ok) for r in out.collect()}
    assert got == {"clicks_enriched": (5, True, True), "transactions_enriched": (None, False, False)}


def test_sql_over_views_runs_callers_text(spark):
    clicks = etl.enrich_clicks(etl.clean_clicks(etl.type_clicks(fixtures.click_log(spark))), fixtures.products(spark))
    tx = etl.enrich_transactions(etl.clean_transactions(etl.type_transactions(fixtures.purchase_log(spark))),
                                 fixtures.products(spark))
    out = files.sql_over_views(spark, {"clicks": clicks, "transactions": tx},
                               "SELECT COUNT(*) AS n FROM clicks JOIN transactions USING (product_id)")
    assert out.first().n == clicks.join(tx, "product_id").count()


def test_exports_in_mixed_forms(spark, scratch):
    # Made-up exports of three systems, with text where numbers belong.
    clicks = {"a": "user_id,product_id,timestamp,page_views\n9007199254740993,2,2024-03-01T08:00:00,3\n,x,never,many\n", "b": "page_views,timestamp,product_id,user_id\n3,2024-03-01 08:00:00,2,9007199254740993\n", "c": ""}
    os.makedirs(f"{scratch}/clicks")
    for name, text in clicks.items():
        with open(f"{scratch}/clicks/{name} 1.csv", "w") as f:
            f.write(text)
    lines = ['{"user_id": 1, "product_id": "2", "price": "9.5", "quantity": "2.0", "timestamp": "2024-03-01 08:00:00"}', '{"user_id": 1, "price": NaN, "quantity": "two", "timestamp": "2024-03-01T08:00:00"}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/purchases")
    found = read_exports(spark, f"{scratch}/clicks", f"{scratch}/purchases").withColumn("timestamp", F.unix_seconds("timestamp"))
    at = 1709280000
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("clicks", 2**53 + 1, 2, 3, None, None, at), ("clicks", 2**53 + 1, 2, 3, None, None, at), ("clicks", None, None, None, None, None, None),
        ("transactions", 1, 2, None, 9.5, 2, at), ("transactions", 1, None, None, float("nan"), None, None)]))
