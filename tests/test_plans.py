"""Physical plans: filters and columns reach the scan, top-k avoids a full sort, no Python in reports."""

import contextlib
import io

from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import etl, reports
from storefront.plans import etl as etl_jobs
from storefront.plans import reports as report_jobs
from storefront.sources import files
from tests.conftest import data_dir


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_is_take_ordered(spark):
    p = plan(report_jobs.top_products(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_report_reads_only_needed_columns(spark):
    p = plan(report_jobs.top_categories(spark, data_dir("sf0.001")))
    assert "received_at" not in p and "features" not in p


def test_aggregation_happens_below_the_catalogue_join(spark):
    p = plan(report_jobs.units_by_product(spark, data_dir("sf0.001")))
    assert p.count("HashAggregate") >= 4


def test_date_bound_is_pushed_into_the_enriched_scan(spark, scratch):
    d = data_dir("sf0.001")
    enriched = etl.enrich_transactions(report_jobs.cleaned_transactions(spark, d), report_jobs.catalogue(spark, d))
    files.write_parquet(enriched, f"{scratch}/tx")
    back = files.read_parquet_dataset(spark, f"{scratch}/tx", schemas.TRANSACTIONS_ENRICHED)
    p = plan(reports.daily_revenue(back, None, as_of="2026-10-15", days=30))
    assert "PushedFilters: [IsNotNull(transaction_timestamp), GreaterThanOrEqual(transaction_timestamp" in p


def test_reading_csv_files_sorts_and_shuffles_nothing(spark, scratch):
    for columns in (["user_id", "page_views"], ["page_views", "user_id"]):
        files.write_csv(spark.range(50).selectExpr("id as user_id", "1 as page_views").select(columns), f"{scratch}/c", mode="append")
    before = set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    back = files.read_csv(spark, f"{scratch}/c", schemas.CLICK_LOG)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in set(tracker.getJobIdsForGroup(None)) - before]
    assert jobs and all(len(j.stageIds) == 1 and tracker.getStageInfo(j.stageIds[0]).numTasks == 1 for j in jobs)  # one first line each
    assert "Sort" not in plan(back) and "Exchange" not in plan(back) and back.where("page_views = 1").count() == 100


def test_bucketed_tables_join_without_a_shuffle(spark):
    d = data_dir("sf0.001")
    rows = etl_jobs.enriched_tables_by_product(spark, d, buckets=7)
    again = sorted(etl_jobs.enriched_tables_by_product(spark, d, buckets=7).collect())
    assert sorted(rows.collect()) == again and "Exchange" not in plan(rows)
    clicks, purchases = (spark.table(t) for t in ("clicks_by_product", "transactions_by_product"))
    assert (clicks.count(), purchases.count()) == (sum(r.clicks for r in again), sum(r.purchases for r in again))
    joined = clicks.hint("merge").join(purchases, "product_id").groupBy("product_id").count()
    assert "Exchange" not in plan(joined)
    in_file = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c", 1).cast("int")
    assert {(r.product_id, r.bucket) for r in clicks.select("product_id", in_file.alias("bucket")).distinct().collect()} == {(r.product_id, r.bucket) for r in again if r.clicks}
