"""Quality reports on hand-made rows and their laws on the odd table set."""

from pyspark.sql import functions as F

from storefront.operators import etl, quality
from storefront.sources.tables import read_table
from tests import fixtures
from tests.conftest import data_dir


def test_quarantine_reasons(spark):
    q = quality.quarantine_rows(fixtures.click_log(spark), fixtures.purchase_log(spark), fixtures.products(spark))
    got = sorted((r.source, r.reason, r.product_id) for r in q.collect())
    assert got == [("clicks", "anonymous", 1), ("clicks", "unknown_product", 99),
                   ("transactions", "bad_price", 3), ("transactions", "bad_price", 3),
                   ("transactions", "bad_quantity", 3), ("transactions", "unknown_product", 99)]


def test_quarantine_plus_kept_rows_equal_loaded_rows(spark):
    d = data_dir("odd")
    clicks, purchases, products = (read_table(spark, d, t) for t in ("click_log", "purchase_log", "products"))
    q = quality.quarantine_rows(clicks, purchases, products).groupBy("source").count().collect()
    dropped = {r.source: r["count"] for r in q}
    ids = products.select("product_id").distinct()
    kept_clicks = etl.clean_clicks(etl.type_clicks(clicks)).join(ids, "product_id", "left_semi").count()
    kept_tx = etl.clean_transactions(etl.type_transactions(purchases)).join(ids, "product_id", "left_semi").count()
    assert dropped["clicks"] + kept_clicks == clicks.count()
    assert dropped["transactions"] + kept_tx == purchases.count()


def test_repeated_rows_laws(spark):
    d = data_dir("odd")
    for r in quality.repeated_rows(read_table(spark, d, "click_log"), read_table(spark, d, "purchase_log")).collect():
        assert r.distinct_events <= r.distinct_rows <= r.rows


def test_duplicate_ids_count_versions_with_null_equal_null(spark):
    products = fixtures.products(spark, [(1, None, "a", None), (1, None, "a", None), (1, "x", "a", None), (2, "y", "b", "c")])
    got = [(r.product_id, r.catalogue_rows, r.versions) for r in quality.duplicate_catalog_ids(products).collect()]
    assert got == [(1, 3, 2)]


def test_late_arrivals_counts_late_and_early(spark):
    rows = [(1, 1, "2024-03-01 00:00:00", 1)]
    clicks = fixtures.click_log(spark, rows)
    clicks = clicks.unionByName(clicks.withColumn("received_at", F.lit("2024-02-29 23:00:00").cast("timestamp")))
    out = quality.late_arrivals(clicks, fixtures.purchase_log(spark, [])).where("source = 'clicks'").first()
    assert (out.rows, out.late_rows, out.early_rows) == (2, 1, 1)
    assert out.max_delay_hours == 32 * 24.0  # landed 2024-04-02, 32 days after the event
