"""Typing, cleaning, enrichment and the four KPIs on hand-made rows with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storefront.operators import etl, recommend, reports
from tests import fixtures

AS_OF = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def facts(spark):
    clicks = etl.type_clicks(fixtures.click_log(spark))
    purchases = etl.type_transactions(fixtures.purchase_log(spark))
    return clicks, purchases, fixtures.products(spark)


def test_stage_sizes(facts):
    clicks, purchases, products = facts
    assert clicks.count() == 7
    assert etl.clean_clicks(clicks).count() == 6
    assert etl.enrich_clicks(etl.clean_clicks(clicks), products).count() == 5
    assert purchases.count() == 9
    assert etl.clean_transactions(purchases).count() == 6
    assert etl.enrich_transactions(etl.clean_transactions(purchases), products).count() == 5


def test_bad_time_survives_as_null_and_t_form_parses(facts):
    clicks, _, products = facts
    enriched = etl.enrich_clicks(etl.clean_clicks(clicks), products)
    assert enriched.where(F.col("click_timestamp").isNull()).count() == 1
    t_form = enriched.where((F.col("user_id") == 2) & (F.col("product_id") == 1)).first()
    assert t_form["click_timestamp"] == dt.datetime(2024, 3, 2, 9, 0)


@pytest.mark.parametrize("with_catalogue", [True, False])
def test_top_products(facts, with_catalogue):
    _, purchases, products = facts
    cleaned = etl.clean_transactions(purchases)
    source = (cleaned, products) if with_catalogue else (etl.enrich_transactions(cleaned, products), None)
    got = [(r.product_id, r.total_quantity) for r in reports.top_products(*source, k=5).collect()]
    assert got == [(1, 3), (2, 3), (4, 1), (5, 1)]


@pytest.mark.parametrize("with_catalogue", [True, False])
def test_daily_revenue_has_no_upper_bound_and_rounds_once(facts, with_catalogue):
    _, purchases, products = facts
    cleaned = etl.clean_transactions(purchases)
    source = (cleaned, products) if with_catalogue else (etl.enrich_transactions(cleaned, products), None)
    got = [(r.date, r.total_revenue) for r in reports.daily_revenue(*source, as_of=AS_OF, days=30).collect()]
    assert got == [(dt.date(2024, 4, 1), 1.01), (dt.date(2024, 3, 31), 59.97), (dt.date(2024, 3, 1), 20.0)]


def test_top_categories_leave_out_anonymous_views(facts):
    clicks, _, products = facts
    got = [(r.category, r.total_page_views) for r in reports.top_categories(etl.clean_clicks(clicks), products, 3).collect()]
    assert got == [("Audio & Video", 10), ("Garden", 10), ("Office", 0)]


def test_top_viewed_products(facts):
    clicks, _, products = facts
    got = [(r.product_id, r.total_views) for r in reports.top_viewed_products(etl.clean_clicks(clicks), products, 10).collect()]
    assert got == [(3, 10), (1, 8), (2, 2), (4, 0)]


def test_conversion_rates_over_100_zero_and_null(facts):
    clicks, purchases, products = facts
    got = [(r.product_id, r.total_views, r.total_purchases, r.conversion_rate_percent)
           for r in reports.conversion_rates(etl.clean_clicks(clicks), etl.clean_transactions(purchases), products).collect()]
    assert got == [(2, 2, 3, 150.0), (1, 8, 3, 37.5), (3, 10, 0, 0.0), (4, 0, 1, None)]


def test_ratings_keep_repeat_pair_and_drop_unknown_user(facts):
    _, purchases, products = facts
    rows = recommend.ratings(etl.enrich_transactions(etl.clean_transactions(purchases), products))
    assert rows.count() == 4


def test_typing_is_strict(spark):
    rows = [(1, 1, t, 1) for t in ["2026-09-01 10:00:00", " 2026-09-01 10:00:00", "2026-09-01 10:00:00 ",
                                   "2026-09-31 10:00:00", "2026-9-01 10:00:00", "2026-09-01T10:00:00", "", None,
                                   "2026-09-01 10:00:00.5", "2026-09-01 24:00:00"]]
    clicks = etl.type_clicks(fixtures.click_log(spark, rows)).collect()
    parsed = [r.timestamp is not None for r in clicks]
    assert parsed == [True, False, False, False, False, True, False, False, False, False]
    tx_rows = [(1, 1, 1.0, 1, r[2]) for r in rows]
    tx = etl.type_transactions(fixtures.purchase_log(spark, tx_rows)).collect()
    assert [r.timestamp is not None for r in tx] == [True] + [False] * 9


def test_times_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = etl.type_clicks(fixtures.click_log(spark, [(1, 1, "2024-03-01 23:30:00", 1)])).select(
            F.unix_seconds("timestamp").alias("s"), reports.utc_date("timestamp").alias("d"),
            reports.utc_hour("timestamp").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.s == int(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row.d == dt.date(2024, 3, 1) and row.h == 23


def test_nan_prices_are_dropped_and_infinite_ones_kept(spark):
    rows = [(1, 1, float("nan"), 1, "2024-03-01 00:00:00"), (1, 1, float("inf"), 1, "2024-03-01 00:00:00"),
            (1, 1, 2.5, 1, "2024-03-01 00:00:00")]
    cleaned = etl.clean_transactions(etl.type_transactions(fixtures.purchase_log(spark, rows)))
    assert sorted(r.price for r in cleaned.collect()) == [2.5, float("inf")]


def test_repeated_catalogue_id_multiplies_and_keeps_groups_apart(spark):
    products = fixtures.products(spark, [(1, "Garden", "Rake", "a"), (1, "garden", "Rake", "a"),
                                         (2, "Pets", "Bowl", "b"), (2, "Pets", "Bowl", "b")])
    purchases = etl.type_transactions(fixtures.purchase_log(spark, [(1, 1, 2.0, 3, "2024-03-01 00:00:00"),
                                                                      (1, 2, 2.0, 1, "2024-03-01 00:00:00")]))
    got = sorted((r.product_id, r.category, r.total_quantity)
                 for r in reports.units_by_product(etl.clean_transactions(purchases), products).collect())
    assert got == [(1, "Garden", 3), (1, "garden", 3), (2, "Pets", 2)]


def test_ids_that_are_no_numbers_become_null(spark):
    clicks = spark.createDataFrame([("7", "x1", "2024-03-01 00:00:00", "3"), ("", "12", "2024-03-01 00:00:00", "z")],
                                   "user_id string, product_id string, timestamp string, page_views string")
    assert [(r.user_id, r.product_id, r.page_views) for r in etl.type_clicks(clicks).collect()] == [(7, None, 3), (None, 12, None)]


def test_today_is_the_utc_day_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Pacific/Kiritimati", "Pacific/Pago_Pago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = {dt.datetime.now(dt.timezone.utc).date()}
            got = spark.range(1).select(reports._as_of_column(None).alias("d")).first().d
            days.add(dt.datetime.now(dt.timezone.utc).date())
            assert got in days
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
