"""Approximate statistics stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from storefront.operators import approx, etl
from storefront.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    d = data_dir("odd")
    clicks = etl.clean_clicks(etl.type_clicks(read_table(spark, d, "click_log")))
    purchases = etl.clean_transactions(etl.type_transactions(read_table(spark, d, "purchase_log")))
    return clicks, purchases, read_table(spark, d, "products")


def _close(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_viewers(odd):
    clicks, _, products = odd
    exact = {r.product_id: r.n for r in etl.enrich_clicks(clicks, products).groupBy("product_id").agg(
        F.countDistinct("user_id").alias("n")).collect()}
    got = {r.product_id: r.viewers for r in approx.distinct_viewers(clicks, products).collect()}
    assert set(got) == set(exact) and all(_close(got[k], v) for k, v in exact.items())


def test_distinct_buyers_by_day(odd):
    _, purchases, products = odd
    e = etl.enrich_transactions(purchases, products).where(F.col("transaction_timestamp").isNotNull())
    exact = {r.d: r.n for r in e.groupBy(F.to_date("transaction_timestamp").alias("d")).agg(
        F.countDistinct("user_id").alias("n")).collect()}
    got = {r.date: r.buyers for r in approx.distinct_buyers_by_day(purchases, products).collect()}
    assert set(got) == set(exact) and all(_close(got[k], v) for k, v in exact.items())


def test_price_quantiles_rank_error(odd):
    _, purchases, products = odd
    prices = {}
    for r in etl.enrich_transactions(purchases, products).select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    for r in approx.price_quantiles(purchases, products).collect():
        ps = prices[r.category]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in ps
            assert sum(p < v for p in ps) <= math.ceil((q + 0.01) * len(ps))
            assert sum(p <= v for p in ps) >= math.floor((q - 0.01) * len(ps))


def test_heavy_viewed_products(odd):
    clicks, _, products = odd
    per = {r.product_id: r.v or 0 for r in etl.enrich_clicks(clicks, products).groupBy("product_id").agg(
        F.sum("page_views").alias("v")).collect()}
    total = sum(per.values())
    got = {r.product_id: r.views for r in approx.heavy_viewed_products(clicks, products).collect()}
    assert {k for k, v in per.items() if v >= 0.011 * total} <= set(got)
    assert all(per[k] >= 0.009 * total and abs(got[k] - per[k]) <= 0.001 * total for k in got)


def test_sampled_revenue_is_reproducible(odd):
    _, purchases, products = odd
    a = approx.sampled_daily_revenue(purchases, products, 0.2, 7)
    b = approx.sampled_daily_revenue(purchases.repartition(5), products, 0.2, 7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_full_sample_gives_exact_daily_revenue(odd):
    _, purchases, products = odd
    sampled = {r.date: r.estimated_revenue for r in approx.sampled_daily_revenue(purchases, products, 1.0).collect()}
    from storefront.operators import reports
    exact = {r.date: r.total_revenue for r in reports.revenue_by_day(purchases, products).collect() if r.date}
    assert sampled == exact


def test_viewers_who_did_not_buy(odd):
    clicks, purchases, catalogue = odd
    found = {r.category: r for r in approx.viewers_not_buying(approx.category_visitors(clicks, purchases, catalogue)).collect()}
    people = lambda rows: {(r.category, r.user_id) for r in rows.where("user_id is not null").select("category", "user_id").distinct().collect()}
    viewers, buyers = people(etl.enrich_clicks(clicks, catalogue)), people(etl.enrich_transactions(purchases, catalogue))
    assert set(found) == {c for c, _ in viewers}
    for category, row in found.items():
        seen, bought = ({u for c, u in side if c == category} for side in (viewers, buyers))
        allowed = max(2, 0.05 * len(seen | bought))
        assert abs(row.viewers - len(seen)) <= allowed and abs(row.not_buying - len(seen - bought)) <= allowed
