"""Sessions, attribution and group comparisons on rows made up for the tests, with answers worked out by hand."""

import pytest

from storefront.functions.times import utc_text
from storefront.operators import etl, visitors
from tests import fixtures


def test_sessions_cross_midnight_and_end_after_half_an_hour(spark):
    rows = [(1, 1, "2024-03-01 23:50:00", 2), (1, 2, "2024-03-02 00:10:00", None), (1, 2, "2024-03-02 00:39:59", 1),
            (1, 3, "2024-03-02 01:09:59", 1), (1, 3, "2024-03-02T01:09:59", 1), (2, None, "2024-03-01 10:00:00", None), (2, 1, "bad", 5)]
    found = visitors.sessions(etl.type_clicks(fixtures.click_log(spark, rows))).withColumn("session_start", utc_text("session_start")).drop("session_end")
    assert sorted(map(tuple, found.collect())) == [
        (1, "2024-03-01 23:50:00", 2999, 3, 3, 2), (1, "2024-03-02 01:09:59", 0, 2, 2, 1), (2, "2024-03-01 10:00:00", 0, 1, 0, 0)]


def test_groups_are_compared_per_visitor(spark):
    groups = spark.createDataFrame([(1, True), (3, True), (2, False), (4, False)], "user_id long, treated boolean")
    bought = etl.clean_transactions(etl.type_transactions(fixtures.purchase_log(spark, [(1, 1, 10.0, 2, "bad"), (2, 1, 4.0, 1, None), (4, 2, 6.0, 1, None), (3, 99, 5.0, 1, None)])))
    found = {r.metric: r for r in visitors.compare_groups(groups, bought, fixtures.products(spark)).collect()}
    revenue, conversion = found["revenue"], found["conversion"]
    assert (revenue.control_mean, revenue.treatment_mean, revenue.difference) == (5.0, 10.0, 5.0)
    assert revenue.ci_high == pytest.approx(5 + 1.96 * (2 / 2 + 200 / 2) ** 0.5)
    assert (conversion.control_mean, conversion.treatment_mean, conversion.control_visitors) == (1.0, 0.5, 2)
    nobody = {r.metric: r for r in visitors.compare_groups(groups.limit(0), bought, fixtures.products(spark)).collect()}
    assert set(nobody) == {"revenue", "conversion"} and {r.control_visitors for r in nobody.values()} == {0} and nobody["revenue"].control_mean is None
    alone = visitors.compare_groups(groups.where("user_id < 3"), bought, fixtures.products(spark)).first()
    assert alone.ci_low is None and alone.difference is not None


def test_a_long_log_is_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(visitors, "ROWS_PER_TASK", 10)
    rows = [(i % 80 or None, i % 80, i) for i in range(200)]
    found = visitors.distinct_events(spark.createDataFrame(rows, "user_id long, product_id long, received_at long"))
    assert found.rdd.getNumPartitions() == 20
    assert sorted((r.product_id, r.received_at, r.copies) for r in found.collect()) == [(i, i, 3 if i < 40 else 2) for i in range(80)]
