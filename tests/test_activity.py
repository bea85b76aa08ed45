"""Distinct buyers over ranges of days, on purchases made up for the tests."""

import datetime as dt

from storefront.operators import activity, etl
from tests import fixtures


def test_ranges_count_each_buyer_once(spark):
    big = 2**60
    days = {1: (big, big + 1), 2: (big + 1, 7), 4: (7, 8, 9)}
    rows = [(u, 1, 5.0, 1, f"2024-03-0{d} 12:00:00") for d, users in days.items() for u in users] * 2 + [(None, 1, 5.0, 1, "2024-03-01 12:00:00"), (5, 99, 5.0, 1, "2024-03-01 12:00:00"), (5, 1, 5.0, 1, "bad")]
    summary = activity.daily_buyers(etl.type_transactions(fixtures.purchase_log(spark, rows)), fixtures.products(spark))
    ranges = [(a, b) for a in range(1, 6) for b in range(a, 6)]
    asked = spark.createDataFrame([(dt.date(2024, 3, a), dt.date(2024, 3, b), "x") for a, b in ranges], "first date, last date, name string")
    found = {(r["first"].day, r["last"].day): r.buyers for r in activity.buyers_in(summary, asked).collect()}
    assert found == {(a, b): len({u for d, users in days.items() if a <= d <= b for u in users}) for a, b in ranges}
