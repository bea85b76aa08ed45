"""Products bought together, on purchases made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from storefront.operators import baskets, etl
from tests import fixtures


def test_partners_by_hand(spark):
    rows = [(1, 1, 5.0, 1, "2024-03-01 08:00:00"), (1, 2, 5.0, 1, "2024-03-01 23:00:00"), (1, 2, 5.0, 3, "2024-03-01 23:00:00"),
            (1, 3, 5.0, 1, "2024-03-02 00:00:00"),  # another day
            (2, 1, 5.0, 1, "2024-03-01 08:00:00"), (2, 2, 5.0, 1, "2024-03-01 08:00:00"), (2, 4, 5.0, 1, "2024-03-01 09:00:00"),
            (None, 1, 5.0, 1, "2024-03-01 08:00:00"), (None, 5, 5.0, 1, "2024-03-01 08:00:00"),
            (2, 99, 5.0, 1, "2024-03-01 08:00:00"), (2, 5, 5.0, 1, "bad"), (2, 3, 0.0, 1, "2024-03-01 08:00:00")]
    bought = etl.clean_transactions(etl.type_transactions(fixtures.purchase_log(spark, rows)))
    found = baskets.bought_together(bought, fixtures.products(spark, fixtures.PRODUCTS * 2), k=1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (2, 1, 1, 2), (4, 1, 1, 1)]
    assert baskets.bought_together(bought.limit(0), fixtures.products(spark)).count() == 0


def test_a_large_basket_is_counted_in_cells(spark):
    draw = random.Random(6)
    sold = {(user, day): draw.sample(range(500), size) for user, day, size in ((1, 1, 400), (1, 2, 35), (2, 1, 12), (3, 1, 1))}
    rows = [(user, f"2024-03-0{day}", p) for (user, day), products in sold.items() for p in products]
    df = spark.createDataFrame(rows, "user_id long, date string, product_id long")
    want = Counter(pair for products in sold.values() for pair in combinations(sorted(products), 2))
    for part in (7, baskets.PART):
        assert {(r.product_id, r.other_product_id): r.baskets for r in baskets.pair_counts(df, part).collect()} == want


def test_partners_are_mutual(spark):
    rows = [(u, p, 1.0, 1, "2024-03-01 08:00:00") for u in range(30) for p in (1, 2, 3, 4, 5) if (u * p) % 3]
    found = baskets.bought_together(etl.type_transactions(fixtures.purchase_log(spark, rows)), fixtures.products(spark))
    counts = {(r.product_id, r.other_product_id): r.baskets for r in found.collect()}
    assert counts and all(counts[b, a] == n for (a, b), n in counts.items()) and not found.where(F.col("product_id") == F.col("other_product_id")).count()
