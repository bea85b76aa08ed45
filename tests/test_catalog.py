"""Catalogue change merge on hand-made feeds."""

import datetime as dt

from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import catalog, etl
from tests import fixtures

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    return spark.createDataFrame(
        [(cid, pid, op, cat, name, feat, T0 + dt.timedelta(hours=h)) for cid, pid, op, cat, name, feat, h in rows],
        schemas.CATALOG_CHANGES)


def test_latest_change_wins_and_deletes_remove(spark):
    products = fixtures.products(spark, [(1, "A", "one", "x"), (1, "A", "one", "x"), (2, "B", "two", "y"),
                                         (3, "C", "three", None)])
    changes = feed(spark, [
        (10, 1, "update", "A2", "one v2", None, 5),
        (11, 1, "update", "A3", "one v3", "z", 5),      # same time, larger change id wins
        (9, 1, "delete", None, None, None, 4),
        (12, 2, "delete", None, None, None, 1),
        (13, 7, "insert", "N", "new", "n", 1),
        (14, 7, "insert", "N", "new again", "n", 2),    # inserted twice: one row, the later one
        (15, 8, "delete", None, None, None, 1),         # delete of an absent product
    ])
    got = sorted(catalog.apply_changes(products, changes).collect(), key=lambda r: r.product_id)
    assert [(r.product_id, r.category, r.name, r.features) for r in got] == [
        (1, "A3", "one v3", "z"), (3, "C", "three", None), (7, "N", "new again", "n")]
    assert got[1].updated_at is None and got[0].updated_at is not None


def test_merging_twice_gives_the_same_table(spark):
    products = fixtures.products(spark)
    changes = feed(spark, [(1, 2, "update", "G", "Hose v2", None, 1), (2, 4, "delete", None, None, None, 2),
                           (3, 9, "insert", "P", "Bowl", "b", 3)])
    once = catalog.apply_changes(products, changes)
    twice = catalog.apply_changes(once, changes)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_unknown_ops_are_ignored(spark):
    products = fixtures.products(spark, [(1, "A", "one", "x")])
    changes = feed(spark, [(1, 1, "Delete", None, None, None, 9), (2, 1, "update", "B", "one v2", "y", 1)])
    got = [(r.product_id, r.category, r.name) for r in catalog.apply_changes(products, changes).collect()]
    assert got == [(1, "B", "one v2")]


def test_purchases_meet_the_catalogue_of_their_time(spark):
    products = fixtures.products(spark, [(1, "A", "one", "x"), (2, "B", "two", "y"), (2, "B", "two again", "y"), (3, "C", "three", None)])
    changes = feed(spark, [
        (5, 1, "update", None, "one v2", None, 30),    # NULLs of a change count
        (4, 1, "update", "A9", "lost the tie", "z", 30),
        (9, 1, "delete", None, None, None, 60),
        (8, 1, "insert", "A3", "one v3", "z", 80),     # back again, two days after it went
        (7, 3, "discontinue", "X", "unknown op", "x", 1),
        (6, 4, "insert", "D", "four", "d", 10)])
    hours = [(1, 29), (1, 30), (1, 59), (1, 60), (1, 79), (1, 200), (2, 5), (3, 50), (4, 9), (4, 10), (99, 5)]
    rows = [(1, p, 5.0, h, str((T0 + dt.timedelta(hours=h)).replace(tzinfo=None))) for p, h in hours] + [(1, 1, 5.0, 7, "bad"), (None, 1, 5.0, 30, "2024-01-02 06:00:00")]
    bought = etl.type_transactions(fixtures.purchase_log(spark, rows))
    found = catalog.enrich_as_of(bought, products, changes).select("product_id", "quantity", "category", "product_name", F.unix_seconds("valid_from"))
    at = lambda h: int((T0 + dt.timedelta(hours=h)).timestamp())
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 29, "A", "one", None), (1, 30, None, "one v2", at(30)), (1, 30, None, "one v2", at(30)), (1, 59, None, "one v2", at(30)), (1, 200, "A3", "one v3", at(80)),
        (2, 5, "B", "two", None), (2, 5, "B", "two again", None), (3, 50, "C", "three", None), (4, 10, "D", "four", at(10))], key=str)
