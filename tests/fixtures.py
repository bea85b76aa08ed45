"""Small hand-made landing rows with the awkward cases the jobs must handle.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import SparkSession

from storefront import schemas

UTC = dt.timezone.utc
LANDED = dt.datetime(2024, 4, 2, tzinfo=UTC)

PRODUCTS = [
    (1, "Garden", "Rake", "steel"),
    (2, "Garden", "Hose", "rubber"),
    (3, "Audio & Video", "Cable, long", "copper"),
    (4, "Office", "Stapler", "steel"),
    (5, "Pets", "Leash", "nylon"),
]

CLICKS = [
    (1, 1, "2024-03-01 09:00:00", 4),
    (2, 1, "2024-03-02T09:00:00", 4),
    (None, 1, "2024-03-02 10:00:00", 9),
    (1, 2, "2024-03-03 09:00:00", 2),
    (3, 3, "not-a-time", 10),
    (3, 99, "2024-03-04 09:00:00", 7),
    (2, 4, "2024-03-05 09:00:00", 0),
]

PURCHASES = [
    (1, 1, 10.0, 2, "2024-03-01 00:00:00"),
    (1, 1, 10.0, 1, "2024-02-29 23:59:59"),
    (2, 2, 19.99, 3, "2024-03-31 12:00:00"),
    (None, 5, 1.005, 1, "2024-04-01 08:00:00"),
    (3, 4, 5.0, 1, "bad"),
    (3, 3, 0.0, 1, "2024-03-10 08:00:00"),
    (3, 3, 7.5, -1, "2024-03-10 08:00:00"),
    (3, 3, None, 2, "2024-03-10 08:00:00"),
    (3, 99, 7.5, 1, "2024-03-10 08:00:00"),
]


def products(spark: SparkSession, rows=PRODUCTS):
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def click_log(spark: SparkSession, rows=CLICKS):
    return spark.createDataFrame([(*r, LANDED) for r in rows], schemas.CLICK_LOG)


def purchase_log(spark: SparkSession, rows=PURCHASES):
    return spark.createDataFrame([(*r, LANDED) for r in rows], schemas.PURCHASE_LOG)
