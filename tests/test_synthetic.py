"""Synthetic tables: same rows on any layout, exact ranges, rates near their targets."""

import datetime as dt

from pyspark.sql import functions as F

from storefront.sources import synthetic

AS_OF = dt.datetime(2026, 11, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def test_same_rows_on_any_layout(spark):
    for gen in (synthetic.products, synthetic.clicks, synthetic.transactions):
        kw = {"as_of": AS_OF} if gen is not synthetic.products else {}
        a = gen(spark, 3000, seed=5, partitions=2, **kw)
        b = gen(spark, 3000, seed=5, partitions=9, **kw)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_products_ids_and_names(spark):
    rows = synthetic.products(spark, 500, seed=1).collect()
    assert sorted(r.product_id for r in rows) == list(range(1, 501))
    assert all(r.name.endswith(f" {r.product_id}") and r.category in synthetic.CATEGORIES for r in rows)


def test_clicks_ranges_and_anonymous_share(spark):
    df = synthetic.clicks(spark, 200_000, users=1000, products_n=200, seed=3, as_of=AS_OF)
    r = df.agg(F.avg(F.col("user_id").isNull().cast("double")).alias("anon"), F.min("user_id").alias("u0"),
               F.max("user_id").alias("u1"), F.min("page_views").alias("p0"), F.max("page_views").alias("p1"),
               F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")).first()
    base = dt.datetime(2026, 9, 2, 12, 0, 0)
    assert abs(r.anon - 0.05) < 0.004 and (r.u0, r.u1, r.p0, r.p1) == (1, 1000, 1, 10)
    assert base <= r.t0 and r.t1 <= base + dt.timedelta(days=60, hours=23, minutes=59)


def test_transactions_invalid_shares(spark):
    df = synthetic.transactions(spark, 200_000, seed=3, as_of=AS_OF)
    r = df.agg(F.avg((F.col("price") <= 0).cast("double")).alias("bp"),
               F.avg((F.col("quantity") <= 0).cast("double")).alias("bq"),
               F.avg(((F.col("price") <= 0) | (F.col("quantity") <= 0)).cast("double")).alias("either"),
               F.max("price").alias("pmax"), F.min(F.when(F.col("price") > 0, F.col("price"))).alias("pmin")).first()
    assert abs(r.bp - 0.03) < 0.003 and abs(r.bq - 0.03) < 0.003 and abs(r.either - 0.0591) < 0.004
    assert 5.0 <= r.pmin and r.pmax <= 500.0


def test_landing_layout_runs_through_the_etl(spark):
    from storefront.operators import etl
    clicks = synthetic.clicks(spark, 2000, seed=2, as_of=AS_OF)
    landed = synthetic.as_landing(clicks, "click_log")
    assert [f.name for f in landed.schema.fields] == ["user_id", "product_id", "timestamp", "page_views", "received_at"]
    typed = etl.type_clicks(landed)
    assert sorted(typed.collect(), key=str) == sorted(clicks.collect(), key=str)
    assert landed.where(F.col("received_at") < F.to_timestamp(F.col("timestamp"))).count() == 0
    tx = synthetic.as_landing(synthetic.transactions(spark, 2000, seed=2, as_of=AS_OF), "purchase_log")
    assert etl.type_transactions(tx).where(F.col("timestamp").isNull()).count() == 0
