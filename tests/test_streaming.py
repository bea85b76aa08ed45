"""Streaming jobs: restart without loss or duplicates, running totals equal batch, watermark drops late rows."""

import datetime as dt


from storefront import schemas
from storefront.operators import etl
from storefront.streaming import jobs
from tests import fixtures

UTC = dt.timezone.utc


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_click_enrichment_resumes_after_restart(spark, scratch):
    log = fixtures.click_log(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    products = fixtures.products(spark)
    _land(log.limit(3), landing)
    _run(jobs.start_click_enrichment(spark, landing, products, out, ckpt, files_per_batch=1))
    _land(log.subtract(log.limit(3)).unionByName(log.limit(0)), landing)
    _land(log.limit(1), landing)  # a repeat of an earlier row lands later
    _run(jobs.start_click_enrichment(spark, landing, products, out, ckpt, files_per_batch=1))
    got = spark.read.schema(schemas.CLICKS_ENRICHED).parquet(out)
    relanded = log.limit(3).unionByName(log.subtract(log.limit(3))).unionByName(log.limit(1))
    want = etl.enrich_clicks(etl.clean_clicks(etl.type_clicks(relanded)), products)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_watermark_drops_clicks_that_land_after_their_window_closed(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    products = fixtures.products(spark)
    first = fixtures.click_log(spark, [(1, 1, "2024-03-01 09:10:00", 1), (1, 1, "2024-03-01 12:10:00", 1)])
    # Late rows are filtered against the watermark of the batch before, so one more drop lands first.
    more = fixtures.click_log(spark, [(1, 1, "2024-03-01 12:30:00", 1)])
    late = fixtures.click_log(spark, [(1, 1, "2024-03-01 09:20:00", 5), (1, 1, "2024-03-01 12:20:00", 2)])
    closing = fixtures.click_log(spark, [(1, 1, "2024-03-02 12:00:00", 1)])
    for part in (first, more, late, closing):
        _land(part, landing)
    _run(jobs.start_windowed_views(spark, landing, products, out, ckpt, lateness="1 hour", files_per_batch=1))
    got = {r.window_start: (r.page_views, r.clicks) for r in spark.read.parquet(out).collect()}
    assert got[dt.datetime(2024, 3, 1, 9, 0)] == (1, 1)
    assert got[dt.datetime(2024, 3, 1, 12, 0)] == (4, 3)


def test_views_meet_purchases_once_and_old_rows_are_forgotten(spark, scratch):
    clicks, buys, out, ckpt = (f"{scratch}/{n}" for n in ("clicks", "buys", "out", "ckpt"))

    def sitting(views, bought):
        _land(fixtures.click_log(spark, views), clicks)
        _land(fixtures.purchase_log(spark, bought), buys)
        query = jobs.start_view_links(spark, clicks, buys, out, ckpt)
        _run(query)
        return query.recentProgress[-1].stateOperators[0].numRowsTotal

    first = sitting([(1, 1, "2024-03-01 09:00:00", 4), (1, 1, "2024-03-01 09:00:00", 4), (1, 2, "2024-03-01 09:00:00", 1), (None, 1, "2024-03-01 09:00:00", 1)],
                    [(1, 1, 5.0, 1, "2024-03-02 09:00:00"), (1, 1, 6.0, 1, "2024-03-02 09:00:01"), (1, 1, 7.0, 1, "2024-03-01 08:59:59")])
    assert first == 6
    sitting([(2, 1, "2024-03-10 09:00:00", 1)], [(1, 2, 8.0, 2, "2024-03-01 09:00:00")])  # lands nine days late
    sitting([(3, 1, "2024-05-01 09:00:00", 1)], [(3, 2, 1.0, 1, "2024-05-01 09:00:00")])
    assert sitting([(3, 1, "2024-05-02 09:00:00", 1)], [(3, 2, 1.0, 1, "2024-05-02 09:00:00")]) == 4
    assert sorted((r.user_id, r.product_id, r.page_views, r.price) for r in spark.read.parquet(out).collect()) == [(1, 1, 4, 5.0), (1, 1, 4, 5.0), (1, 2, 1, 8.0)]


def test_a_late_purchase_withdraws_an_abandoned_view(spark, scratch):
    clicks, buys, table, ckpt = (f"{scratch}/{n}" for n in ("clicks", "buys", "t", "ckpt"))
    views = [(u, 1, f"2024-03-01 {h}:00:00", 1) for u in (1, 2) for h in ("09", "10", "10", "23")] + [(3, 1, "2024-03-01 09:00:00", 1)] * 3
    _land(fixtures.click_log(spark, views), clicks)
    _land(fixtures.purchase_log(spark, [(1, 1, 5.0, 1, "2024-03-01 08:59:59"), (2, 1, 5.0, 1, "2024-03-02 23:00:01")]), buys)
    _run(jobs.start_abandoned_views(spark, clicks, buys, table, ckpt))
    day = lambda d, h: dt.datetime(2024, 3, d, h)
    want = [(u, 1, dt.date(2024, 3, 1), day(1, 9), day(1, 23), 3) for u in (1, 2)]
    assert sorted(map(tuple, jobs.abandoned_views(spark, table).collect())) == want
    assert jobs.abandoned_views(spark, table, day(2, 23)).count() == 0 and jobs.abandoned_views(spark, table, day(3, 0)).count() == 2
    _land(fixtures.purchase_log(spark, [(1, 1, 5.0, 1, "2024-03-02 23:00:00")]), buys)
    _run(jobs.start_abandoned_views(spark, clicks, buys, table, ckpt))
    assert sorted(map(tuple, jobs.abandoned_views(spark, table).collect())) == want[1:]
