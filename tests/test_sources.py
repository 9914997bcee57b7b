"""Landed page files and date helpers."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pricelens.functions import dates
from pricelens.sources.pages import page_file_path, read_page_files


def test_read_page_files(spark):
    root = tempfile.mkdtemp(prefix="run-")
    crawl = dt.datetime(2024, 3, 11, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    micros = int(crawl.timestamp() * 1_000_000)
    # Made-up page bodies for the test.
    bodies = {("skinbaron", 1, "json"): '{"aggregatedMetaOffers": []}',
              ("csgomarket", 2, "html"): "<div class='market-items'>\n<a class='item'></a>\n</div>"}
    for (market, page, ext), body in bodies.items():
        path = page_file_path(root, market, micros, page, ext)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = {(r.market, r.page_no): r for r in read_page_files(spark, root).collect()}
    assert set(rows) == {("skinbaron", 1), ("csgomarket", 2)}
    assert rows[("csgomarket", 2)].payload == bodies[("csgomarket", 2, "html")]
    assert rows[("skinbaron", 1)].crawl_ts == crawl.replace(tzinfo=None)
    assert rows[("skinbaron", 1)].landed_ts is not None


def test_date_helpers(spark):
    assert dates.reporting_day(dt.date(2024, 3, 1)) == dt.date(2024, 2, 29)
    df = spark.createDataFrame([("20230607", "lisskins")], "d string, t string")
    row = df.select(dates.compact_day(F.col("d")).alias("day"),
                    dates.legacy_folder(dates.compact_day(F.col("d")), F.col("t")).alias("path")).first()
    assert row.day == dt.date(2023, 6, 7) and row.path == "2023/06/07/lisskins"


def test_readers_pin_utc(spark, sf001):
    from pricelens.plans import reports
    want = sorted(map(repr, reports.hourly_price_bars(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(repr, reports.hourly_price_bars(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_register_views_for_sql(spark, sf001):
    from pricelens.sources.tables import register_views
    assert set(register_views(spark, sf001)) == {"quotes", "catalog", "pair_log", "raw_pages", "rate_pages"}
    n = spark.sql("SELECT count(DISTINCT market) AS n FROM quotes").first().n
    assert n == 4
