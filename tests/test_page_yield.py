"""Yield of crawled pages, on pages made up for these tests and against a plain search for the usual yield."""

import datetime as dt
import json
import statistics

from pricelens import schemas
from pricelens.operators import page_yield

START = dt.datetime(2024, 3, 1)


def items(good: int, bad: int = 0) -> str:
    return json.dumps({"items": [{"name": f"Case {i}", "price": 100} for i in range(good)] + [{"name": "No price"}] * bad})


def page(market: str, hours: float, page_no: int, payload: str) -> dict:
    at = START + dt.timedelta(hours=hours)
    return {"market": market, "crawl_ts": at, "page_no": page_no, "landed_ts": at, "payload": payload}


def found(spark, pages: list[dict]) -> dict:
    names = schemas.RAW_PAGES.fieldNames()
    table = spark.createDataFrame([tuple(p.get(n) for n in names) for p in pages], schemas.RAW_PAGES)
    rows = page_yield.layout_changes(page_yield.crawl_yields(table)).collect()
    return {(r["market"], (r["crawl_ts"] - START).total_seconds() / 3600): tuple(r)[2:] for r in rows}


def test_a_crawl_with_few_listings_is_suspect(spark):
    card = ('<div class="market_item"><div class="name-inner">Odd Case</div><div class="price">10</div></div>')
    pages = [
        page("tradeit", 0, 1, items(4)), page("tradeit", 0, 2, items(2, bad=1)),
        page("tradeit", 1, 1, items(8)),
        page("tradeit", 24, 1, items(2)), page("tradeit", 24, 1, items(2)),  # landed twice
        page("tradeit", 49, 1, items(0)),  # nothing in the day before
        page("tradeit", 50, 1, "<html>blocked</html>"),
        page("lisskins", 0, 1, "<html>blocked</html>"),
        page("lisskins", 1, 1, card),
    ]
    rows = found(spark, pages)
    assert rows["tradeit", 0] == (2, 0, 6, 1, 3.0, None, False)
    assert rows["tradeit", 1] == (1, 0, 8, 0, 8.0, 3.0, False)
    assert rows["tradeit", 24] == (1, 0, 2, 0, 2.0, 5.5, True)
    assert rows["tradeit", 49] == (1, 0, 0, 0, 0.0, None, False)
    assert rows["tradeit", 50] == (1, 1, 0, 0, 0.0, 0.0, False)
    assert rows["lisskins", 0] == (1, 1, 0, 0, 0.0, None, False)
    assert rows["lisskins", 1][:2] == (1, 0) and sum(rows["lisskins", 1][2:4]) == 1
    assert found(spark, pages[::-1]) == rows
