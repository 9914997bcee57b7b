"""Worked examples: item keys, name rules, the golden day's metrics and pairs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.functions import text
from pricelens.operators import pairs, quotes as quote_ops
from pricelens.sources.archive import in_days

DAY = dt.date(2023, 6, 7)

# A made-up day of quotes; keys are shortened to letters.
GOLDEN_ROWS = """\
csgomarket,10:00,A,95,
csgomarket,10:00,A,96,
csgomarket,10:00,A,97,
csgomarket,10:20,A,98,
csgomarket,10:20,A,100,
lisskins,10:00,A,90,5
lisskins,10:20,A,90,
lisskins,10:40,A,90,2
lisskins,10:00,C,10,
lisskins,10:20,C,20,
skinbaron,10:00,A,100,10
skinbaron,10:20,A,110,7
skinbaron,10:40,A,121,9
skinbaron,11:00,A,100,4
skinbaron,10:00,B,50,3
tradeit,10:00,A,0,1
tradeit,10:20,A,80,1
tradeit,10:20,B,55,6
tradeit,10:20,X,5,1"""


def golden_quotes(spark):
    rows = []
    for seq, line in enumerate(GOLDEN_ROWS.splitlines(), start=1):
        market, hhmm, key, price, cup = line.split(",")
        ts = dt.datetime.combine(DAY, dt.time(int(hhmm[:2]), int(hhmm[3:])))
        rows.append((market, DAY, seq, ts, key, Decimal(price), f"https://example.com/{seq}",
                     int(cup) if cup else None))
    return spark.createDataFrame(rows, schemas.QUOTES)


def golden_catalog(spark):
    return spark.createDataFrame([("A", "★ Karambit | Fade", "Factory New", None),
                                  ("B", "AK-47 | Redline", None, False),
                                  ("C", "Clutch Case", None, False)], schemas.CATALOG)


@pytest.mark.parametrize("name,quality,flag,expected", [
    ("AK-47 | Redline", "Field-Tested", False, "e1246b6cfe023e9260fb7e9e33f072a7"),
    ("AK-47 | Redline", "Field-Tested", True, "58d69bb9491b3c4081aa1ca50087282d"),
    ("AK-47 | Redline", "Field-Tested", None, "39ca5acf5b2bdeb03cc2234663175902"),
    ("Clutch Case", None, False, "08aa00f2ee4e046b51d03a4eb4eed6ff"),
    ("★ Karambit | Fade", "Factory New", True, "83f15666f12a1b2226426c93ddb7fefe"),
    ("★  Karambit | Fade", "Factory New", True, "ff015e9a3eb69fc4cceba3c38af2b3b3"),
])
def test_item_key(spark, name, quality, flag, expected):
    df = spark.createDataFrame([(name, quality, flag)], "name string, quality string, flag boolean")
    assert df.select(text.item_key(F.col("name"), F.col("quality"), F.col("flag"))).first()[0] == expected


def test_name_rules(spark):
    df = spark.createDataFrame([("Sticker Factory New",), ("X (Well-Worn) (Minimal Wear)",)], "n string")
    got = df.select(text.strip(text.drop_grades(F.col("n"))).alias("name"), text.grade_in(F.col("n")).alias("q"))
    assert [tuple(r) for r in got.collect()] == [("Sticker Factory New", "Factory New"), ("X", "Minimal Wear")]
    ext = spark.createDataFrame([("(Well-Worn)",), (" (Well-Worn)",)], "e string")
    assert [r[0] for r in ext.select(text.exact_grade(F.col("e"))).collect()] == ["Well-Worn", None]
    names = spark.createDataFrame([("★ Karambit | Fade",), ("★  Karambit | Fade",), ("Clutch Case",)], "n string")
    assert [r[0] for r in names.select(text.weapon_name(F.col("n"))).collect()] == \
        ["Karambit", " Karambit", "Clutch Case"]


def test_squeeze_collapses_unicode_whitespace(spark):
    df = spark.createDataFrame([("\n ★  StatTrak™  Karambit\t| Fade \n",)], "n string")
    assert df.select(text.squeeze(text.drop_stattrak(F.col("n")))).first()[0] == "★ Karambit | Fade"


def test_net_units_leave_out_closing_stock(spark):
    sold = quote_ops.units_sold(golden_quotes(spark), include_closing_stock=False)
    got = {(r.market, r.item_key): r.units_sold for r in sold.collect()}
    assert got[("skinbaron", "A")] == 8
    assert got[("skinbaron", "B")] is None


def test_golden_pairs(spark):
    gaps = pairs.latest_price_gaps(golden_quotes(spark))
    got = sorted((r.price_timestamp.strftime("%H:%M"), r.market_1, float(r.price_1), r.market_2,
                  float(r.price_2), float(r.delta_price)) for r in gaps.collect())
    want = sorted([
        ("10:20", "market.csgomarket", 98, "market.lisskins", 90, 8),
        ("10:20", "market.csgomarket", 100, "market.lisskins", 90, 10),
        ("10:20", "market.csgomarket", 98, "market.skinbaron", 100, 2),
        ("10:20", "market.csgomarket", 100, "market.skinbaron", 100, 0),
        ("10:20", "market.csgomarket", 98, "market.tradeit", 80, 18),
        ("10:20", "market.csgomarket", 100, "market.tradeit", 80, 20),
        ("10:40", "market.lisskins", 90, "market.skinbaron", 100, 10),
        ("10:40", "market.lisskins", 90, "market.tradeit", 80, 10),
        ("11:00", "market.skinbaron", 100, "market.tradeit", 80, 20),
    ])
    assert got == want
    counts = {(r.market, r.item_key): r.counter
              for r in pairs.pair_participation(gaps, golden_quotes(spark)).collect()}
    assert counts == {("csgomarket", "A"): 6, ("lisskins", "A"): 4, ("skinbaron", "A"): 4, ("tradeit", "A"): 4}


def test_day_filter_is_half_open(spark):
    ts = [dt.datetime(2023, 6, 7, 0, 0), dt.datetime(2023, 6, 7, 23, 59, 59, 999000),
          dt.datetime(2023, 6, 7, 23, 59, 59, 999500), dt.datetime(2023, 6, 8, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "price_timestamp timestamp")
    kept = [r[0] for r in df.where(in_days("price_timestamp", DAY, DAY)).orderBy("price_timestamp").collect()]
    assert kept == ts[:3]
