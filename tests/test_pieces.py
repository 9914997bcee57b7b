"""Snapshots split by ranges of row numbers, against plain loops over the rows; all quotes are made up."""

import datetime as dt
import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators import  pairs, quotes

DAY = dt.date(2024, 3, 5)


def made_up_rows(seed=1):
    """One item fills most of each snapshot; prices and stock hold nulls, prices also zeros."""
    rng = random.Random(seed)
    rows = []
    for market in ("csgomarket", "lisskins"):
        for hour in (1, 2, 5):
            at = dt.datetime(2024, 3, 5, hour, tzinfo=dt.timezone.utc)
            for seq in rng.sample(range(400), 120):
                stock = None if market == "csgomarket" or rng.random() < 0.1 else rng.randint(0, 50)
                price = rng.choice([None, 0, *range(1, 30)])
                rows.append((market, DAY, seq, at, rng.choice(["hot"] * 9 + ["cold"]), price, None, stock))
    return rows + rows[:50]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(*r[:5], None if r[5] is None else str(r[5]), *r[6:]) for r in made_up_rows()]
    text = spark.createDataFrame(rows, "market string, period date, row_seq long, price_timestamp timestamp, "
                                       "item_key string, price string, url string, market_cup int")
    return text.withColumn("price", F.col("price").cast("decimal(18,4)")).select(*schemas.QUOTES.names)


def by_item():
    """The distinct rows of each market and item in order of time and row number, with their stock."""
    key = lambda r: (r[0], r[4])
    for item, own in groupby(sorted(set(made_up_rows()), key=lambda r: (*key(r), r[3], r[2])), key):
        own = list(own)
        listed = lambda r: sum(o[3] == r[3] for o in own)
        yield item, own, [listed(r) if r[0] == "csgomarket" else r[7] for r in own]


def fall(now, after):
    return None if now is None or after is None else max(now - after, 0)


@pytest.mark.parametrize("piece_rows", [1, 7, 100_000])
def test_rows_and_their_neighbours(table, piece_rows):
    found = {(r.market, r.item_key, r.price_timestamp.timestamp(), r.row_seq): (r.stock, r.next_stock, r.sold)
             for r in quotes.stock_changes(table, piece_rows).collect()}
    returns = {(r.market, r.item_key, r.price_timestamp.timestamp(), r.row_seq): r.log_return
               for r in quotes.log_returns(table, piece_rows).collect()}
    wanted, wanted_returns = {}, {}
    for (market, item), own, stock in by_item():
        for r, now, after in zip(own, stock, [*stock[1:], 0]):
            wanted[market, item, r[3].timestamp(), r[2]] = (now, after, fall(now, after))
        last = None
        for r in own:
            if r[5]:
                wanted_returns[market, item, r[3].timestamp(), r[2]] = last and math.log(r[5]) - math.log(last)
                last = r[5]
    assert found == wanted
    assert returns.keys() == wanted_returns.keys()
    assert all(returns[k] == (None if v is None else pytest.approx(v, abs=1e-12)) for k, v in wanted_returns.items())


@pytest.mark.parametrize("piece_rows", [1, 7, 100_000])
@pytest.mark.parametrize("closing", [True, False])
def test_units_sold(table, piece_rows, closing):
    found = {(r.market, r.item_key): (r.units_sold, r.closing_stock)
             for r in quotes.units_sold(table, closing, piece_rows).collect()}
    for item, _, stock in by_item():
        falls = [f for f in map(fall, stock, stock[1:] + [0] * closing) if f is not None]
        assert found.pop(item) == (sum(falls) if falls else None, stock[-1])
    assert not found


def test_a_hot_item_of_one_snapshot_is_spread_over_tasks(spark):
    rows = spark.range(40_000).select(
        F.lit("lisskins").alias("market"), F.lit(DAY).alias("period"), F.col("id").alias("row_seq"),
        F.lit(dt.datetime(2024, 3, 5)).alias("price_timestamp"), F.lit("hot").alias("item_key"),
        F.lit(1).cast("decimal(18,4)").alias("price"), F.lit(None).cast("string").alias("url"), F.lit(1).alias("market_cup"))
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one task
    spark.conf.set(merge, "false")
    try:
        pieces = quotes.by_piece(rows, 1000).groupBy(F.spark_partition_id().alias("task"), "_piece").count().collect()
    finally:
        spark.conf.set(merge, "true")
    assert len(pieces) == 40 and all(r["count"] == 1000 for r in pieces)
    assert len({r["task"] for r in pieces}) > 3


def _before_first_shuffle(df):
    """What the plan does with the rows before their first shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_pieces_take_one_shuffle(table):
    assert quotes.by_piece(table)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_a_task_gets_no_more_rows_when_there_are_more_quotes(spark, table, monkeypatch):
    monkeypatch.setattr(quotes, "TASK_ROWS", 10)
    tasks = quotes.dealt_by(table, quotes.COPY_KEY).rdd.getNumPartitions()
    assert tasks == -(-table.count() // 10)


def test_pairing_shuffles_the_quotes_once(table):
    gaps = pairs.round_price_gaps(table)
    gaps.collect()
    final = gaps._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines() if "- Exchange hashpartitioning(" in line]
    by_item = [line for line in shuffles if "item_key" in line]
    # The other one finds the newest snapshot of each market and round.
    assert len(by_item) == 1 and len(shuffles) == 2
