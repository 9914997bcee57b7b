"""Price levels over time: what past gaps would have earned, wrong currencies, price indexes.

An item's level in a snapshot is its lowest price above 0.  Rows are reduced to levels on the map side,
so an item that fills a snapshot costs one row per snapshot in every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators.pairs import crawl_slot
from pricelens.operators.quotes import distinct_quotes

SNAPSHOT = ["market", "price_timestamp"]


def snapshot_levels(quotes: DataFrame) -> DataFrame:
    """The lowest price above 0 of every item in every snapshot: ``market, item_key, price_timestamp, level``."""
    return (quotes.where(F.col("price") > 0).groupBy("market", "item_key", "price_timestamp")
            .agg(F.min("price").alias("level")))


def last_level_within(levels: DataFrame, hold_minutes: int) -> DataFrame:
    """Add ``exit_time`` and ``exit_price``: the item's last level on that market within the hold, after this one.

    Each level asks what was known when its hold ends.  Questions and levels are read together in order of
    time, one running value per item and market, so no two levels are compared.
    """
    asked = F.col("price_timestamp") + F.make_dt_interval(mins=F.lit(hold_minutes))
    both = levels.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_asks"))
    known = F.when(~F.col("_asks"), F.struct(F.col("price_timestamp").alias("at"), F.col("level").alias("price")))
    # A level that falls on the end of a hold still counts.
    order = Window.partitionBy("market", "item_key").orderBy("_time", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (both.withColumn("_time", F.when(F.col("_asks"), asked).otherwise(F.col("price_timestamp")))
             .withColumn("_last", F.last(known, ignorenulls=True).over(order)).where("_asks"))
    later = F.col("_last.at") > F.col("price_timestamp")
    return found.select(*levels.columns, F.when(later, F.col("_last.at")).alias("exit_time"),
                        F.when(later, F.col("_last.price")).alias("exit_price"))


def gap_backtest(quotes: DataFrame, hold_minutes: int = 24 * 60) -> DataFrame:
    """Buy where an item is cheaper, sell on the dearer market after a hold: expected and realised gain.

    One row per crawl round, item and ordered pair of markets with a gap.  The sale is made at the dearer market's last
    price within the hold, and never if the item isn't offered there again.  Rounds whose hold isn't over yet are left out.
    """
    slot = crawl_slot(F.col("price_timestamp"))
    snapshots = quotes.groupBy(*SNAPSHOT).agg(slot.alias("slot_start"))
    # One row for each snapshot: small, and left to the planner's size check.
    newest = Window.partitionBy("market")
    counted = (snapshots.groupBy("market", "slot_start").agg(F.max("price_timestamp").alias("price_timestamp"))
               .withColumn("_newest", F.max("price_timestamp").over(newest)))
    offers = last_level_within(snapshot_levels(quotes), hold_minutes).join(counted, SNAPSHOT)
    buy = offers.select("slot_start", "item_key", F.col("market").alias("buy_market"), F.col("level").alias("buy_price"))
    sell = (offers.where(F.col("price_timestamp") + F.make_dt_interval(mins=F.lit(hold_minutes)) <= F.col("_newest"))
            .select("slot_start", "item_key", F.col("market").alias("sell_market"), F.col("level").alias("sell_price"),
                    F.col("price_timestamp").alias("entry_time"), "exit_time", "exit_price"))
    gain = lambda price: (F.col(price) - F.col("buy_price")).cast(schemas.DELTA)
    return (buy.join(sell, ["slot_start", "item_key"]).where("buy_price < sell_price")
            .select("slot_start", "item_key", "buy_market", "sell_market", "buy_price", "sell_price", "entry_time",
                    "exit_time", "exit_price", gain("sell_price").alias("expected"), gain("exit_price").alias("realised")))


def currency_slips(quotes: DataFrame, factor: float = 5) -> DataFrame:
    """Snapshots whose items cost ``factor`` times as much as usual that day, or as little: prices in another currency.

    An item's usual level is its median over the day's snapshots, a snapshot's ratio the median over
    its items.  Both are exact: what is gathered for one is at most a level for each snapshot of a day, or
    for each item of a snapshot.
    """
    levels = snapshot_levels(quotes).withColumn("period", F.to_date("price_timestamp"))
    usual = levels.groupBy("market", "period", "item_key").agg(F.median("level").alias("usual"))
    ratio = F.col("level").cast("double") / F.col("usual")
    return (levels.join(usual, ["market", "period", "item_key"])
            .groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("items"), F.median(ratio).alias("median_ratio"))
            .withColumn("wrong_currency", (F.col("median_ratio") > factor) | (F.col("median_ratio") < 1 / factor)))


def market_price_index(quotes: DataFrame) -> DataFrame:
    """Each market's price level by day, 100 on its first one.

    A day is compared with the market's previous quoted day by the items they share, each weighing the
    same; items that come or go don't move the index.
    """
    means = (distinct_quotes(quotes, "market", "item_key", "period", "price").where(F.col("price") > 0).groupBy("market", "item_key", "period")
             .agg((F.sum("price").cast("double") / F.count("price")).alias("avg")))
    by_day = Window.partitionBy("market").orderBy("period")
    days = (quotes.where(F.col("price") > 0).select("market", "period").distinct()
            .withColumn("before", F.lag("period").over(by_day)))
    by_item = Window.partitionBy("market", "item_key").orderBy("period")
    change = (means.withColumn("_before", F.lag("period").over(by_item)).withColumn("_growth", F.ln(F.col("avg") / F.lag("avg").over(by_item)))
              .join(days, ["market", "period"]).where(F.col("_before") == F.col("before"))
              .groupBy("market", "period").agg(F.count(F.lit(1)).alias("items"), F.avg("_growth").alias("_growth")))
    # One row for each market and day from here on.
    so_far = F.coalesce(F.sum("_growth").over(by_day), F.lit(0.0))
    return (days.join(change, ["market", "period"], "left")
            .select("market", "period", F.coalesce("items", F.lit(0)).alias("items"), F.exp("_growth").alias("change"),
                    (F.exp(so_far) * 100).alias("price_index")))
