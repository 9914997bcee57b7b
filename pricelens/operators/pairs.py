"""Latest snapshots and cross-market price gaps.

A price gap pairs every listing of one market with every listing of the same
item key in another market's snapshot, many-to-many, with no threshold: the
log keeps zero gaps and repeated listings.  Pairs are built from one
self-join on the item key with ``a.market < b.market``, which covers every
unordered pair of markets in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.operators.quotes import COPY_KEY, dealt_by, distinct_quotes

ROUND_MICROS = 20 * 60 * 1_000_000


def market_label(market: Column) -> Column:
    """Pair-log label of a market: ``market.<name>``."""
    return F.concat(F.lit("market."), market)


def crawl_slot(ts: Column) -> Column:
    """Start of the 20-minute crawl round holding ``ts`` (rounds start at midnight UTC)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / ROUND_MICROS) * ROUND_MICROS)


def latest_snapshot(quotes: DataFrame, as_of=None) -> DataFrame:
    """All distinct rows of each market's newest snapshot at or before ``as_of``.

    The newest time of each market is looked up first, so the rows are read by market, day
    and time: other partitions of a stored history are not opened, and nothing is shuffled.
    """
    q = quotes if as_of is None else quotes.where(F.col("price_timestamp") <= F.lit(as_of).cast("timestamp"))
    newest = q.where(F.col("market").isNotNull()).groupBy("market").agg(
        F.unix_micros(F.max("price_timestamp")).alias("at")).where("at is not null").collect()
    wanted = F.lit(False)
    for row in newest:
        at = F.timestamp_micros(F.lit(row["at"]))
        wanted |= (F.col("market") == row["market"]) & (F.col("period") == F.to_date(at)) & (F.col("price_timestamp") == at)
    rows = q.where(wanted)
    return distinct_quotes(rows).select(*schemas.QUOTE_COLUMNS)


def _pair(a: DataFrame, b: DataFrame, keys: list[str], extra: list[Column] = ()) -> DataFrame:
    left = a.select(*keys, F.col("market").alias("_m1"), F.col("price_timestamp").alias("_t1"),
                    F.col("price").alias("price_1"), F.col("url").alias("url_1"))
    right = b.select(*keys, F.col("market").alias("_m2"), F.col("price_timestamp").alias("_t2"),
                     F.col("price").alias("price_2"), F.col("url").alias("url_2"))
    cond = [left[k] == right[k] for k in keys] + [left["_m1"] < right["_m2"]]
    joined = left.join(right, cond, "inner")
    return joined.select(
        *extra,
        left["_t1"].alias("price_timestamp"), right["_t2"].alias("price_timestamp_2"),
        left["item_key"].alias("item_key"),
        market_label(left["_m1"]).alias("market_1"), "price_1",
        market_label(right["_m2"]).alias("market_2"), "price_2",
        F.abs(F.col("price_1") - F.col("price_2")).cast(schemas.DELTA).alias("delta_price"),
        "url_1", "url_2")


def latest_price_gaps(quotes: DataFrame, as_of=None) -> DataFrame:
    """Every listing pair of two markets' latest snapshots with equal item key, and the gap."""
    snap = latest_snapshot(quotes, as_of)
    return _pair(snap, snap, ["item_key"]).select(*schemas.PAIR_COLUMNS)


def two_market_gap(quotes: DataFrame, m1: str, m2: str, as_of=None) -> DataFrame:
    """The latest price gaps of one chosen pair of markets, ``m1 < m2``."""
    snap = latest_snapshot(quotes.where(F.col("market").isin(m1, m2)), as_of)
    return (_pair(snap.where(F.col("market") == m1), snap.where(F.col("market") == m2), ["item_key"])
            .select(*schemas.PAIR_COLUMNS))


def cheapest_market_latest(quotes: DataFrame, as_of=None) -> DataFrame:
    """Per key in the latest snapshots: the cheapest market, price range and market count."""
    snap = latest_snapshot(quotes, as_of).where(F.col("price") > 0)
    return (snap.groupBy("item_key")
            .agg(F.min(F.struct("price", "market")).alias("_low"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.count_distinct("market").alias("markets"))
            .select("item_key", F.col("_low.market").alias("cheapest_market"),
                    "min_price", "max_price", "markets"))


def round_snapshots(quotes: DataFrame) -> DataFrame:
    """Distinct rows of each market's latest snapshot in every 20-minute round, with ``slot``.

    The rows are clustered by round and item key, which is how they are paired and compared.  Copies of a row
    meet there too, so one shuffle serves all three steps, and only what a pair holds is shuffled.
    """
    rows = (quotes.select(*COPY_KEY, "item_key", "price", "url")
            .withColumn("slot", crawl_slot(F.col("price_timestamp"))))
    newest = rows.groupBy("market", "slot").agg(F.max("price_timestamp").alias("price_timestamp"))
    # One row per market and round, about 100,000 a year.  Without the hint the planner shuffles the quotes to find that out.
    return (dealt_by(rows, ["slot", "item_key"])
            .join(F.broadcast(newest), ["market", "slot", "price_timestamp"], "left_semi").distinct())


def round_price_gaps(quotes: DataFrame) -> DataFrame:
    """The price-gap log of every crawl round: each two markets' snapshots of the same round,
    joined on the item key, with both snapshot times and the day."""
    snaps = round_snapshots(quotes)
    pairs = _pair(snaps, snaps, ["slot", "item_key"])
    return pairs.select(F.to_date("price_timestamp").alias("period"),
                        *[c for c in schemas.STORED_PAIR_COLUMNS if c != "period"])


def unlogged_pairs(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Candidate pair rows whose snapshot combination the log does not hold yet.

    A combination is logged when the log has a row with the same ``market_1``,
    ``price_timestamp``, ``market_2`` and ``price_timestamp_2``, or an old row
    without ``price_timestamp_2`` with the same first three.  All rows of one
    combination share these values, so a combination is kept or skipped whole.
    """
    combo3 = ["market_1", "price_timestamp", "market_2"]
    if "price_timestamp_2" in log.columns:
        full = log.where(F.col("price_timestamp_2").isNotNull()).select(*combo3, "price_timestamp_2").distinct()
        old = log.where(F.col("price_timestamp_2").isNull()).select(*combo3).distinct()
        candidates = candidates.join(full, combo3 + ["price_timestamp_2"], "left_anti")
    else:
        old = log.select(*combo3).distinct()
    return candidates.join(old, combo3, "left_anti")


def market_of_label(label: Column) -> Column:
    """The market that a pair-log label ``market.<name>`` names."""
    return label.substr(F.lit(len("market.") + 1), F.length(label))


def pair_participation(pair_log: DataFrame, quotes: DataFrame) -> DataFrame:
    """How often each key of each market appears in the log, for keys the market still quotes."""
    mentions = pair_log.select(
        "item_key", F.explode(F.array_distinct(F.array("market_1", "market_2"))).alias("label"))
    counts = (mentions.where(F.col("label").startswith("market."))
              .select("item_key", market_of_label(F.col("label")).alias("market"))
              .groupBy("market", "item_key").agg(F.count(F.lit(1)).alias("counter")))
    quoted = quotes.select("market", "item_key").distinct()
    return counts.join(quoted, ["market", "item_key"], "left_semi")


def top_price_gaps(pair_log: DataFrame, k: int = 10, buckets: int = 1024) -> DataFrame:
    """The k largest distinct logged gaps of each day, ranked with a total tie order.

    Top-k runs in two rounds so that a busy day is not ranked in one task: first
    within ``buckets`` hash buckets of the day, then over the at most
    ``k × buckets`` survivors per day.
    """
    rows = pair_log.dropDuplicates().where(F.col("delta_price").isNotNull()) \
        .withColumn("period", F.to_date("price_timestamp"))
    order = [F.col("delta_price").desc(), F.col("price_timestamp").desc()] + \
        [F.col(c).asc_nulls_first() for c in
         ["item_key", "market_1", "market_2", "price_1", "price_2", "url_1", "url_2"]]
    bucket = F.pmod(F.xxhash64(*schemas.PAIR_COLUMNS), F.lit(buckets))
    local = (rows.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("period", "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_bucket"))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("period").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("period", "rank", *schemas.PAIR_COLUMNS)


def pair_log_daily_summary(pair_log: DataFrame) -> DataFrame:
    """Pairs, keys, zero gaps and the largest and mean gap per day and market pair."""
    return (pair_log.dropDuplicates().withColumn("period", F.to_date("price_timestamp"))
            .groupBy("period", "market_1", "market_2")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("item_key").alias("items"),
                 F.count(F.when(F.col("delta_price") == 0, 1)).alias("zero_gaps"),
                 F.max("delta_price").alias("max_delta"),
                 F.avg(F.col("delta_price").cast("double")).alias("avg_delta")))



def round_best_prices(quotes: DataFrame) -> DataFrame:
    """Per crawl round and item key: the cheapest and dearest positive price over the markets'
    snapshots of that round, where they were offered, and how many markets quoted the key.

    This is the round-by-round arbitrage picture behind the pair log, one row per key
    instead of one per listing pair.  Ties go to the alphabetically first market.
    """
    snaps = round_snapshots(quotes).where(F.col("price") > 0)
    return (snaps.groupBy("slot", "item_key")
            .agg(F.min(F.struct("price", "market")).alias("_low"),
                 F.min(F.struct((-F.col("price")).alias("neg"), "market", "price")).alias("_high"),
                 F.count_distinct("market").alias("markets"))
            .select(F.col("slot").alias("round_start"), "item_key",
                    F.col("_low.market").alias("cheapest_market"), F.col("_low.price").alias("min_price"),
                    F.col("_high.market").alias("dearest_market"), F.col("_high.price").alias("max_price"),
                    (F.col("_high.price") - F.col("_low.price")).cast(schemas.DELTA).alias("spread"),
                    "markets"))


def gap_persistence(pair_log: DataFrame) -> DataFrame:
    """Runs of consecutive crawl rounds in which an item key shows a positive price gap
    between the same two markets: where each run starts and ends, how many rounds it lasts
    and its largest gap.  A gap that persists over many rounds is an opportunity the
    markets are slow to close; one that appears once is likely a listing glitch.

    The log is first reduced to one row per key, market pair and round (combined on the
    map side), so the ordered step sees at most one row per round: its size follows the
    time span covered, never the number of listings.
    """
    per_round = (pair_log.where(F.col("delta_price") > 0)
                 .withColumn("slot", crawl_slot(F.col("price_timestamp")))
                 .groupBy("item_key", "market_1", "market_2", "slot")
                 .agg(F.max("delta_price").alias("_gap")))
    order = Window.partitionBy("item_key", "market_1", "market_2").orderBy("slot")
    round_no = F.floor(F.unix_micros("slot") / ROUND_MICROS)
    runs = per_round.withColumn("_run", round_no - F.row_number().over(order))
    return (runs.groupBy("item_key", "market_1", "market_2", "_run")
            .agg(F.min("slot").alias("run_start"), F.max("slot").alias("run_end"),
                 F.count(F.lit(1)).alias("rounds"), F.max("_gap").alias("max_gap"))
            .drop("_run"))


def snapshot_freshness(quotes: DataFrame, as_of=None, max_age_minutes: int = 60) -> DataFrame:
    """Per market, its newest snapshot at or before ``as_of`` (the newest snapshot of any market
    when not given), how old it is then, its distinct rows, and whether it is older than
    ``max_age_minutes``: price gaps built on a stale snapshot compare against old listings."""
    q = quotes if as_of is None else quotes.where(F.col("price_timestamp") <= F.lit(as_of).cast("timestamp"))
    newest = q.groupBy("market").agg(F.max("price_timestamp").alias("snapshot_ts"))
    # One row per market: a handful of rows.
    measured_at = F.lit(as_of).cast("timestamp") if as_of is not None \
        else F.max("snapshot_ts").over(Window.partitionBy())
    rows = (latest_snapshot(quotes, as_of).groupBy("market").agg(F.count(F.lit(1)).alias("rows")))
    age = (F.unix_micros(F.col("_at")) - F.unix_micros(F.col("snapshot_ts"))) / 60_000_000
    return (newest.withColumn("_at", measured_at).join(rows, "market", "inner")
            .select("market", "snapshot_ts", age.alias("age_minutes"), "rows",
                    (age > max_age_minutes).alias("stale")))
