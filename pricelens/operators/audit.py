"""Data-quality audits of the quote history, the catalog and the landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import any_true, drop_stattrak, has_stattrak, item_key, squeeze
from pricelens.operators.pairs import crawl_slot
from pricelens.operators.quotes import COPY_KEY, distinct_quotes


def _copies(quotes: DataFrame) -> DataFrame:
    """Distinct quote rows with the number of times each was stored.

    Copies agree in every column, so grouping by all columns equals grouping by
    the copy key, and keeps every column a grouping key (no per-row buffers).
    """
    return quotes.groupBy(*quotes.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes without the copies that replayed loads stored; nothing else is removed."""
    return distinct_quotes(quotes).select(*quotes.columns)


def replayed_snapshots(quotes: DataFrame) -> DataFrame:
    """Snapshots in which some row was stored more than once."""
    copies = quotes.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy("market", "price_timestamp")
            .agg(F.sum("copies").alias("stored_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("copies").alias("max_copies"))
            .where(F.col("max_copies") > 1))


def quote_quality_report(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily counts of repeats, missing and non-positive prices, missing stock and unknown keys."""
    known = catalog.select("item_key").distinct().withColumn("_known", F.lit(True))
    rows = _copies(quotes).join(known, "item_key", "left")
    return (rows.groupBy("market", "period")
            .agg(F.sum("copies").alias("stored_rows"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.count(F.when(F.col("price").isNull(), 1)).alias("null_prices"),
                 F.count(F.when(F.col("price") <= 0, 1)).alias("nonpositive_prices"),
                 F.count(F.when(F.col("market_cup").isNull(), 1)).alias("null_stock"),
                 F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_keys"),
                 F.count_distinct("item_key").alias("items")))


def crawl_gaps(quotes: DataFrame) -> DataFrame:
    """20-minute rounds, from the first day's midnight to the last day's 23:40, that a market
    did not cover with any snapshot."""
    per_market = quotes.groupBy("market").agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    everywhere = Window.partitionBy()  # one row per market: a handful of rows
    per_market = (per_market
                  .withColumn("_lo", F.min("_lo").over(everywhere))
                  .withColumn("_hi", F.max("_hi").over(everywhere)))
    slots = per_market.select(
        "market",
        F.explode(F.sequence(F.col("_lo").cast("timestamp"),
                             F.date_add("_hi", 1).cast("timestamp") - F.expr("INTERVAL 20 MINUTES"),
                             F.expr("INTERVAL 20 MINUTES"))).alias("slot_start"))
    covered = quotes.select("market", crawl_slot(F.col("price_timestamp")).alias("slot_start")).distinct()
    return slots.join(covered, ["market", "slot_start"], "left_anti")


def item_first_seen(quotes: DataFrame) -> DataFrame:
    """First and last quote time of each key, the first market, and its market and day counts.

    Rows are first reduced to one per key, market and day (combined on the map
    side), so the distinct counts per key run over that small table.
    """
    per_day = (quotes.groupBy("item_key", "market", "period")
               .agg(F.min("price_timestamp").alias("_first_ts"), F.max("price_timestamp").alias("_last_ts")))
    return (per_day.groupBy("item_key")
            .agg(F.min("_first_ts").alias("first_seen"),
                 F.min(F.struct("_first_ts", "market")).alias("_first"),
                 F.max("_last_ts").alias("last_seen"),
                 F.count_distinct("market").alias("markets"),
                 F.count_distinct("period").alias("days"))
            .select("item_key", "first_seen", F.col("_first.market").alias("first_market"),
                    "last_seen", "markets", "days"))


def unknown_quote_keys(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quoted keys the catalog lacks, per market, with their distinct rows and time span."""
    known = catalog.select("item_key").distinct()
    return (distinct_quotes(quotes, "item_key").join(known, "item_key", "left_anti")
            .groupBy("market", "item_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("price_timestamp").alias("first_seen"),
                 F.max("price_timestamp").alias("last_seen")))


def stale_catalog_items(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Catalog keys that no quote uses any more."""
    quoted = quotes.select("item_key").distinct()
    return (catalog.join(quoted, "item_key", "left_anti")
            .groupBy("item_key").agg(F.max("name").alias("name"), F.max("quality").alias("quality")))


def catalog_distinct(catalog: DataFrame) -> DataFrame:
    """One row per key: the non-null flag when a copy has one (true wins), and the copy count."""
    return (catalog.groupBy("item_key")
            .agg(F.max("name").alias("name"), F.max("quality").alias("quality"),
                 F.bool_or("stattrack").alias("stattrack"), F.count(F.lit(1)).alias("copies")))


def catalog_key_audit(catalog: DataFrame) -> DataFrame:
    """Each distinct catalog row with the key its own name, wear and flag hash to."""
    rows = catalog.dropDuplicates()
    expected = item_key(F.col("name"), F.col("quality"), F.col("stattrack"))
    return rows.select("item_key", "name", "quality", "stattrack", expected.alias("expected_key"),
                       (expected == F.col("item_key")).alias("matches"))


def compat_key_map(catalog: DataFrame) -> DataFrame:
    """Each historical key with the key the normalised ingest gives the same item."""
    per_key = (catalog.groupBy("item_key")
               .agg(F.max("name").alias("name"), F.max("quality").alias("quality"),
                    F.bool_or(F.coalesce(F.col("stattrack"), F.lit(False))).alias("_flag")))
    name = squeeze(drop_stattrak(F.col("name")))
    flag = any_true(has_stattrak(F.col("name")), F.col("_flag"))
    default_key = item_key(name, F.col("quality"), flag)
    return per_key.select("item_key", default_key.alias("default_key"),
                          (default_key != F.col("item_key")).alias("changed"))


def crawl_page_inventory(raw_pages: DataFrame) -> DataFrame:
    """Pages, landed rows, page range and landing times of every crawl."""
    return (raw_pages.groupBy("market", "crawl_ts")
            .agg(F.count_distinct("page_no").alias("pages"), F.count(F.lit(1)).alias("landed_rows"),
                 F.min("page_no").alias("first_page"), F.max("page_no").alias("last_page"),
                 F.min("landed_ts").alias("first_landed"), F.max("landed_ts").alias("last_landed")))




def landing_delay_daily(raw_pages: DataFrame) -> DataFrame:
    """How late landed pages arrive, per market and crawl day: pages (each landed page
    once, at its first landing), the smallest, mean and largest delay from crawl to landing
    in seconds, and the pages that landed after their crawl day had ended, which a daily
    close run at midnight would miss."""
    first = (raw_pages.groupBy("market", "crawl_ts", "page_no").agg(F.min("landed_ts").alias("landed_ts")))
    delay = F.unix_micros("landed_ts") - F.unix_micros("crawl_ts")
    return (first.withColumn("_delay", delay / 1e6)
            .groupBy("market", F.to_date("crawl_ts").alias("period"))
            .agg(F.count(F.lit(1)).alias("pages"), F.min("_delay").alias("min_delay_s"),
                 F.avg("_delay").alias("avg_delay_s"), F.max("_delay").alias("max_delay_s"),
                 F.count(F.when(F.to_date("landed_ts") > F.to_date("crawl_ts"), 1)).alias("landed_next_day")))
