"""Read-only reports over the quote history, the catalog, the pair log and landed pages.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
input tables as ``<table>.parquet``, and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import audit, history, levels, metrics, pairs, quotes, rates
from pricelens.sources import tables


def daily_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_avg_price(tables.quotes(spark, tables_dir))


def daily_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_volatility(tables.quotes(spark, tables_dir))


def units_sold_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quotes.units_sold(tables.quotes(spark, tables_dir), include_closing_stock=True)


def net_units_sold_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (quotes.units_sold(tables.quotes(spark, tables_dir), include_closing_stock=False)
            .drop("closing_stock"))


def stock_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quotes.stock_changes(tables.quotes(spark, tables_dir))


def snapshot_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quotes.snapshot_listing_counts(tables.quotes(spark, tables_dir))


def snapshot_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quotes.snapshot_price_range(tables.quotes(spark, tables_dir))


def log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quotes.log_returns(tables.quotes(spark, tables_dir))


def hourly_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_price_bars(tables.quotes(spark, tables_dir))


def day_over_day_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.day_over_day_price_change(tables.quotes(spark, tables_dir))


def daily_price_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_price_pivot(tables.quotes(spark, tables_dir))


def best_spread_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.best_spread_daily(tables.quotes(spark, tables_dir))


def market_overlap_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.market_overlap_daily(tables.quotes(spark, tables_dir))


def approx_distinct_items_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_distinct_items_daily(tables.quotes(spark, tables_dir))


def approx_price_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_price_quantiles_daily(tables.quotes(spark, tables_dir))


def market_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.market_daily_summary(tables.quotes(spark, tables_dir))


def daily_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily history of every day, without writing it anywhere."""
    return history.daily_history(tables.quotes(spark, tables_dir), tables.catalog(spark, tables_dir))


def weapon_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.weapon_daily_summary(daily_history_report(spark, tables_dir))


def dedupe_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.dedupe_quotes(tables.quotes(spark, tables_dir))


def replayed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.replayed_snapshots(tables.quotes(spark, tables_dir))


def quote_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.quote_quality_report(tables.quotes(spark, tables_dir), tables.catalog(spark, tables_dir))


def crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.crawl_gaps(tables.quotes(spark, tables_dir))


def item_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.item_first_seen(tables.quotes(spark, tables_dir))


def unknown_quote_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unknown_quote_keys(tables.quotes(spark, tables_dir), tables.catalog(spark, tables_dir))


def stale_catalog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.stale_catalog_items(tables.catalog(spark, tables_dir), tables.quotes(spark, tables_dir))


def catalog_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.catalog_distinct(tables.catalog(spark, tables_dir))


def catalog_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.catalog_key_audit(tables.catalog(spark, tables_dir))


def compat_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.compat_key_map(tables.catalog(spark, tables_dir))


def crawl_page_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.crawl_page_inventory(tables.raw_pages(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return pairs.latest_snapshot(tables.quotes(spark, tables_dir), as_of)


def latest_price_gaps(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return pairs.latest_price_gaps(tables.quotes(spark, tables_dir), as_of)


def two_market_gap(spark: SparkSession, tables_dir: str, m1: str = "csgomarket",
                   m2: str = "skinbaron", as_of=None) -> DataFrame:
    return pairs.two_market_gap(tables.quotes(spark, tables_dir), m1, m2, as_of)


def cheapest_market_latest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return pairs.cheapest_market_latest(tables.quotes(spark, tables_dir), as_of)


def crawl_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.round_price_gaps(tables.quotes(spark, tables_dir))


def pair_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.pair_participation(tables.pair_log(spark, tables_dir), tables.quotes(spark, tables_dir))


def top_price_gaps(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return pairs.top_price_gaps(tables.pair_log(spark, tables_dir), k)


def pair_log_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.pair_log_daily_summary(tables.pair_log(spark, tables_dir))


def exchange_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.exchange_rates(tables.rate_pages(spark, tables_dir))


def fx_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.fx_rate_daily(rates.exchange_rates(tables.rate_pages(spark, tables_dir)))


def round_best_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.round_best_prices(tables.quotes(spark, tables_dir))


def landing_delay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.landing_delay_daily(tables.raw_pages(spark, tables_dir))


def gap_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairs.gap_persistence(tables.pair_log(spark, tables_dir))


def snapshot_freshness(spark: SparkSession, tables_dir: str, as_of=None, max_age_minutes: int = 60) -> DataFrame:
    return pairs.snapshot_freshness(tables.quotes(spark, tables_dir), as_of, max_age_minutes)


def gap_backtest(spark: SparkSession, tables_dir: str, hold_minutes: int = 24 * 60) -> DataFrame:
    return levels.gap_backtest(tables.quotes(spark, tables_dir), hold_minutes)


def currency_slips(spark: SparkSession, tables_dir: str, factor: float = 5) -> DataFrame:
    return levels.currency_slips(tables.quotes(spark, tables_dir), factor)


def market_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.market_price_index(tables.quotes(spark, tables_dir))
