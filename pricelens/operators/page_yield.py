"""How many listings each crawl's pages yield, and crawls that yield far fewer than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators import extract

CRAWL = ["market", "crawl_ts"]
DAY_MICROS = 24 * 3600 * 1_000_000


def element_outcomes(pages: DataFrame) -> DataFrame:
    """``market, crawl_ts, page_no, position, accepted`` of every listing element; ``position`` is null for a refused page.

    Every lisskins card counts, also those that a later card of the same item replaces.  Whether an exchange rate
    has landed makes no difference.  Pages landed twice count once.
    """
    elements = extract.html_elements(pages).checkpoint(eager=True)
    objects = extract.json_elements(pages).checkpoint(eager=True)
    # Prices aren't looked at here, so any rate will do.
    rates = (pages.where(F.col("market") == "tradeit").select("crawl_ts").distinct()
             .select("crawl_ts", F.lit("RUB").alias("currency"), F.lit(1.0).alias("rate")))
    outcomes = [extract.html_page_rejects(elements), extract.json_page_rejects(objects)]
    outcomes = [df.select(*extract.ELEMENT_KEY, F.lit(False).alias("accepted")) for df in outcomes]
    for listings, rejects in (extract.csgomarket_listings(elements), extract.lisskins_cards(elements),
                              extract.skinbaron_listings(objects), extract.tradeit_listings(objects, rates)):
        outcomes += [listings.select(*extract.ELEMENT_KEY, F.lit(True).alias("accepted")),
                     rejects.select(*extract.ELEMENT_KEY, F.lit(False).alias("accepted"))]
    every = outcomes[0]
    for df in outcomes[1:]:
        every = every.unionByName(df)
    return every.distinct()


def crawl_yields(pages: DataFrame) -> DataFrame:
    """Pages, listings and refusals of each crawl, with ``per_page``, its listings a page."""
    refused_page = F.col("position").isNull()
    counts = element_outcomes(pages).groupBy(*CRAWL).agg(
        F.count_if(refused_page).alias("refused_pages"), F.count_if("accepted").alias("listings"),
        F.count_if(~refused_page & ~F.col("accepted")).alias("refused_listings"))
    landed = pages.select(*CRAWL, "page_no").distinct().groupBy(*CRAWL).agg(F.count("*").alias("pages"))
    counted = landed.join(counts, CRAWL, "left").na.fill(0, ["refused_pages", "listings", "refused_listings"])
    return counted.select(*CRAWL, "pages", "refused_pages", "listings", "refused_listings",
                          (F.col("listings") / F.col("pages")).alias("per_page"))


def layout_changes(yields: DataFrame, part: float = 0.5) -> DataFrame:
    """Add ``usual``, the median yield of the market's crawls in the 24 hours before, and ``suspect``: less than ``part`` of it.

    Without an earlier crawl in that time ``usual`` is null and nothing is suspect.
    """
    # A row per crawl, some 26,000 a year for each market, so one task can hold a market.
    day_before = Window.partitionBy("market").orderBy(F.unix_micros("crawl_ts")).rangeBetween(-DAY_MICROS, -1)
    known = yields.withColumn("usual", F.percentile("per_page", F.lit(0.5)).over(day_before))
    return known.withColumn("suspect", F.coalesce(F.col("per_page") < part * F.col("usual"), F.lit(False)))
