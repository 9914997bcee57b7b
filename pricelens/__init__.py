"""pricelens: cross-marketplace price analytics on Spark.

Landed listing pages become a normalised quote history and an item catalog;
the quote history feeds price-gap logs between marketplaces, a partitioned
Parquet archive, and daily per-item metrics (average price, volatility and
estimated units sold).  Every job is a plain function from DataFrames to
DataFrames, with reading and writing kept at the edges.
"""

__all__ = ["schemas"]
