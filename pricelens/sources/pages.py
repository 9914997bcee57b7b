"""Landed page files: one file per fetched page, laid out as
``<root>/market=<market>/crawl=<crawl time in epoch microseconds>/page-<n>.<html|json>``.

The crawler lands every page body as it arrives; the file's modification time
is its landing time.  Reading them gives the ``raw_pages`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LAYOUT = r"/market=([^/]+)/crawl=([0-9]+)/page-([0-9]+)\.[A-Za-z]+$"


def page_file_path(root: str, market: str, crawl_micros: int, page_no: int, ext: str) -> str:
    return f"{root.rstrip('/')}/market={market}/crawl={crawl_micros}/page-{page_no}.{ext}"


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """All landed page files under ``root`` as ``raw_pages`` rows (whole file per row)."""
    files = (spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
             .load(root))
    path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(path, _LAYOUT, 1).alias("market"),
        F.timestamp_micros(F.regexp_extract(path, _LAYOUT, 2).cast("bigint")).alias("crawl_ts"),
        F.regexp_extract(path, _LAYOUT, 3).cast("int").alias("page_no"),
        F.col("_metadata.file_modification_time").alias("landed_ts"),
        F.col("value").alias("payload"),
    ).where(F.col("market") != "")
