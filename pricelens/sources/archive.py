"""The cold Parquet archive: quotes by ``period`` and ``market``, the pair log by ``period``,
and one catalog snapshot.

Day-level replacement writes straight into the day's partition folder with an
overwrite, so the day is replaced as a whole (markets that no longer have rows
disappear, and an empty source day leaves the day empty) while every other day
is untouched.  Ranges are written in one partitioned write with dynamic
partition overwrite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.sources.store import for_partitioned_write, read_or_empty



def day_bounds(day: dt.date):
    """Half-open range of one day: midnight to the next midnight (UTC session time)."""
    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


def in_days(ts_col: str, start: dt.date, end: dt.date):
    """``start 00:00 <= ts < end + 1 day 00:00``; a row at 23:59:59.9997 stays in its day."""
    lo, _ = day_bounds(start)
    _, hi = day_bounds(end)
    return (F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi))


def partition_path(root: str, **values) -> str:
    return root + "".join(f"/{k}={v}" for k, v in values.items())


def write_quote_day(quotes_of_day: DataFrame, root: str, day: dt.date) -> None:
    """Replace day ``day`` of a quote archive with ``quotes_of_day`` (possibly empty)."""
    # Static overwrite: the whole day folder is replaced, even by no rows at all.
    (for_partitioned_write(quotes_of_day.drop("period"), "market").write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("market").parquet(partition_path(root, period=day.isoformat())))


def write_quote_range(quotes: DataFrame, root: str) -> None:
    """Replace the ``(period, market)`` partitions that ``quotes`` has rows for, in one write."""
    (for_partitioned_write(quotes, "period", "market").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period", "market").parquet(root))


def clear_partition(spark: SparkSession, root: str, schema, **values) -> None:
    """Leave one partition present but empty, by overwriting it with no rows."""
    fixed = set(values)
    cols = [f for f in schema.fieldNames() if f not in fixed]
    spark.createDataFrame([], schema).select(*cols).write.mode("overwrite") \
        .parquet(partition_path(root, **values))


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, root, schemas.QUOTES).select(*schemas.QUOTE_COLUMNS)


def scan_quotes(spark: SparkSession, root: str, market: str, start: dt.date, end: dt.date) -> DataFrame:
    """Archived quotes of one market over days ``start`` to ``end``; only their partitions are read."""
    return (read_quotes(spark, root)
            .where((F.col("market") == market) & F.col("period").between(F.lit(start), F.lit(end))))


def write_pair_day(pairs_of_day: DataFrame, root: str, day: dt.date) -> None:
    """Replace day ``day`` of a pair-log archive."""
    pairs_of_day.drop("period").write.mode("overwrite").parquet(partition_path(root, period=day.isoformat()))


def write_catalog_snapshot(catalog: DataFrame, path: str) -> None:
    """Replace the archived catalog snapshot as a whole."""
    catalog.write.mode("overwrite").parquet(path)


def scan_pairs(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Archived pair-log rows of days ``start`` to ``end``; only their partitions are read."""
    return (read_or_empty(spark, root, schemas.ARCHIVED_PAIRS)
            .where(F.col("period").between(F.lit(start), F.lit(end)))
            .select("period", *schemas.PAIR_COLUMNS))


def read_catalog_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The archived catalog snapshot."""
    return read_or_empty(spark, path, schemas.CATALOG)
