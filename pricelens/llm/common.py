"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import new_run_dir, ship_package


def prepare(spark: SparkSession, batch_rows: int = 1000) -> None:
    """Make the package importable on executors and bound the rows of an Arrow batch, so
    that long texts keep the memory of Python workers flat."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))


def stage(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a table under the shared run folder and read it back: work done so far is not
    repeated, and a lost executor costs only its own tasks."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept out of training (false for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def hashed_sample(df: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """About ``rows`` of ``total`` rows, chosen by a hash of ``key``: the same ones in every run."""
    share = min(1.0, rows / max(total, 1))
    # Millionths by the low digits of the hash, and steps within them by its high bits: no share is too small.
    place = F.pmod(F.xxhash64(key), F.lit(10**6)) * 10**12 + F.pmod(F.shiftright(F.xxhash64(key), 20), F.lit(10**12))
    return df.where(place < int(share * 10**18))
