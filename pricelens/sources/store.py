"""The folder layout of the tables a pipeline writes, and tolerant readers for it.

Every table is Parquet.  Quotes, rejects and the history are partitioned by
``period`` and ``market``; the pair log by ``period``.  Overwrites use dynamic
partition overwrite, so a job replaces only the partitions it writes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.session import pin_utc


@dataclass(frozen=True)
class Store:
    """Paths of the tables one pipeline maintains under ``root``."""
    root: str

    @property
    def quotes(self) -> str:
        return f"{self.root}/quotes"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def loaded_pages(self) -> str:
        return f"{self.root}/loaded_pages"

    @property
    def waiting_pages(self) -> str:
        return f"{self.root}/waiting_pages"

    @property
    def paired_snapshots(self) -> str:
        return f"{self.root}/paired_snapshots"

    @property
    def landed_pages(self) -> str:
        return f"{self.root}/landed_pages"

    @property
    def pair_log(self) -> str:
        return f"{self.root}/pair_log"

    @property
    def summaries(self) -> str:
        return f"{self.root}/summaries"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    def staging(self, label: str) -> str:
        """A fresh folder for intermediate results of one run."""
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty one with ``schema`` when nothing was written yet."""
    pin_utc(spark)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def days_of(df: DataFrame, ts_col: str) -> list:
    """The distinct days of a timestamp column: a short list (the days a run or micro-batch
    covers), used to name the partitions a job reads."""
    return sorted(r[0] for r in df.select(F.to_date(ts_col)).distinct().collect())


def only_days(df: DataFrame, days: list) -> DataFrame:
    """Rows of the listed ``period`` partitions; the filter prunes partitions at the scan."""
    return df.where(F.col("period").isin(days)) if days else df.where(F.lit(False))


def for_partitioned_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write, in tasks of a
    reasonable size: the rebalance hint lets adaptive execution split a partition that is
    too large (a busy day and market) over several tasks and merge small ones, so neither
    one huge task nor a flood of tiny files results."""
    return df.hint("rebalance", *partition_cols)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written rows.

    Materialising here cuts the lineage: later steps read files in shared
    storage instead of recomputing (and re-parsing) from the source, and a lost
    executor costs only the tasks of the current step.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
