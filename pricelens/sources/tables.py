"""Read the input tables of a table folder with declared schemas.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens import schemas
from pricelens.session import pin_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root`` with its declared schema."""
    pin_utc(spark)
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog")


def pair_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pair_log")


def raw_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_pages")


def rate_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_pages")


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every input table of folder ``root`` as a temporary view for ad-hoc SQL
    (``spark.sql("SELECT ... FROM quotes")``); returns the view names."""
    names = []
    for name in schemas.TABLE_SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(name)
        names.append(name)
    return names
