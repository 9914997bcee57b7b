"""Moving stored tables from historical item keys to the normalised ones.

Old loaders gave one item several keys.  Quotes, pair log and catalog are written anew with the one key
that today's ingest gives the item, into a folder of their own; one small record written last makes all three
current together.  A run that stops before leaves the old tables in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.functions.text import any_true, drop_stattrak, has_stattrak, squeeze
from pricelens.operators.audit import compat_key_map
from pricelens.session import new_run_dir
from pricelens.sources import tables
from pricelens.sources.store import Store, for_partitioned_write, read_or_empty, stage

VERSION = "version long, root string"


def current_tables(spark: SparkSession, root: str) -> Store | None:
    """The store that the last finished migration under ``root`` wrote, if there is one."""
    newest = read_or_empty(spark, f"{root}/versions", spark.createDataFrame([], VERSION).schema).orderBy(F.desc("version")).first()
    return Store(newest["root"]) if newest else None


def normalised_catalog(catalog: DataFrame, key_map: DataFrame) -> DataFrame:
    """One row per new key, with the name, grade and flag that the key hashes."""
    name = F.col("name")
    items = catalog.join(key_map, "item_key").select(
        F.col("default_key").alias("item_key"), squeeze(drop_stattrak(name)).alias("name"), "quality",
        any_true(has_stattrak(name), F.col("stattrack")).alias("stattrack"))
    # A null flag of one copy and a true one of another are the same item.
    return items.groupBy("item_key").agg(F.max("name").alias("name"), F.max("quality").alias("quality"),
                                         F.bool_or("stattrack").alias("stattrack"))


def with_new_keys(rows: DataFrame, key_map: DataFrame) -> DataFrame:
    """The same rows and columns with new keys; a key that the map lacks stays."""
    return (rows.join(key_map.select("item_key", "default_key"), "item_key", "left")
            .withColumn("item_key", F.coalesce("default_key", "item_key")).select(*rows.columns))


def migrate_tables(quotes: DataFrame, catalog: DataFrame, pair_log: DataFrame, root: str) -> Store:
    """Write the three tables with new keys under ``root`` and make them current; returns their store."""
    spark = quotes.sparkSession
    version = read_or_empty(spark, f"{root}/versions", spark.createDataFrame([], VERSION).schema).count() + 1
    target = Store(new_run_dir(spark, "keys"))
    # A written map is a plain table to the planner: small, it is broadcast; else a hot key's rows are split.
    key_map = stage(compat_key_map(catalog), target.staging("key-map"))
    normalised_catalog(catalog, key_map).write.parquet(target.catalog)
    for_partitioned_write(with_new_keys(quotes, key_map), "period", "market").write.partitionBy("period", "market").parquet(target.quotes)
    pairs = with_new_keys(pair_log, key_map).withColumn("period", F.to_date("price_timestamp"))
    for_partitioned_write(pairs, "period").write.partitionBy("period").parquet(target.pair_log)
    spark.createDataFrame([(version, target.root)], VERSION).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return target


def migrate_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All quotes with the keys that today's ingest gives their items."""
    root = new_run_dir(spark, "migration")
    migrate_tables(tables.quotes(spark, tables_dir), tables.catalog(spark, tables_dir), tables.pair_log(spark, tables_dir), root)
    return read_or_empty(spark, current_tables(spark, root).quotes, schemas.QUOTES).select(*schemas.QUOTE_COLUMNS)
