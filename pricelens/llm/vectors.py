"""What the two vector searches share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN = 8


def finite(vector: Column) -> Column:
    """True for a vector with components, none of them null, infinite or not a number."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def nearest_candidates(rows: DataFrame, keep: int) -> DataFrame:
    """Rows ``id, vector`` without those that can't be among the ``keep - 1`` nearest of any query.

    Equal vectors are equally near and the smaller id wins, so of each vector the ``keep`` smallest
    ids are enough.  They are found level by level, so a vector that a third of all rows share never
    meets in one task.  Equal rows count once.
    """
    rows = rows.distinct()
    vector = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), F.col("vector")).alias("h2")]
    most = rows.select(*vector).groupBy("h1", "h2").count().agg(F.max("count")).first()[0] or 0
    if most <= keep:
        return rows
    parts = 1
    while most > parts * FAN * keep:
        parts *= FAN
    rows = rows.select("*", *vector)
    while parts:
        group = Window.partitionBy("h1", "h2", F.pmod(F.xxhash64("id"), F.lit(parts))).orderBy("id")
        rows = rows.withColumn("place", F.row_number().over(group)).where(F.col("place") <= keep).drop("place")
        parts //= FAN
    return rows.drop("h1", "h2")


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """A column of vectors of the same length as a matrix."""
    rows = column.combine_chunks()
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return values.reshape(len(rows), -1) if len(rows) else np.empty((0, 0), kind)


def in_tiles(data: DataFrame, queries: DataFrame, key: list[str], data_rows: int, query_rows: int) -> tuple:
    """Both sides grouped by ``key`` and tile, so that each data row meets each query of its key once.

    A key's rows are cut into tiles of about ``data_rows`` and ``query_rows``, whatever its size.
    """
    # New column identities on one side, as both often come from the same table.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    tiles = lambda df, rows, name: df.groupBy(*key).agg(F.ceil(F.count("*") / rows).cast("int").alias(name))
    sizes = tiles(data, data_rows, "across").join(tiles(queries, query_rows, "down"), key)
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = queries.join(sizes, key).withColumn("x", every("across")).withColumn("y", own("down"))
    right = data.join(sizes, key).withColumn("x", own("across")).withColumn("y", every("down"))
    left, right = (df.select(*[F.col(c).alias(c) for c in df.columns if c not in ("across", "down")]) for df in (left, right))
    return left.groupBy(*key, "x", "y"), right.groupBy(*key, "x", "y")
