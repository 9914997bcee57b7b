"""Exact search for the largest inner products with a KD-tree in every shard.

The rows are dealt into shards.  Each has a tree of median splits whose nodes know the tight box
around their vectors; a query visits boxes in the order of the largest product they allow and stops
when that is below its worst kept one.  The worst kept score of the first shard is handed on
to the others, so most of what they hold is never compared or returned.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import partitions, prepare, stage
from pricelens.llm.vectors import in_tiles, matrix, nearest_candidates

LEAF = 512
SHARD_ROWS = 65_536


class Tree:
    """Nodes in one list; a leaf has the places of its vectors, another node its two children."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.nodes = vectors, []
        if len(vectors):
            self.add(np.arange(len(vectors)))

    def add(self, places: np.ndarray) -> int:
        own = self.vectors[places]
        low, high = own.min(0), own.max(0)
        number = len(self.nodes)
        self.nodes.append([low, high, places, None])
        axis = int((high.astype(float) - low).argmax())
        if len(places) > LEAF and low[axis] < high[axis]:
            order = places[np.argsort(own[:, axis], kind="stable")]
            half = len(order) // 2
            self.nodes[number][3] = (self.add(order[:half]), self.add(order[half:]))
        return number

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, k: int, least: int | None) -> list[tuple[int, int]]:
        """The ``k`` best of (score, -id), those below ``least`` left out."""
        bound = lambda n: int(np.maximum(query * self.nodes[n][0], query * self.nodes[n][1]).sum())
        queue, best = [(-bound(0), 0)] if self.nodes else [], []
        while queue:
            most, number = heapq.heappop(queue)
            limit = best[0][0] if len(best) == k else None
            limit = least if limit is None or least is not None and least > limit else limit
            if limit is not None and -most < limit:
                break
            _, _, places, children = self.nodes[number]
            if children:
                for child in children:
                    heapq.heappush(queue, (-bound(child), child))
                continue
            scores = self.vectors[places] @ query
            good = ids[places] != own
            if limit is not None:
                good &= scores >= limit
            for found in zip(scores[good].tolist(), (-ids[places][good]).tolist(), strict=True):
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return best


def search_exactly(data: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows with the largest inner product.

    Both tables have ``id`` and ``vector``, an array of integers without nulls.  Equal scores go to the
    smaller id.  A query doesn't find rows of its own id, nor vectors of another length; equal
    rows count once, and null ids take no part.  With fewer rows than ``k`` all are returned.
    """
    spark = data.sparkSession
    prepare(spark)
    data = nearest_candidates(data.where("id is not null").select("id", "vector"), k + 1)
    shards = max(partitions(spark), -(-data.count() // SHARD_ROWS))
    data = data.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    queries = queries.where("id is not null").select("id", "vector", F.size("vector").alias("size")).distinct()

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids = held.column("id").to_numpy()
        tree, rows = Tree(matrix(held.column("vector"), np.int64)), []
        for query, own, least in zip(matrix(asked.column("vector"), np.int64), asked.column("id").to_pylist(),
                                     asked.column("least").to_pylist(), strict=True):
            rows += [(own, -i, score) for score, i in tree.search(query, ids, own, k, least)]
        return pa.table({n: pa.array([r[c] for r in rows], pa.int64()) for c, n in enumerate(("query_id", "vec_id", "score"))})

    def search(shard: DataFrame, asked: DataFrame) -> DataFrame:
        left, right = in_tiles(shard, asked, ["size", "shard"], SHARD_ROWS, 4096)
        return left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = stage(search(data.where("shard = 0"), queries.select("*", F.lit(0).alias("shard"), F.lit(None).cast("long").alias("least"))), "first")
    least = first.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("least"), F.count("*").alias("n"))
    handed = queries.join(least.select("id", F.when(F.col("n") >= k, F.col("least")).alias("least")), "id", "left")
    rest = search(data.where("shard > 0"), handed.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(max(1, shards - 1))))))
    return first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
