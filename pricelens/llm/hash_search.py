"""Approximate search for the largest inner products by multiprobe hashing.

The vectors are dealt into tiles.  Each tile hashes its vectors by the cells in which a few random
projections fall.  How far the projections of a neighbour lie from those of a query is normally
distributed, so each cell has a known chance to hold it.  A query visits the cells of a tile in the
order of that chance until together they reach the wanted recall, and the vectors found in all tiles
are ranked by their exact products.  Where the visited cells hold too few, it visits the whole tile.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import hashed_sample, prepare, stage
from pricelens.llm.vectors import in_tiles, matrix, nearest_candidates

FUNCTIONS = 4
WIDTH = 2.0  # of a cell, for vectors of length 1
TILES = 16  # that the vectors are dealt into, or more where they would get too large
TILE_NUMBERS = 1 << 22  # components in a tile, at most
SAMPLE = 4096  # vectors that the distance of neighbours is measured on
BLOCK = 256  # queries compared at a time
RUN = 32  # products in a group whose largest one stands for them when the best are looked for


@lru_cache(maxsize=8)
def projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    return rng.normal(size=(size + 1, FUNCTIONS)), rng.random(FUNCTIONS)


def places(scaled: np.ndarray) -> np.ndarray:
    """Projections in cell widths, by function, of vectors no longer than 1.

    One more component makes all equally long, so the largest product is the nearest.
    """
    a, b = projections(scaled.shape[1])
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
    return np.column_stack([scaled, rest]) @ a / WIDTH + b


def visited(place: np.ndarray, cells: np.ndarray, distance: float, wanted: float) -> np.ndarray:
    """Which ``cells`` (rows) each query visits: the likeliest, until their chances reach ``wanted`` of all."""
    chance = np.ones((len(place), len(cells)))
    for f in range(FUNCTIONS):
        steps, which = np.unique(cells[:, f], return_inverse=True)
        edges = (np.stack([steps, steps + 1]) - place[:, f, None, None]) * (WIDTH / distance / math.sqrt(2))
        below = np.vectorize(math.erf, otypes=[float])(edges)
        chance *= (below[:, 1] - below[:, 0])[:, which]
    order = np.argsort(-chance, axis=1, kind="stable")
    ranked = np.take_along_axis(chance, order, 1)
    before = np.cumsum(ranked, 1) - ranked
    out = np.empty(chance.shape, bool)
    np.put_along_axis(out, order, before <= wanted * chance.sum(1, keepdims=True), 1)
    return out


def at_least(products: np.ndarray, k: int) -> np.ndarray:
    """A bound for each row that at least ``k`` of its products reach, and few more."""
    if products.shape[1] < k:
        return np.full(len(products), -np.inf, products.dtype)
    if products.shape[1] > 4 * k * RUN:
        # k groups whose largest product reaches the bound hold k such products.
        groups = products.shape[1] // RUN
        products = products[:, :groups * RUN].reshape(len(products), RUN, groups).max(1)
    return np.partition(products, -k, 1)[:, -k]


def neighbour_distance(sample: np.ndarray, longest: float, total: int, k: int) -> float:
    """The usual distance of the ``k``-th neighbour among ``total`` vectors, seen in a sample of them."""
    if len(sample) < 3:
        return 1.0
    asked = sample[:500] / np.linalg.norm(sample[:500], axis=1, keepdims=True)
    products = asked @ (sample / longest).T
    np.fill_diagonal(products, -np.inf)
    rank = min(len(sample) - 1, max(1, math.ceil(k * len(sample) / total)))
    return float(np.sqrt(np.maximum(2 - 2 * np.quantile(np.sort(products, 1)[:, -rank], 0.25), 1e-6)))


def nearest_in_tile(q: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int, longest: float,
                    distance: float, recall: float) -> tuple[list, list]:
    """Ids and exact products of the ``k`` nearest vectors found for each query among the vectors ``x`` of a tile."""
    held, asked = x / longest, q / np.linalg.norm(q, axis=1, keepdims=True)
    cells, cell = np.unique(np.floor(places(held)).astype(np.int64), axis=0, return_inverse=True)
    order = np.argsort(cell.ravel(), kind="stable")
    x, ids, held = x[order], ids[order], held[order].astype(np.float32)
    ends = np.cumsum(np.bincount(cell.ravel(), minlength=len(cells)))
    at, asked = places(asked), asked.astype(np.float32)
    by_id = np.argsort(ids, kind="stable")
    found_ids, found_scores = [], []
    for start in range(0, len(q), BLOCK):
        block = slice(start, start + BLOCK)
        visits = visited(at[block], cells, distance, recall)
        rough = np.full((len(visits), len(x)), -np.inf, np.float32)
        for c, end in enumerate(ends):
            rows, first = np.flatnonzero(visits[:, c]), ends[c - 1] if c else 0
            rough[rows, first:end] = asked[block][rows] @ held[first:end].T
        low, high = (np.searchsorted(ids, own[block], side, sorter=by_id) for side in ("left", "right"))
        for i in np.flatnonzero(high > low):
            rough[i, by_id[low[i]:high[i]]] = -np.inf
        bound = at_least(rough, k)
        few = np.flatnonzero(bound == -np.inf)
        for i in few:
            rough[i] = held @ asked[start + i]
            rough[i, by_id[low[i]:high[i]]] = -np.inf
        bound[few] = at_least(rough[few], k)
        # Rough products are off by less than this, so the nearest are among those kept.
        bound = np.maximum(bound - 1e-5, -2).astype(np.float32)  # none is below -1, but for those left out
        kept, which = np.divmod(np.flatnonzero(rough >= bound[:, None]), len(x))
        for i, near in enumerate(np.split(which, np.searchsorted(kept, np.arange(1, len(rough))))):
            exact = (x[near] * q[start + i]).sum(1)
            best = np.lexsort((ids[near], -exact))[:k]
            found_ids.append(ids[near][best])
            found_scores.append(exact[best])
    return found_ids, found_scores


def search_by_hashing(data: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95) -> DataFrame:
    """``query_id, rank, vec_id, score``: about ``recall`` of the ``k`` largest inner products of each query.

    Both tables have ``id`` and ``vector``, an array of finite numbers that aren't all zero.  Scores are exact, and equal
    ones go to the smaller id.  A query doesn't find rows of its own id, nor vectors of another length; equal rows count
    once, and null ids take no part.  Where there are fewer than ``k`` candidates, all of them are returned.
    """
    prepare(data.sparkSession)
    data = nearest_candidates(data.where("id is not null").select("id", "vector"), k + 1)
    queries = queries.where("id is not null").select("id", "vector").distinct()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    # One length of vectors is usual; the others are searched with its distance.
    known = data.groupBy(F.size("vector").alias("size")).agg(F.max(norm).alias("longest"), F.count("*").alias("n")).orderBy(F.desc("n"), "size").collect()
    if not known:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total, longest = known[0]["n"], max(r["longest"] for r in known)
    sample = hashed_sample(data.where(F.size("vector") == known[0]["size"]), F.col("id"), SAMPLE, total).orderBy("id").collect()
    distance = neighbour_distance(np.array([r["vector"] for r in sample], float).reshape(len(sample), -1), longest, total, k)

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        own, ids = asked.column("id").to_numpy(), held.column("id").to_numpy()
        found = nearest_in_tile(matrix(asked.column("vector"), float), own, matrix(held.column("vector"), float), ids,
                                k, longest, distance, recall) if len(own) and len(ids) else ([], [])
        return pa.table({"query_id": own[:len(found[0])], "ids": pa.array(found[0], pa.list_(pa.int64())),
                         "scores": pa.array(found[1], pa.list_(pa.float64()))})

    most = max(1, TILE_NUMBERS // max(r["size"] for r in known))
    by_size = lambda df: df.withColumn("key", F.size("vector"))
    left, right = in_tiles(by_size(data), by_size(queries), ["key"], min(most, max(4096, math.ceil(total / TILES))), most)
    found = left.cogroup(right).applyInArrow(compare, "query_id long, ids array<long>, scores array<double>")
    pairs = F.zip_with("ids", "scores", lambda i, s: F.struct((-s).alias("away"), i.alias("vec_id")))
    # A vector lies in one tile, and each tile gives a query at most k.
    best = F.slice(F.sort_array(F.flatten(F.collect_list(pairs))), 1, k)
    best = stage(found.groupBy("query_id").agg(best.alias("best")), "neighbours")
    return best.select("query_id", F.posexplode("best").alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", (-F.col("one.away")).alias("score"))
