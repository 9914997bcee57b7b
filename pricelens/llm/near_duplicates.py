"""Similarity join of documents on the Jaccard similarity of their word shingles.

MinHash bands find groups of texts that may be similar.  Inside a group the MinHash values of two
texts are compared a few at a time; a pair is dropped as soon as, by Bayes' rule, it hardly can
reach the threshold, and the shingles of the others are compared exactly.  Large groups are
compared tile by tile, so neither a task nor the result grows with the square of a group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import prepare, stage
from pricelens.llm.components import components

BANDS, ROWS = 24, 5
#: MinHash values compared before each decision.
STEP = 20
#: Texts on each side of a tile.
TILE = 100
CHUNK_BYTES = 1_000_000
U64 = np.uint64


@cache
def constants() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(11)
    odd = lambda n, kind: rng.integers(0, np.iinfo(kind).max, n, kind) | kind(1)
    word = np.zeros(256, bool)
    word[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = True
    return {"byte": odd(256, U64), "word": word, "place": odd(64, U64), "times": odd(BANDS * ROWS, np.uint32),
            "plus": odd(BANDS * ROWS, np.uint32)}


def mixed(x: np.ndarray) -> np.ndarray:
    for shift, times in ((32, 0xD6E8FEB86659FD93), (29, 0xD6E8FEB86659FD93)):
        x = (x ^ (x >> U64(shift))) * U64(times)
    return x ^ (x >> U64(32))


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """Sorted 32-bit hashes of each text's runs of ``words`` words.

    Words are runs of letters and digits in lower case.  A text of fewer words is one shingle; without
    a word it has none.
    """
    c, base = constants(), 0x9E3779B97F4A7C15
    data = np.frombuffer(b" ".join([*(t.lower().encode() for t in texts), b""]), np.uint8)
    if not data.size:
        return [np.empty(0, np.uint32) for _ in texts]
    is_word = np.concatenate([[False], c["word"][data], [False]])
    edge = np.flatnonzero(is_word[1:] != is_word[:-1])
    start, end = edge[::2], edge[1::2]
    power = lambda b: np.cumprod(np.concatenate([[U64(1)], np.full(len(data), U64(b))]), dtype=U64)
    total = np.concatenate([[U64(0)], np.cumsum(c["byte"][data] * power(base)[:-1], dtype=U64)])
    hashes = mixed((total[end] - total[start]) * power(pow(base, -1, 2**64))[start])
    ends = np.cumsum([len(t.lower().encode()) + 1 for t in texts])
    bounds = [0, *np.searchsorted(start, ends)]
    runs = np.zeros(max(0, len(hashes) - words + 1), U64)
    for k in range(words if len(runs) else 0):
        runs += hashes[k:k + len(runs)] * U64(int(base * (2 * k + 3)) % 2**64 | 1)
    runs = (mixed(runs) >> U64(32)).astype(np.uint32)
    out = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        if 0 < b - a < words:
            digest = hashlib.blake2b(hashes[a:b].tobytes(), digest_size=4).digest()
            out.append(np.frombuffer(digest, np.uint32))
        else:
            out.append(np.unique(runs[a:max(a, b - words + 1)]))
    return out


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """For each nonempty set the smallest value of each hash function."""
    c, values = constants(), np.concatenate(sets)
    first = np.cumsum([0, *(len(s) for s in sets[:-1])])
    return np.stack([np.minimum.reduceat(values * t + p, first) for t, p in zip(c["times"], c["plus"], strict=True)], 1)


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text its shingles, a hash that equal sets share, and a hash of each band."""
    row = TaskContext.get().partitionId() << 36  # the same when a lost task runs again
    for batch in batches:
        ids, texts, marks = (batch.column(i).to_pylist() for i in range(3))
        a = 0
        while a < len(texts):
            b, size = a, 0
            while b < len(texts) and (b == a or size < CHUNK_BYTES):
                size, b = size + len(texts[b] or ""), b + 1
            sets = shingle_sets([t or "" for t in texts[a:b]])
            same, bands = [None] * (b - a), [None] * (b - a)
            if full := [i for i, s in enumerate(sets) if len(s)]:
                values = minhashes([sets[i] for i in full]).reshape(len(full), BANDS, ROWS).astype(U64)
                keys = mixed((values * constants()["place"][:ROWS]).sum(2, dtype=U64) + constants()["place"][ROWS:ROWS + BANDS])
                for i, key in zip(full, keys.view(np.int64), strict=True):
                    same[i], bands[i] = int.from_bytes(hashlib.blake2b(sets[i].tobytes(), digest_size=8).digest(), "little", signed=True), key
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + b - a), pa.int64()), pa.array(ids[a:b], pa.int64()), pa.array(marks[a:b], pa.int64()),
                pa.array(same, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["row", "doc_id", "text_hash", "same", "shingles", "bands"])
            row, a = row + b - a, b


@cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The matches among ``compared`` MinHash values below which a pair is dropped.

    With every similarity equally likely beforehand, the chance of reaching the threshold after m
    matches of n is the upper tail of a Beta(m + 1, n - m + 1) distribution.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    for m in range(compared + 1):
        density = np.exp(m * np.log(grid) + (compared - m) * np.log1p(-grid)
                         + math.lgamma(compared + 2) - math.lgamma(m + 1) - math.lgamma(compared - m + 1))
        if density[grid >= threshold].sum() / 20_000 >= tolerance:
            return m
    return compared


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float, tolerance: float) -> np.ndarray:
    """Places of the pairs that reach the threshold: across two lists, or inside one if ``right`` is None."""
    a = minhashes(left)
    b = a if right is None else minhashes(right)
    i, j = np.triu_indices(len(a), 1) if right is None else np.indices((len(a), len(b))).reshape(2, -1)
    matched = np.zeros(len(i), np.int32)
    for k in range(0, a.shape[1], STEP):
        matched += (a[i, k:k + STEP] == b[j, k:k + STEP]).sum(1, dtype=np.int32)
        kept = matched >= least_matches(k + STEP, threshold, tolerance)
        i, j, matched = i[kept], j[kept], matched[kept]
    other = left if right is None else right
    exact = [(x, y) for x, y in zip(i.tolist(), j.tolist(), strict=True) if jaccard(left[x], other[y]) >= threshold]
    return np.array(exact, np.int64).reshape(-1, 2)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def join_similar(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """``doc_id, text_hash, class_id, n_links, first``, a row for each row of ``doc_id, text``.

    Texts whose five-word shingles have a Jaccard similarity of ``threshold`` or more are linked, and
    chains of links make a class.  ``class_id`` is the smallest id in the class, ``n_links`` the number
    of other rows linked with this one, and ``first`` is true for the one text of each class to keep.
    ``tolerance`` is the chance of reaching the threshold below which a pair isn't compared
    exactly.  Null texts and texts without a word are linked with nothing.
    """
    prepare(docs.sparkSession, 500)
    texts = stage(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        described, "row long, doc_id long, text_hash long, same long, shingles binary, bands array<long>"), "shingles")
    found = texts.where("same is not null")
    copies = found.groupBy("same").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    keys = found.select("same", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("same").alias("b"), F.max("same").alias("other")).where("b != other").drop("other")
    groups = stage(components(keys.join(shared, "key").select(F.col("same").alias("a"), "b")), "groups")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    members = (groups.withColumnRenamed("node", "same").join(sizes, "component").join(copies, "same")
               .join(texts.select("row", "shingles"), "row")
               .withColumn("block", F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int")))
    tiles = members.select("component", "same", "copies", "shingles", "block", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
            F.least(x, "block").alias("i"), F.greatest(x, "block").alias("j")))).alias("tile"))

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        i, j = key[1].as_py(), key[2].as_py()
        same, copies = (np.array(tile.column(c).to_pylist(), np.int64) for c in ("same", "copies"))
        sets = [np.frombuffer(s, np.uint32) for s in tile.column("shingles").to_pylist()]
        places = [np.flatnonzero(np.array(tile.column("block").to_pylist()) == b) for b in dict.fromkeys((i, j))]
        links, parent = np.zeros(len(same), np.int64), list(range(len(same)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        if all(map(len, places)):
            pairs = similar_pairs(*([sets[x] for x in p] for p in places), *[None] * (i == j), threshold, tolerance)
            for x, y in zip(places[0][pairs[:, 0]].tolist(), places[-1][pairs[:, 1]].tolist(), strict=True):
                links[x] += copies[y]
                links[y] += copies[x]
                parent[root(x)] = root(y)
        linked = np.flatnonzero(links)
        return pa.table({"a": same[linked], "b": same[[root(x) for x in linked.tolist()]].astype(np.int64), "links": links[linked]})

    found_links = stage(tiles.groupBy("component", "tile.i", "tile.j").applyInArrow(compare, "a long, b long, links long"), "links")
    classes = components(found_links.select("a", "b")).withColumnRenamed("node", "same")
    links = found_links.groupBy(F.col("a").alias("same")).agg(F.sum("links").alias("links"))
    known = (copies.join(classes, "same", "left").join(links, "same", "left")
             .select("same", "copies", F.coalesce("component", "same").alias("class"), F.coalesce("links", F.lit(0)).alias("links")))
    rows = stage(texts.select("row", "doc_id", "text_hash", "same").join(known, "same", "left"), "classes")
    firsts = rows.where("class is not null").groupBy("class").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.min("doc_id").alias("class_id"))
    return rows.join(firsts, "class", "left").select(
        "doc_id", "text_hash", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        (F.col("class").isNull() | F.struct("doc_id", "text_hash").eqNullSafe(F.col("one"))).alias("first"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class one text stays, once.

    Columns stay as they are. Texts without a word are no duplicates; rows that repeat id and text are.
    """
    first = join_similar(docs).where("first").select(F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_text")).distinct()
    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    kept = whole.join(first, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_text")), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("doc.*")
