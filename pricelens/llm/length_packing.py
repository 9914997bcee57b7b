"""Packing documents into training sequences by the counts of their lengths.

Documents are tokenized and cut into pieces no longer than a sequence.  Only the number of pieces of
each length, a short list however many documents there are, decides what a sequence holds: lengths are placed longest first,
each into the sequences that hold least so far, and sequences filled alike are one pattern with a
count.  Every piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import prepare, stage
from pricelens.llm.tokens import WordEndEncoder

SLOTS = "length int, first long, last long, copies long, sequence long, place long"


def word_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """The token ids of every ``text`` in pieces: ``doc_id, start, length, ids, doc_tokens, part, nth``.

    ``tokenizer`` is the content of a file for ``WordEndEncoder``; names of special tokens
    in a text are ordinary text.  ``ids`` holds little-endian unsigned 32-bit integers, closed by ``end_id``.  Documents of
    more than ``capacity`` tokens are cut into full pieces and a rest.  Null and empty texts have
    one piece, the end token.  Each row is a document, also where an id repeats or is null.
    ``nth`` numbers the pieces of one length within a ``part`` of the table.
    """
    prepare(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEndEncoder(model.value)
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen: Counter = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.text_ids(text or "") + end
                total = len(ids) // 4
                for a, b in pairwise([*range(0, total, capacity), total]):
                    rows.append((doc_id, a, b - a, ids[4 * a:4 * b], total, part, seen[b - a]))
                    seen[b - a] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "part", "nth"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, start long, length int, ids binary, doc_tokens long, part int, nth long")


def packing_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How many sequences to fill in which way: a count and the lengths in them, each with its copies.

    There are at most about two patterns for each length up to ``capacity``, whatever the counts are.
    """
    patterns: list[tuple[int, list[tuple[int, int]]]] = []
    emptiest: list[tuple[int, int]] = []  # minus the room left, and the pattern's number

    def add(count: int, filled: list[tuple[int, int]]) -> None:
        room = capacity - sum(length * copies for length, copies in filled)
        patterns.append((count, filled))
        heapq.heappush(emptiest, (-room, len(patterns) - 1))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and emptiest and -emptiest[0][0] >= length:
            number = heapq.heappop(emptiest)[1]
            count, filled = patterns[number]
            taken = min(left, count)
            left -= taken
            if taken < count:
                add(count - taken, filled)
            *before, (last, copies) = filled
            add(taken, [*before, (last, copies + 1)] if last == length else [*filled, (length, 1)])
        # No open sequence has room: new ones take as many pieces as they can hold.
        most = capacity // length
        if left >= most:
            add(left // most, [(length, most)])
        if left % most:
            add(1, [(length, left % most)])
    return [patterns[number] for number in sorted(number for _, number in emptiest)]


def pattern_slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length in each pattern, the ranks of the pieces that go there and where that is.

    A pattern holds few different lengths (64 add up to over 2048), so the list is short for any input.
    """
    ranks: Counter = Counter()
    slots, sequence = [], 0
    for count, filled in patterns:
        place = 0
        for length, copies in filled:
            first = ranks[length]
            ranks[length] += count * copies
            slots.append((length, first, ranks[length], copies, sequence, place))
            place += length * copies
        sequence += count
    return slots


def pack_by_length(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of ``word_pieces``; drops ``part`` and ``nth``.

    Sequences are numbered from 0 and filled from 0 without gaps.  An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # How many pieces of each length the parts before this one hold.
    parts = stage(pieces.groupBy("length", "part").count().select(
        "length", "part", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "parts")
    counts = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(pattern_slots(packing_patterns(counts, capacity)), SLOTS)
    rank = F.col("before") + F.col("nth")
    own = F.col("rank") - F.col("first")
    return (pieces.join(parts.drop("count"), ["length", "part"]).withColumn("rank", rank)
            .join(F.broadcast(slots.withColumnRenamed("length", "of")), (F.col("length") == F.col("of"))
                  & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
            .select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids", "doc_tokens",
                    (F.col("sequence") + F.floor(own / F.col("copies"))).cast("long").alias("sequence_id"),
                    (F.col("place") + own % F.col("copies") * F.col("length")).cast("long").alias("offset")))
