"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized and closed by an end token; longer ones than a sequence are cut.  The
pieces are placed by the sum-of-squares rule: each goes where the squares of the numbers of
open sequences, counted by the room they have left, add up to the least, and opens a new sequence
only where none has room.  Rooms that are hard to fill are thus not piled up.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.common import prepare
from pricelens.llm.tokens import bpe

#: Pieces packed together. More would leave fewer sequences part-empty, a few for each group.
GROUP_PIECES = 4000


def tokenized_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut the token ids of every ``text`` into pieces: ``doc_id, piece, start, length, ids``.

    ``vocabulary`` is the content of a rank file of a byte-level BPE; ``ids`` holds little-endian unsigned
    32-bit integers.  Only documents of more than ``capacity`` tokens are cut, and all but their
    first piece are full.  Null and empty texts have one piece, the end token.  Each row is a
    document, also where an id repeats or is null.
    """
    prepare(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = bpe(model.value).encode_ordinary
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = array("I", encode(text or "")).tobytes() + end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the number of its sequence and its place there; longest pieces first."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1)  # of open sequences, by the tokens they have left; full ones count as none
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # What the sum of squares gains if a sequence with size + k left takes the piece, for k from 0.
        gain = 2 * (count[:capacity + 1 - size] - count[size:]) + 2
        gain[0] = 1 - 2 * count[size]
        gain[count[size:] == 0] = np.inf
        left = int(gain.argmin())
        if gain[left] == np.inf:  # a new sequence only where no open one has room
            left, number, made = capacity - size, made, made + 1
        else:
            number = open_bins[left + size].pop()
            count[left + size] -= 1
        bins[i], offsets[i] = number, capacity - left - size
        if left:
            open_bins[left].append(number)
            count[left] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 1024, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Rows are dealt at random into groups of about ``group_pieces``, which are packed side by side.
    Counts the rows first, so give it a written table.
    """
    prepare(pieces.sparkSession)
    groups = max(1, round(pieces.count() / group_pieces))
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = T.StructType([*(pieces.schema[c] for c in names), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = place(rows["length"].to_numpy("int64"), capacity)
        return rows[names].assign(sequence_id=bins * groups + key[0], offset=offsets)

    # A row's own hash deals it out; equal rows may share a group, so a row number isn't needed.
    group = F.pmod(F.xxhash64(*[F.col(c) for c in names]), F.lit(groups)).alias("group")
    return pieces.select(*names).groupBy(group).applyInPandas(packed, schema)
