"""Byte-level BPE encoding that encodes each distinct word once, and decoding.

Documents are read in blocks.  A block becomes the positions of its words and the lists of its
distinct words.  The lists are shuffled by word, each distinct word is encoded where the lists of
all blocks meet, and the ids go back to the blocks, whose texts are reassembled by position.
A row for every word of every text would move several times the size of the texts; positions
packed by block move less than the texts themselves.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import partitions, prepare
from pricelens.llm.tokens import SPLIT, bpe, runs_of, token_ranks

BLOCK_CHARS = 16_000_000
#: Rows of an Arrow batch; a row can hold the positions of a block.
BATCH_ROWS = 32
ROUTED = pa.schema([("block", pa.string()), ("part", pa.int32()), ("route", pa.int64()), ("payload", pa.binary()),
                    ("part_of", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])
ROUTED_DDL = ("block string, part int, route long, payload binary, part_of binary, doc_ids array<long>, "
              "sizes array<long>")


def squeeze(data: bytes) -> bytes:
    import zstandard

    return zstandard.compress(data, 3)


def unsqueeze(data: bytes) -> bytes:
    import zstandard

    return zstandard.decompress(data)


def pack(items: list[bytes]) -> bytes:
    return squeeze(np.array([len(items), *map(len, items)], "<u4").tobytes() + b"".join(items))


def unpack(packed: bytes) -> list[bytes]:
    data = unsqueeze(packed)
    count = int.from_bytes(data[:4], "little")
    start = 4 + 4 * count
    ends = (start + np.cumsum(np.frombuffer(data, "<u4", count, 4), dtype=np.int64)).tolist()
    return [data[a:b] for a, b in zip([start, *ends], ends, strict=False)]


class WordNumbers(dict):
    """Numbers, as bytes, of the words in a run of text; new words get the next number."""

    def __init__(self):
        import regex

        self.words, self.split = {}, regex.compile(SPLIT).findall

    def numbers(self, text: str) -> bytes:
        return array("I", [self.words.setdefault(w, len(self.words)) for w in self.split(text)]).tobytes()

    def __missing__(self, run: str) -> bytes:
        numbers = self[run] = self.numbers(" " + run)
        return numbers


def block_rows(name: str, doc_ids: list, texts: list[str], parts: int) -> pa.RecordBatch:
    """One row with the positions of a block, and one for each part of its words."""
    numbers, found = WordNumbers(), []
    for text in texts:
        first, *rest = runs_of(text)
        found.append(numbers.numbers(first) + b"".join(map(numbers.__getitem__, rest)))
    words = [w.encode() for w in numbers.words]
    order = np.frombuffer(b"".join(found), "<u4")
    # Frequent words get small numbers, whose high bytes then pack to almost nothing.
    by_count = np.argsort(-np.bincount(order, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), "<u4")
    rank[by_count] = np.arange(len(words))
    positions = rank[order].view(np.uint8).reshape(-1, 4).T.tobytes()
    words = [words[i] for i in by_count]
    part_of = np.array([zlib.crc32(w) % parts for w in words], "<u2")
    rows = [(name, -1, zlib.crc32(name.encode()), squeeze(positions), squeeze(part_of.tobytes()), doc_ids,
             [len(f) // 4 for f in found])]
    grouped = np.argsort(part_of, kind="stable")
    for own in np.split(grouped, np.flatnonzero(np.diff(part_of[grouped])) + 1) if len(words) else []:
        part = int(part_of[own[0]])
        rows.append((name, part, part, pack([words[i] for i in own]), None, None, None))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), ROUTED, strict=True)],
                                      schema=ROUTED)


def encode(docs: DataFrame, vocabulary: bytes, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, ids`` for each row of ``doc_id, text``; ids are little-endian unsigned 32-bit integers.

    Every match of the split pattern is encoded by itself and no special token is known.  Null
    and empty texts have no ids.  Each row is a document, also where an id repeats or is null.
    """
    spark = docs.sparkSession
    prepare(spark, BATCH_ROWS)
    ranks, parts = spark.sparkContext.broadcast(vocabulary), min(partitions(spark), 65_536)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The name is the same when a lost task runs again.
        task, blocks, ids, texts, chars = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text or "")
                chars += len(texts[-1]) + 1
                if chars >= block_chars:
                    yield block_rows(f"{task}-{blocks}", ids, texts, parts)
                    blocks, ids, texts, chars = blocks + 1, [], [], 0
        if ids:
            yield block_rows(f"{task}-{blocks}", ids, texts, parts)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, encoder = {}, bpe(ranks.value).encode_ordinary
        for batch in batches:
            payloads = []
            for part, payload in zip(batch.column("part").to_pylist(), batch.column("payload").to_pylist(), strict=True):
                if part >= 0:
                    words = unpack(payload)
                    for word in set(words) - known.keys():
                        known[word] = array("I", encoder(word.decode())).tobytes()
                    payload = pack([known[w] for w in words])
                    if len(known) > 1_000_000:
                        known = {}
                payloads.append(payload)
            yield batch.set_column(batch.schema.get_field_index("payload"), "payload", pa.array(payloads, pa.binary()))

    def reassemble(block: pa.Table) -> pa.Table:
        rows = {r["part"]: r for r in block.to_pylist()}
        head = rows.pop(-1)
        part_of = np.frombuffer(unsqueeze(head["part_of"]), "<u2")
        ids = np.empty(len(part_of), object)
        for part, row in rows.items():
            ids[part_of == part] = unpack(row["payload"])
        positions = np.frombuffer(unsqueeze(head["payload"]), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        ids, ends, texts = ids.tolist(), np.cumsum(head["sizes"]).tolist(), []
        for a, b in zip([0, *ends], ends, strict=False):
            texts.append(b"".join(map(ids.__getitem__, positions[a:b].tolist())))
        return pa.table({"doc_id": pa.array(head["doc_ids"], pa.int64()), "ids": pa.array(texts, pa.binary())})

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, ROUTED_DDL)
            .repartition(partitions(spark), "route").mapInArrow(encode_words, ROUTED_DDL)
            .drop("route").groupBy("block").applyInArrow(reassemble, "doc_id long, ids binary"))


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes of token ids, by a join with the table of token bytes.

    The table is as large as the vocabulary, whatever the corpus, so every task holds it.  Null ids
    give null; an id outside the table is an error.
    """
    table = {rank: token for token, rank in token_ranks(vocabulary).items()}

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else b"".join(map(table.__getitem__, array("I", t))) for t in texts],
                            dtype=object)

    return joined(ids)
