"""Passages that repeat the same words over and over, and texts without the repetitions.

A text's suffix automaton has a state for the suffixes that end in the same places; each word's state and the states above it
stand for all suffixes that end there.  Reading word by word, those states are recoloured with the newest
place.  Parts of the way that had one colour before tell where their suffixes last ended: if that is
nearer than the suffix is long, the text repeats itself from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.common import prepare

#: A run repeats its period this often and has this many words, at least.
MIN_REPEATS, MIN_WORDS = 4, 6

FOUND = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
    T.StructField("collapsed", T.BinaryType()),
])


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The parent and longest suffix of every state, and each word's state."""
    parent, longest, following, ends = [-1], [0], [{}], []
    last = 0
    for word in words:
        state = len(parent)
        parent.append(0)
        longest.append(longest[last] + 1)
        following.append({})
        while last >= 0 and word not in following[last]:
            following[last][word] = state
            last = parent[last]
        if last >= 0:
            after = following[last][word]
            if longest[after] == longest[last] + 1:
                parent[state] = after
            else:
                copy = len(parent)
                parent.append(parent[after])
                longest.append(longest[last] + 1)
                following.append(following[after].copy())
                while last >= 0 and following[last].get(word) == after:
                    following[last][word] = copy
                    last = parent[last]
                parent[after] = parent[state] = copy
        last = state
        ends.append(state)
    return parent, longest, ends


def path_tops(parent: list[int], longest: list[int]) -> list[int]:
    """The states' tree as paths, each following the child with most states below: the top of each state's path."""
    down = sorted(range(len(parent)), key=longest.__getitem__)
    below, heavy = [1] * len(parent), [-1] * len(parent)
    for state in reversed(down[1:]):
        above = parent[state]
        below[above] += below[state]
        if heavy[above] < 0 or below[state] > below[heavy[above]]:
            heavy[above] = state
    top = list(range(len(parent)))
    for state in down:
        if heavy[state] >= 0:
            top[heavy[state]] = top[state]
    return top


def periodic_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, in order."""
    parent, longest, ends = suffix_automaton(words)
    top = path_tops(parent, longest)
    # For each path its colours from the top down, the newest last: a place, and the longest suffix so coloured.
    colours: dict[int, list[tuple[int, int]]] = {}
    runs: dict[tuple[int, int], int] = {}
    for end, state in enumerate(ends):
        known = -1
        while state > 0:
            size, path = longest[state], colours.setdefault(top[state], [])
            met = []
            while path and path[-1][1] <= size:
                met.append(path.pop())
            if path and not (met and met[-1][1] == size):
                met.append((path[-1][0], size))
            path.append((end, size))
            # The longest suffix of a colour is met first.
            for place, suffix in reversed(met):
                period = end - place
                if place != known and suffix >= (MIN_REPEATS - 1) * period and suffix + period >= MIN_WORDS:
                    runs[end - suffix - period + 1, period] = end
                known = place
            state = parent[top[state]]
    return sorted((start, end - start + 1, period) for (start, period), end in runs.items())


def candidate_parts(words: np.ndarray) -> list[tuple[int, int]]:
    """Parts of a text that can hold runs, each with room around its runs for none to be cut.

    In a run every three words stand again within a quarter of it.
    """
    parts, checked = [(0, len(words))], []
    while parts:
        a, b = parts.pop()
        if b - a < MIN_WORDS:
            continue
        # Products may wrap around: equal words still have equal codes.
        code = (words[a:b - 2] * 1_000_003 + words[a + 1:b - 1]) * 1_000_003 + words[a + 2:b]
        order = np.argsort(code, kind="stable")
        gap = np.where(np.diff(code[order]) == 0, np.diff(order), b)
        nearest = np.empty(len(code), np.int64)
        nearest[order] = np.minimum(np.append(gap, b), np.insert(gap, 0, b))
        fits = np.concatenate(([False], nearest <= (b - a) // MIN_REPEATS, [False]))
        if fits[1:-1].all():
            checked.append((a, b))
            continue
        edges = np.flatnonzero(fits[1:] != fits[:-1]).reshape(-1, 2)
        parts += [(a + int(first), a + int(last) + 2) for first, last in edges]
    return sorted(checked)


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``periodic_runs`` of a whole text."""
    numbers: dict[bytes, int] = {}
    numbered = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    return sorted((a + start, length, period) for a, b in candidate_parts(numbered)
                  for start, length, period in periodic_runs(numbered[a:b].tolist()))


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, joined by spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every ``text`` and the text without their repetitions: ``doc_id, runs, collapsed``.

    Words stand between ASCII white space.  A run is a stretch of at least six words that repeats its smallest period four times or more and that no
    neighbouring word continues; ``start`` is a word number from 0.  ``collapsed`` keeps the first period of each run.
    Null and empty texts have no runs and an empty ``collapsed``.  Each row is a document, also where an id repeats or
    is null; other columns are left out.
    """
    prepare(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                runs = text_runs(words)
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                texts.append(without_repetitions(words, runs))
            runs_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, runs_type), pa.array(texts, pa.binary())],
                                             ["doc_id", "runs", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(find, FOUND).withColumn("collapsed", F.col("collapsed").cast("string")))


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest one, and fingerprints of all runs and of the text without them.

    Of runs of one length the first counts, then the one with the smallest period.  Without a run its columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, period = -F.col("longest.less"), F.col("longest.period")
    return find_periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
