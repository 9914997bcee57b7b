"""How far the sources of a language differ in their use of words.

Each source is a column of term counts over the vocabulary of its language.  The vocabulary is sorted by
those counts, so terms that are used alike stand together and a column is a few runs of equal
counts.  Two columns are compared run by run: where both stay the same, one term's value times
the number of terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.common import prepare, stage

#: Terms are runs of ASCII letters and anything beyond ASCII; only A to Z have a lower case.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Different terms that a task counts before it passes them on.
MOST_COUNTED = 500_000
#: A share of all words is given in billionths.
WHOLE = 10**9


def term_counts(docs: DataFrame) -> DataFrame:
    """How often a term occurs, and in how many documents: ``lang, source, term, n, docs``.

    Sums of each task's texts: several rows can hold the same term.
    """
    prepare(docs.sparkSession)

    def rows(words: dict, texts: dict) -> pa.RecordBatch:
        flat = [(lang, source, term, n, texts[lang, source][term])
                for (lang, source), found in words.items() for term, n in found.items()]
        columns = zip(*flat, strict=True) if flat else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()], strict=True)],
            ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, texts = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = text.translate(TERM_BYTES).split()
                words[lang, source].update(terms)
                texts[lang, source].update(set(terms))
            if sum(map(len, words.values())) > MOST_COUNTED:
                yield rows(words, texts)
                words, texts = defaultdict(Counter), defaultdict(Counter)
        yield rows(words, texts)

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term binary, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, exactly."""
    return F.call_function("div", (n + 1).cast("decimal(28,0)") * F.lit(WHOLE).cast("decimal(10,0)"), (total + terms).cast("decimal(28,0)")) + 1


def whole_shares(n: np.ndarray, total: int) -> np.ndarray:
    """``share`` of integer arrays; in two steps, so that no product leaves 64 bits."""
    step = 10**4
    most, rest = np.divmod((n + 1) * step, total)
    return 1 + most * (WHOLE // step) + rest * (WHOLE // step) // total


def distance(p, q):
    """The squared difference of two shares over the second one, rounded down."""
    return (p - q) * (p - q) // q


def runs_of(column: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate(([True], column[1:] != column[:-1])))


def column_distances(columns: np.ndarray, totals: list[int]) -> np.ndarray:
    """The summed ``distance`` of every column of counts to every other: rows by first column.

    ``totals`` holds what the counts of a column plus one for each term add up to in the whole vocabulary.
    """
    starts = [runs_of(column) for column in columns]
    shares = [whole_shares(column[at], total) for column, at, total in zip(columns, starts, totals, strict=True)]
    found = np.zeros((len(columns), len(columns)), np.int64)
    for a in range(len(columns)):
        for b in range(a):
            at = np.union1d(starts[a], starts[b])
            terms = np.diff(at, append=columns.shape[1])
            p = shares[a][np.searchsorted(starts[a], at, "right") - 1]
            q = shares[b][np.searchsorted(starts[b], at, "right") - 1]
            found[a, b], found[b, a] = (distance(p, q) * terms).sum(), (distance(q, p) * terms).sum()
    return found


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """The other sources and the own terms of every source: ``lang, source, part, item, value, rank``.

    Null ``text``, ``lang`` and ``source`` count as empty strings; other columns are ignored.  A language keeps the terms of at least ``min_docs``
    of its documents.  Part ``pair`` ranks the other sources of the language by their summed ``distance`` over all kept
    terms, part ``term`` the ``top_terms`` terms that a source uses more than its language does.  Ties go by ``item``.
    A source without terms has all its pairs; a language without kept terms has pairs of value 0.
    An empty table gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One shuffle by term serves the sums by source and the list of a term's sources.
    kept = stage(term_counts(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                 .repartition("lang", "term").groupBy("lang", "term")
                 .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
                 .where(F.col("docs") >= min_docs).drop("docs"), "terms")
    used = kept.select("lang", "term", F.col("n").alias("all_n"), F.explode("counts").alias("x")).select("lang", "term", "all_n", "x.*")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stage(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0), "sources")

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("all_n"), F.col("lang_total"), F.col("terms"))
    own = (used.join(sources, ["lang", "source"]).withColumn("p", p).withColumn("q", q).where("p > q")
           .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                   F.expr("(p - q) * (p - q) div q").alias("value")))
    other = sources.select("lang", F.col("source").alias("item"))
    pairs = (sources.select("lang", "source").join(other, "lang").where("source != item")
             .join(pair_distances(kept, sources), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(own).where(F.col("rank") <= top_terms).unionByName(ranked(pairs))


def pair_distances(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed ``distance`` of every two sources of a language: ``lang, source, item, value``.

    Sorted by their counts, the terms go through in blocks.  Every task gets the list of sources, which
    is short beside the result: that has a row for every two of them.
    """
    prepare(kept.sparkSession, 20_000)
    by_lang = defaultdict(dict)
    for row in sources.where("terms > 0").toLocalIterator():
        by_lang[row["lang"]][row["source"]] = row["total"] + row["terms"]
    known = kept.sparkSession.sparkContext.broadcast(dict(by_lang))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, block in batch.groupby("lang", sort=False):
                place = {source: i for i, source in enumerate(known.value[lang])}
                columns = np.zeros((len(place), len(block)), np.int64)
                for i, counts in enumerate(block["counts"]):
                    for x in counts:
                        columns[place[x["source"]], i] = x["n"]
                found[lang] = found.get(lang, 0) + column_distances(columns, list(known.value[lang].values()))
        for lang, values in found.items():
            names = np.array(list(known.value[lang]), object)
            a, b = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pd.DataFrame({"lang": lang, "source": names[a], "item": names[b], "value": values[a, b]})

    # The term itself comes last, so that the many terms with the same counts can be split too.
    order = ["lang", "counts", "term"]
    return (kept.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).select("lang", "counts")
            .mapInPandas(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
