"""Removal of passages that earlier documents already hold, word by word across lines.

Words whose hash divides by a small number are selected, and where there is none in half a passage the word with the
smallest hash; the hash of the words from there on is a fingerprint.  Two copies of a passage select the same places, so
only passages around repeated fingerprints are looked at closely: each run of exactly the wanted number of
words is joined with its first copy, and later ones are deleted.  Overlapping runs join up to
the whole repeated passage, wherever in a line it starts or ends.  Texts that are copies as a whole need none of this: only
the first one takes part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import stage


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """What stands between spaces and line breaks, without empty strings."""
    return F.array_remove(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ", -1), "")


#: One word in so many is selected, about.
SPACING = 12


def hashed_words(text: Column) -> Column:
    return F.transform(text_words(text), lambda x: F.xxhash64(x))


def selected_places(hashes: Column, size: int, places: int) -> Column:
    """Numbers of words that start a fingerprint of ``size`` words: at least one of any ``places`` in a row."""
    last = F.size(hashes) - size
    place = lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    # The hash stands above the place in one number, so the smallest names its place; the first of equals wins.
    ranked = F.transform(hashes, lambda x, i: x.bitwiseAND(F.lit(-(1 << 32))) + i)
    marked = lambda ranked: F.filter(F.transform(F.filter(ranked, lambda x: F.shiftright(x, 32) % SPACING == 0), place), lambda i: i <= last)

    def between(a: Column, b: Column, ranked: Column) -> Column:
        smallest = F.transform(F.sequence(a + 1, b - places), lambda i: F.array_min(F.slice(ranked, i + 1, places)))
        return F.when(b - a > places, F.transform(F.array_distinct(smallest), place))

    def with_rest(marks: Column, ranked: Column) -> Column:
        return bind(F.concat(F.array(F.lit(-1)), marks, F.array(last + 1)), lambda e: F.concat(marks, F.flatten(F.filter(F.transform(
            F.sequence(F.lit(1), F.size(e) - 1), lambda j: between(F.get(e, j - 1), F.get(e, j), ranked)), lambda x: x.isNotNull()))))

    return bind(ranked, lambda r: bind(marked(r), lambda m: with_rest(m, r)))


def fingerprints(text: Column, min_words: int) -> Column:
    """Place ``at`` and hash ``print`` of the selected words; each run of ``min_words`` holds one as a whole."""
    size = (min_words + 1) // 2
    return bind(hashed_words(text), lambda words: F.when(F.size(words) >= min_words, F.transform(
        selected_places(words, size, min_words - size + 1),
        lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at + 1, size)).alias("print")))))


def doubled(hashes: Column, width: int, size: int) -> tuple[Column, int]:
    """Hashes of as many words as a power of two up to ``size`` allows, each made from two of half the width."""
    paired = lambda hashes, apart: bind(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + apart))))
    while 2 * width <= size:
        hashes = paired(hashes, width)
        width *= 2
    return hashes, width


def runs_around(text: Column, at: Column, min_words: int) -> Column:
    """Place and hash of every run of ``min_words`` words that holds one of the fingerprints ``at``."""
    before = min_words - (min_words + 1) // 2
    near = lambda words: F.array_distinct(F.flatten(F.transform(at, lambda p: F.sequence(
        F.greatest(p - before, F.lit(0)), F.least(p, F.size(words) - min_words)))))
    # Two overlapping halves hold every word of a run.
    halves, width = doubled(hashed_words(text), 1, min_words)
    return bind(halves, lambda words: F.transform(near(words), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.get(words, i), F.get(words, i + (min_words - width))).alias("run"))))


def joined_up(runs: Column) -> Column:
    """Runs of words ``a`` to ``b``, in order, with those that touch or overlap made one."""
    kind = "array<struct<a:int,b:int>>"
    start = F.struct(F.lit(-1).alias("a"), F.lit(-2).alias("b"), F.array().cast(kind).alias("done"))
    close = lambda s: F.when(s["a"] < 0, s["done"]).otherwise(
        F.concat(s["done"], F.array(F.struct(s["a"].alias("a"), s["b"].alias("b")))))
    return F.aggregate(runs, start, lambda s, x: F.when((s["a"] >= 0) & (x["a"] <= s["b"] + 1), F.struct(
        s["a"].alias("a"), F.greatest(s["b"], x["b"]).alias("b"), s["done"].alias("done"))).otherwise(
        F.struct(x["a"].alias("a"), x["b"].alias("b"), close(s).alias("done"))), close)


def without_runs(text: Column, runs: Column) -> Column:
    """The text without some runs of words; what stood on different lines stays on different lines."""
    # Each part begins with the line break before it, if there is one.
    parts = F.split(F.replace(text, F.lit("\n"), F.lit(" \n")), " ", -1)
    written = lambda some: F.replace(F.array_join(some, " "), F.lit(" \n"), F.lit("\n"))

    def rest(parts: Column, places: Column) -> Column:
        def add(kept: Column, i: Column) -> Column:
            first = F.when(i == 0, 0).otherwise(F.get(places, F.get(runs, i - 1)["b"]) + 1)
            end = F.when(i == F.size(runs), F.size(parts)).otherwise(F.get(places, F.get(runs, i)["a"]))
            cut = F.get(places, F.get(runs, i - 1)["a"])
            broken = F.exists(F.slice(parts, cut + 1, first - cut), lambda x: x.startswith("\n"))
            return bind(written(F.slice(parts, first + 1, end - first)), lambda more: (
                F.when(more == "", kept)
                .when(i == 0, more)
                .when(kept == "", F.when(more.startswith("\n"), F.substring(more, 2, 2**31 - 1)).otherwise(more))
                .when(more.startswith("\n"), F.concat(kept, more))
                .otherwise(F.concat(kept, F.when(broken, "\n").otherwise(" "), more))))

        return F.aggregate(F.sequence(F.lit(0), F.size(runs)), F.lit(""), add)

    filled = lambda parts: F.filter(F.transform(parts, lambda x, i: F.when(~x.isin("", "\n"), i)), lambda i: i.isNotNull())
    return bind(parts, lambda p: bind(filled(p), lambda places: rest(p, places)))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The same rows and columns, with later copies of passages cut out of ``text``.

    A passage is a run of ``min_words`` words or more, counted by spaces and line breaks; it may start and end inside
    a line, and blank lines inside it go with it.  Documents come in the order of ``doc_id`` (null first), and a
    passage repeated inside one document counts too.  Rows with the same id and text are one
    document, so all of them keep what one keeps.  A text of which nothing is new becomes empty;
    null and empty texts stay as they are.  ``lines_removed`` is added (replaced if there): the lines of which nothing is left.
    """
    # The documents' own columns stay in one, so that none clashes with a name used here.
    whole = docs.select(F.struct("*").alias("doc"), F.struct(F.col("doc_id"), F.xxhash64("text").alias("t")).alias("key"))
    text = F.col("doc.text")
    # Aggregates are written before they are joined: the planner sees their size and can split a hot key's rows.
    copied = stage(whole.select("key").distinct().groupBy("key.t").agg(F.min("key").alias("original"), F.count("*").alias("n"))
                   .where("n > 1").select("t", "original"), "copied")
    whole = whole.join(copied, F.col("key.t") == F.col("t"), "left").select("doc", "key", F.coalesce(F.col("key") != F.col("original"), F.lit(False)).alias("copy"))
    own = whole.where("not copy")
    found = stage(own.select("key", F.explode(fingerprints(text, min_words)).alias("x")).select("key", "x.*"), "prints")
    repeated = stage(found.groupBy("print").count().where("count > 1").select("print"), "repeated")
    # Documents meet their places in a shuffle at every size of the corpus, so disk use grows in proportion.
    near = stage(found.join(repeated, "print").groupBy("key").agg(F.collect_set("at").alias("near")), "near")
    runs = stage(own.select("key", text.alias("text")).join(near.hint("merge"), "key")
                 .select("key", F.explode(runs_around(F.col("text"), F.col("near"), min_words)).alias("x")).select("key", "x.*"), "runs")
    place = F.struct("key", "at")
    first = stage(runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first")
    # A run that overlaps its own first copy leaves that copy whole.
    begin = F.when(F.col("key") == F.col("first.key"), F.greatest("at", F.col("first.at") + min_words)).otherwise(F.col("at"))
    cut = stage(runs.join(first, "run").where(place != F.col("first"))
                .select("key", F.struct(begin.alias("a"), (F.col("at") + (min_words - 1)).alias("b")).alias("cut")).where("cut.a <= cut.b")
                .groupBy("key").agg(joined_up(F.array_sort(F.collect_set("cut"))).alias("cuts")), "cuts")
    rest = (F.when(F.col("copy") & (F.size(text_words(text)) >= min_words), F.lit(""))
            .when(F.col("cuts").isNotNull(), without_runs(text, F.col("cuts"))))
    joined = whole.join(cut.hint("merge"), "key", "left").select("doc", rest.alias("kept"))
    count = lambda x: F.length(x) - F.length(F.replace(x, F.lit("\n"), F.lit(""))) + 1
    return joined.select(
        *[F.coalesce("kept", text).alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "lines_removed"],
        F.when(F.col("kept").isNull(), 0).when(F.col("kept") == "", count(text)).otherwise(count(text) - count(F.col("kept"))).alias("lines_removed"))
