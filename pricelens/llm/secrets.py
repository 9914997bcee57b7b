"""Secret scanning: fixed patterns, and random strings told apart by character Markov models.

Two first-order models, one of random strings and one of ordinary words and identifiers, are
counted from labelled samples.  A long token is reported when the first explains its characters
better.  Everything runs as SQL expressions on the rows themselves, without a shuffle.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, a character every match has, the pattern, and a condition on the match ``m``.
PATTERNS = (
    ("assign", "[:=]", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     lambda m, pattern: F.length(F.regexp_extract(m, pattern, 2)) >= 6),
    ("access", "AKIA", r"AKIA[A-Z0-9]+", lambda m, pattern: F.length(m) >= 20),
    ("hex", "[0-9a-f]{24}", r"[0-9a-f]+", lambda m, pattern: F.length(m) >= 24),
)
RANDOM = "random"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
WIDTH = len(ALPHABET) + 1
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"
OPEN, CLOSE = "\u0001", "\u0002"


def symbols(text: Column) -> Column:
    """The place of each character in the alphabet, 0 for others."""
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def train_random_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from rows ``text, is_random``.

    The result has one value for each pair of characters: positive where random strings have the pair
    more often. Null and one-character texts teach nothing; without samples all values are 0.
    """
    signs = samples.where((F.length("text") > 1) & F.col("is_random").isNotNull()).select(
        "is_random", symbols(F.col("text")).alias("s"))
    pairs = signs.select("is_random", F.explode(F.zip_with(
        F.slice("s", F.lit(1), F.size("s") - 1), F.slice("s", F.lit(2), F.size("s") - 1),
        lambda a, b: a * WIDTH + b)).alias("pair"))
    counts = [[0] * WIDTH**2, [0] * WIDTH**2]
    for row in pairs.groupBy("is_random", "pair").count().collect():  # at most two for each pair of characters
        counts[row["is_random"]][row["pair"]] += row["count"]
    logs = []
    for table in counts:
        # Rare pairs lean on how often the second character comes at all, and that on equal chances.
        total = sum(table) + 1
        single = [0.9 * (sum(table[b::WIDTH]) + 1 / WIDTH) / total + 0.1 / WIDTH for b in range(WIDTH)]
        starts = [sum(table[a * WIDTH:(a + 1) * WIDTH]) for a in range(WIDTH)]
        logs.append([math.log((n + 20 * single[i % WIDTH]) / (starts[i // WIDTH] + 20)) for i, n in enumerate(table)])
    return [random - ordinary for ordinary, random in zip(*logs, strict=True)]


def random_strings(spark: SparkSession, count: int = 1500) -> DataFrame:
    """Labelled random strings: digests written in hexadecimal, base 64 and capitals."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    code = F.base64(F.unhex(digest))
    return spark.range(count).select(F.explode(F.array(
        F.substring(digest, 1, 40), code, F.upper(F.regexp_replace(code, "[^A-Za-z0-9]", "")),
        F.translate(code, "+/=", "-_"))).alias("text"), F.lit(True).alias("is_random"))


def ordinary_words(docs: DataFrame, longest: int = 40) -> DataFrame:
    """Labelled ordinary strings: the words of ``text`` that hold no digit, and so no key or digest."""
    words = docs.select(F.explode(F.split("text", r"[^A-Za-z0-9+/_=-]+")).alias("text"))
    return words.where(F.length("text").between(4, longest) & ~F.col("text").rlike("[0-9]")).withColumn(
        "is_random", F.lit(False))


def matches(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of the leftmost matches that ``keep`` accepts; positions count code points."""
    parts = F.split(F.regexp_replace(text, pattern, f"{OPEN}$0{CLOSE}"), OPEN)
    start = F.struct(F.length(parts[0]).cast("bigint").alias("at"), F.array().cast(SPANS).alias("found"))

    def step(done: Column, part: Column) -> Column:
        match = F.substring_index(part, CLOSE, 1)
        span = F.struct(done["at"].alias("start"), F.lit(kind).alias("kind"), (done["at"] + F.length(match)).alias("end"))
        return F.struct((done["at"] + F.length(part) - 1).alias("at"),
                        F.when(keep(match), F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    return F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), start, step, lambda done: done["found"])


def looks_random(token: Column, model: Column, least: float) -> Column:
    s = symbols(token)
    gains = F.zip_with(F.slice(s, F.lit(1), F.size(s) - 1), F.slice(s, F.lit(2), F.size(s) - 1),
                       lambda a, b: F.get(model, a * WIDTH + b))
    return F.aggregate(gains, F.lit(0.0), lambda total, x: total + x) >= least


def find_secrets(docs: DataFrame, model: list[float], least_ratio: float = 12.0) -> DataFrame:
    """``doc_id, base, added``: spans by the patterns, and random tokens that overlap none of them.

    A span has ``start`` and ``end`` (code points, end exclusive) and the number of its kind;
    both lists are ordered by start, then kind.  ``least_ratio`` is the log-likelihood ratio from
    which a token counts as random.  A null text has no spans.  Each row is a document, also where an id repeats.
    """
    # The two marks aren't in any pattern, so other control characters can stand in for them.
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), OPEN + CLOSE, "\u0003\u0003")
    none = F.array().cast(SPANS)
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")
    found = [F.when(F.col("text").rlike(sign), matches(F.col("text"), pattern, kind, lambda m, k=keep, p=pattern: k(m, p)))
             .otherwise(none) for kind, (_, sign, pattern, keep) in enumerate(PATTERNS)]
    extra = F.when(F.col("text").rlike(TOKEN), matches(
        F.col("text"), TOKEN, len(PATTERNS), lambda m: looks_random(m, table, least_ratio))).otherwise(none)
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.array_sort(F.concat(*found)).alias("base"), extra.alias("more")).select(
        "doc_id", "base", F.filter("more", lambda x: ~F.exists(
            "base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))).alias("added"))


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
