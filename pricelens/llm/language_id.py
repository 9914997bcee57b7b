"""Language identification by compression.

Every language has a dictionary of raw sample text.  A text is compressed with each
dictionary; the language whose dictionary makes it smallest wins, and a narrow margin marks the
answer as unsure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import hashed_sample

UNKNOWN = "und"
PIECE = 4096  # bytes compressed at a time, so the dictionary matters in long texts too
LETTER = re.compile(r"[^\W\d_]")


def language_dictionaries(docs: DataFrame, docs_per_language: int = 200,
                          dictionary_bytes: int = 100_000) -> dict[str, bytes]:
    """Raw-content dictionaries from the columns ``text`` and ``lang``.

    About ``docs_per_language`` different texts of each language are read.  One gives at most a tenth
    of a dictionary, in pieces from its whole length, and the first ``dictionary_bytes`` of the joined
    pieces are kept: the only bounds, and they hold for training alone.  Rows without language or text teach nothing.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    # Copies count once: the sample is drawn by text, so they would only make its share too small.
    counts = {r["lang"]: r["count"] for r in usable.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    picked = None
    for lang, total in counts.items():
        part = hashed_sample(usable.where(F.col("lang") == lang), F.col("text"), docs_per_language, total)
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return {}
    # So a few long documents don't fill a dictionary.
    pieces, size = 10, dictionary_bytes // 100
    spread = [F.col("text").substr(F.floor((F.length("text") - size) * i / (pieces - 1)).cast("int") + 1, F.lit(size))
              for i in range(pieces)]
    excerpt = F.when(F.length("text") <= pieces * size, F.col("text")).otherwise(F.concat_ws("\n", *spread))
    texts: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in picked.select("lang", excerpt.alias("text")).distinct().collect():
        texts[row["lang"]].append(row["text"].lower())
    return {lang: "\n".join(sorted(t, key=hash_order)).encode()[:dictionary_bytes]
            for lang, t in sorted(texts.items()) if t}


def hash_order(text: str) -> int:
    """An order of texts that depends on nothing but the texts."""
    import zlib

    return zlib.crc32(text.encode())


def identify_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01,
                      level: int = 6) -> Column:
    """A struct ``lang_pred, score, confident`` for each text.

    ``score`` (0 to 1) grows with the bytes by which the best language beats the others.
    ``confident`` is false when the runner-up is within ``min_margin`` of the best size.  Null
    texts and texts without a letter are ``und`` with score 0; ties go to the first name in
    alphabetical order.
    """

    @F.pandas_udf("lang_pred string, score double, confident boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            coders.append((lang, zstandard.ZstdCompressor(level=level, dict_data=known, write_content_size=False)))
        for texts in batches:
            yield pd.DataFrame([smallest(t, coders, min_margin) for t in texts],
                               columns=["lang_pred", "score", "confident"])

    return classify(text)


def smallest(text: str | None, coders: list, min_margin: float) -> tuple[str, float, bool]:
    if text is None or not coders or not LETTER.search(text):
        return UNKNOWN, 0.0, False
    data = text.lower().encode()
    sizes = sorted(
        (sum(len(coder.compress(data[i:i + PIECE])) for i in range(0, len(data), PIECE)), lang)
        for lang, coder in coders)
    best, lang = sizes[0]
    # A byte saved halves the odds of the other language, not 1/256: sizes are noisy.
    score = 1 / sum(2.0 ** max(best - size, -60) for size, _ in sizes)
    return lang, score, len(sizes) == 1 or sizes[1][0] - best >= min_margin * best
