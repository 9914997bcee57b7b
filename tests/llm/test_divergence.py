"""Differences of sources against a plain count of every word. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from pricelens.llm import divergence


def brute_force(rows, min_docs, top):
    terms, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in [(t or "", g or "", s or "") for t, g, s in rows]:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups.add((lang, source))
        terms[lang, source].update(words)
        seen[lang].update(set(words))
    result = set()
    for lang, source in groups:
        kept = sorted(t for t, n in seen[lang].items() if n >= min_docs)
        sources = [s for g, s in groups if g == lang]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own, every = shares(terms[lang, source]), shares(sum((terms[lang, s] for s in sources), Counter()))
        value = lambda p, q: (p - q) ** 2 // q
        parts = {"pair": [(-sum(value(own[t], other[t]) for t in kept), s.encode()) for s in sources if s != source
                          for other in [shares(terms[lang, s])]],
                 "term": sorted((-value(own[t], every[t]), t.encode()) for t in kept if terms[lang, source][t] and own[t] > every[t])[:top]}
        for part, found in parts.items():
            result |= {(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(sorted(found), 1)}
    return result


def test_divergence_equals_brute_force(spark):
    rng = random.Random(2)
    words = ["the", "The", "THE", "über", "ÜBER", "a1b", "don't", "日本", "zoo", "\U0001f642", "퟿", "end.", "x"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "de", None]), rng.choice(["s", "t", "u", "ü", None]))
            for _ in range(150)]
    rows += [(None, "en", "only empty"), ("once", "xx", "a"), ("twice", "xx", "b"), ("", "yy", None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "2 as counts")
    found = divergence.source_divergence(docs, top_terms=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows, 3, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    total = 10**13 + 7
    counts = np.array([0, 5, 10**12, total - 1], np.int64)
    assert divergence.whole_shares(counts, total).tolist() == [1 + 10**9 * (int(n) + 1) // total for n in counts]


def test_columns_compare_by_runs_as_term_by_term():
    rng = np.random.default_rng(1)
    columns = np.sort(rng.integers(0, 3, (5, 200)))
    totals = [int(c.sum()) + 200 for c in columns]
    found = divergence.column_distances(columns, totals)
    shares = [divergence.whole_shares(c, n) for c, n in zip(columns, totals, strict=True)]
    for a, b in pairwise(range(5)):
        assert found[a, b] == sum(divergence.distance(int(p), int(q)) for p, q in zip(shares[a], shares[b], strict=True))
