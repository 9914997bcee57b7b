"""Periodic runs against brute force. All texts are made up for the tests."""

import random

from pricelens.llm import periodic_runs


def brute_force(words):
    """Every maximal stretch by its definition."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up(rng):
    letters = b"ab" if rng.random() < 0.4 else b"abcdefgh"
    words = [bytes([rng.choice(letters)]) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        part = [bytes([rng.choice(letters)]) for _ in range(rng.randint(1, 7))]
        words[(at := rng.randint(0, len(words))):at] = (part * 9)[:rng.randint(1, 9 * len(part))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(3000):
        words = made_up(rng)
        assert periodic_runs.text_runs(words) == brute_force(words), words


def test_long_texts_of_one_period_are_one_run():
    assert periodic_runs.text_runs([b"x"] * 50_000) == [(0, 50_000, 1)]
    words = [b"%d" % (i % 9_000) for i in range(40_000)]
    assert periodic_runs.text_runs(words) == [(0, 40_000, 9_000)]


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \n\t ", 4: "go " * 6, 5: "é ü\x0b" * 4 + "end", 6: "no break " * 6, 7: "a b a b a b a"}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(None, "a b", "x"), (4, "go " * 6, "y")],
                                 "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in periodic_runs.find_periodic_runs(docs).collect()}
    runs = {k: [tuple(x) for x in r["runs"]] for k, r in rows.items()}
    assert runs == {None: [], 1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [(0, 8, 2)], 6: [(0, 6, 1)], 7: []}
    assert [rows[k]["collapsed"] for k in range(1, 8)] == ["", "", "", "go", "é ü end", "no break", "a b a b a b a"]
    report = periodic_runs.run_report(docs)
    assert report.count() == 9 and periodic_runs.run_report(docs.limit(0)).count() == 0
    best = report.where("doc_id = 5").first()
    assert (best["n_runs"], best["start"], best["length"], best["period"], best["exponent_milli"]) == (1, 0, 8, 2, 4000)
    none = report.where("doc_id = 1").first()
    assert none["n_runs"] == 0 and none["length"] is None and none["runs_sha256"] == none["collapsed_sha256"]
