"""Long texts are read whole, in bounded time and memory.  All addresses, numbers and texts are made up."""

import random
import time

import numpy as np
import pytest

from pricelens.llm import language_id, personal_data, quality


@pytest.mark.parametrize("pattern, start, _, __", personal_data.CHECKS)
def test_fast_matches_equal_those_of_the_pattern(pattern, start, _, __):
    rng = random.Random(2)
    for alphabet in ("a1@._ ", "19..", "a@.", "1. -+("):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 25)))
            assert [m.span() for m in personal_data.matches(pattern, start, text)] == [m.span() for m in pattern.finditer(text)]


def test_unbroken_text_takes_time_in_proportion():
    began = time.monotonic()
    for text in ("1" * 1_000_000 + ".1 @ +", "a" * 1_000_000 + " @ 1", "a." * 500_000 + "@", "+1" * 500_000):
        personal_data.base_spans(text)
    assert time.monotonic() - began < 20


def test_numbers_with_equal_last_digits_are_linked():
    nodes, _, _, skip = personal_data.graph(["call +15550100123 today, or 1-555-010-0123 or 5550100123; not 5550100124"])
    assert skip.tolist() == [[0, 1], [1, 2]] and len(nodes) == 4


def test_messages_reach_the_end_of_a_long_chain():
    # Only the first node is clear; the links say that neighbours agree.
    count = 40
    x = np.zeros((count, 1))
    x[0] = 1
    links = np.array([[i, i + 1] for i in range(count - 1)])
    agree = np.where(np.eye(2, dtype=bool), 2.0, -2.0)
    chances = personal_data.marginals(x, np.empty((0, 2), np.int64), links, {"weights": np.array([[0.0, 8.0]]), "chain": agree, "skip": agree})
    # Along a chain the exact answer is known: each link keeps tanh(2) of the lead.
    exact = 0.5 + 0.5 * np.tanh(4) * np.tanh(2) ** np.arange(count)
    assert np.abs(chances[:, 1] - exact).max() < 0.01


def test_passages_have_one_size_whatever_the_length_and_the_batch():
    rng = random.Random(3)
    long = "".join(rng.choices("abc de.\n", k=quality.BLOCK + 5000))
    short = long[:3 * quality.PASSAGE]
    alone, _ = quality.encode_passages([long])
    assert len(alone) == -(-len(long) // quality.PASSAGE)
    x, first = quality.encode_passages(["", short, long, None, short])
    assert first.tolist() == [0, 1, 4, 4 + len(alone), 5 + len(alone)]
    assert (x[4:4 + len(alone)] == alone).all() and (x[1:4] == x[-3:]).all()
    assert not x[0].any() and np.allclose(x[1:3], alone[:2])


def test_dictionaries_take_pieces_of_whole_texts(spark):
    text = "start " + "middle " * 30_000 + "finish"
    docs = spark.createDataFrame([(text, "xx"), ("short one", "xx"), (None, "xx"), ("", "yy")], "text string, lang string")
    found = language_id.language_dictionaries(docs)
    assert list(found) == ["xx"] and len(found["xx"]) < 11_000
    assert all(word in found["xx"] for word in (b"start", b"middle", b"finish", b"short one"))
