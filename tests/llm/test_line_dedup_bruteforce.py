"""Line dedup against a plain search over every run of words."""

import random

import pytest

from pricelens.llm.line_dedup import remove_repeated_lines


def kept_words(docs: list[tuple[int, str]], size: int) -> dict[int, list[str]]:
    """The words of each text outside later copies of runs of ``size`` words."""
    first, kept = {}, {}
    for doc_id, text in sorted(docs):
        words = text.split()
        cut = set()
        for at in range(len(words) - size + 1):
            home, start = first.setdefault(tuple(words[at:at + size]), (doc_id, at))
            if (home, start) != (doc_id, at):
                # A run that overlaps its own first copy leaves that copy whole.
                cut.update(range(max(at, start + size) if home == doc_id else at, at + size))
        kept[doc_id] = [w for i, w in enumerate(words) if i not in cut]
    return kept


def made_up_texts(rng: random.Random) -> list[tuple[int, str]]:
    """Texts made for this test: spliced from shared passages, or repeating a few words many times."""
    passages = [[f"{rng.choice('abcd')}{rng.randrange(40)}" for _ in range(200)] for _ in range(3)]
    docs = []
    for doc_id in range(150):
        words = []
        if rng.random() < 0.3:
            words = ([str(rng.randrange(50)) for _ in range(rng.choice([1, 2, 7, 30]))] * 200)[:rng.randrange(5, 200)]
        else:
            for _ in range(rng.randrange(1, 5)):
                start = rng.randrange(180)
                words += [*rng.choice(passages)[start:start + rng.randrange(5, 120)], f"own{rng.randrange(9)}"]
        docs.append((doc_id, "".join(w + rng.choice("   \n") for w in words).strip()))
    return docs


@pytest.mark.parametrize(("seed", "size"), [(1, 50), (2, 50), (3, 7), (4, 12)])
def test_every_later_copy_of_a_run_goes_and_nothing_else(spark, seed, size):
    docs = made_up_texts(random.Random(seed))
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), size).collect()
    assert {r["doc_id"]: r["text"].split() for r in found} == kept_words(docs, size)
