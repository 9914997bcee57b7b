"""Packing by counts of lengths: round trips through the tokenizer, gapless places, few sequences."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from pricelens.llm import length_packing
from pricelens.llm.common import stage
from pricelens.llm.tokens import WordEndEncoder, read_vocabulary

TEXTS = ["", None, " ", "It's a TEST of\x1cwords", "<|endoftext|> ends", "É é ΑΣ ΑΣ. ß", "a b " * 400, "🙂", "a\0b \0", "same", "same"]


@pytest.mark.parametrize("capacity", [64, 2048])
def test_patterns_hold_every_length_once(capacity):
    rng = random.Random(3)
    for _ in range(30):
        counts = {rng.randint(1, capacity): rng.choice([1, 2, 50, 10**12]) for _ in range(rng.randint(0, 60))}
        patterns = length_packing.packing_patterns(counts, capacity)
        held = Counter()
        for count, filled in patterns:
            assert count > 0 and sum(length * copies for length, copies in filled) <= capacity
            for length, copies in filled:
                held[length] += count * copies
        assert held == counts
        assert len(patterns) <= 3 * len(counts) + 1


def test_pieces_are_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int").repartition(4)
    pieces = stage(length_packing.word_pieces(docs, read_vocabulary("word_bpe_49k.json").decode(), 64), "pieces")
    packed = length_packing.pack_by_length(pieces, 64).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["doc_tokens"] == len(ids) for r in own)
        assert [r["start"] for r in own] == list(range(0, len(ids), 64))
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    assert places[0][:2] == (0, 0)
    for a, b in pairwise(places):
        assert b[:2] in ((a[0], a[1] + a[2]), (a[0] + 1, 0))
    assert max(a + n for _, a, n in places) <= 64
    assert places[-1][0] + 1 <= -(-sum(n for *_, n in places) // 64) + 1


def test_word_end_ids_equal_the_library_on_random_words():
    content = read_vocabulary("word_bpe_49k.json").decode()
    encoder = WordEndEncoder(content)
    parts = [token.replace("</w>", "") for token in list(encoder.library.get_vocab()) if token.isascii()]
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(200)) for _ in range(300)]
    texts += ["".join(chr(rng.randint(1, 0x24f)) for _ in range(200)) for _ in range(3000)] + ["".join(chr(rng.randint(1, 0x2fff)) for _ in range(200)) for _ in range(300)] + ["x" * 30_000, "ab1, " * 9_000, "İSTANBUL ΌΣΟΣ e\u0301"]
    for text in texts:
        assert np.frombuffer(encoder.text_ids(text), "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids, text[:99]


def test_an_empty_table_gives_an_empty_one(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = stage(length_packing.word_pieces(docs, read_vocabulary("word_bpe_49k.json").decode()), "pieces")
    assert length_packing.pack_by_length(pieces).count() == 0
