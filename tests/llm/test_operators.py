"""The corpus operators on small rows, odd ones among them, against brute force and round trips.

All texts, addresses, numbers and keys here are made up for the tests.
"""

import hashlib
import os
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm import (
    bpe,
    hash_search,
    language_id,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secrets,
    tree_search,
)
from pricelens.llm.common import hashed_sample, stage
from pricelens.llm.tokens import bpe as encoding
from pricelens.llm.tokens import read_vocabulary

DOCS = "doc_id long, text string, runs string, key int"
ODD = ["", None, " ", "\n\n", "a  b \n c\t d", "é ü\x1c ñ  x", "\u0001 \u0002", "<|endoftext|> it's", "word " * 20_000, "🙂 a b"]


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count))


def table(spark, texts, first=1):
    return spark.createDataFrame([(first + i, t, "other", 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return table(spark, ODD).union(spark.createDataFrame([(None, "no id", None, None), (1, "", "x", 1)], DOCS))


def test_bpe_round_trip_equals_the_library(odd_docs):
    vocabulary = read_vocabulary("byte_bpe_multi_50k.tiktoken")
    rows = bpe.encode(odd_docs, vocabulary, block_chars=50).select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("t")).collect()
    texts = sorted((t or "") for t in [*ODD, "no id", ""])
    assert sorted(bytes(r["t"]).decode() for r in rows) == texts
    known = encoding(vocabulary)
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == known.encode_ordinary(bytes(r["t"]).decode()) for r in rows)


def test_pieces_are_the_tokenizers_ids_and_fill_sequences_without_gaps(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = stage(packing.tokenized_pieces(odd_docs.where("doc_id > 1"), read_vocabulary("byte_bpe_50k.tiktoken"), 64), "pieces")
    packed = packing.pack(pieces, 64, group_pieces=100).collect()
    for doc_id, text in enumerate(ODD[1:], 2):
        own = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] == 64 for r in own[1:])
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for a, b in pairwise(places):
        assert b[1] == (a[1] + a[2] if a[0] == b[0] else 0)
    assert max(a + n for _, a, n in places) <= 64


def test_training_sequences_hold_the_texts(spark, odd_docs):
    docs = odd_docs.where("doc_id > 1")
    known = encoding(read_vocabulary("byte_bpe_50k.tiktoken"))
    found = {}
    for r in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect():
        found[r["doc_id"]] = found.get(r["doc_id"], []) + np.frombuffer(r["ids"], "<u4").tolist()
    assert {i: known.decode(ids[:-1]) for i, ids in found.items()} == {i: t or "" for i, t in enumerate(ODD[1:], 2)}


def test_packing_leaves_little_room():
    lengths = np.random.default_rng(3).integers(1, 1025, 4000)
    bins, _ = packing.place(lengths, 1024)
    assert np.bincount(bins, lengths).max() <= 1024
    assert bins.max() + 1 <= 1.02 * lengths.sum() / 1024 + 1


def test_similar_texts_share_a_class_and_links_are_counted(spark):
    text = words(1, 100)
    near = [" ".join(["new" + str(k), *text.split()[1:]]) for k in range(150)]  # more than one tile
    docs = table(spark, [text, text, *near, words(2, 100), "two words", "two words", "", None])
    rows = {r["doc_id"]: r for r in near_duplicates.join_similar(docs).collect()}
    assert all(rows[i]["class_id"] == 1 and rows[i]["n_links"] == 151 for i in range(1, 153))
    assert (rows[153]["class_id"], rows[153]["n_links"]) == (153, 0)
    assert [rows[i]["class_id"] for i in range(154, 158)] == [154, 154, 156, 157]
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 153, 154, 156, 157]


def test_later_copies_of_passages_go(spark):
    passage, short = words(3, 60), words(4, 12)
    parts = [words(5, 20), words(6, 20), words(7, 20)]
    docs = table(spark, [f"{short}\n{passage}\nend", f"start\n{passage}\n{short}", f"{short}\n" + "\n".join(parts),
                         "x\n" + "\n\n".join(parts) + "\ny", f"{passage}\n{passage}", "", None, short])
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows[1]["text"] == f"{short}\n{passage}\nend"
    assert rows[2]["text"] == f"start\n{short}"
    assert rows[4]["text"] == "x\ny" and rows[4]["lines_removed"] == 5
    assert rows[5]["text"] == "" and rows[6]["text"] == "" and rows[7]["text"] is None and rows[8]["text"] == short
    assert rows[1]["runs"] == "other"


def test_passages_go_wherever_in_a_line_they_start_and_end(spark):
    passage, early, late = words(8, 60).split(), words(9, 40), words(10, 40)
    whole, lined = " ".join(passage), "\n".join(" ".join(passage[i:i + 7]) for i in range(0, 60, 7))
    docs = table(spark, [f"{early} {' '.join(passage[:30])} other", f"a {whole} b", f"c d {whole} e\nf", f"g\nh {lined} i\n\nj",
                         f"k {' '.join(passage[:49])} l", " ".join(["m"] * 200), f"{late}\n{whole}"])
    rows = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows[2] == f"a {whole} b"  # the first document holds only half of it
    assert rows[3] == "c d e\nf" and rows[4] == "g\nh\ni\n\nj" and rows[7] == late
    assert rows[5] == f"k {' '.join(passage[:49])} l" and rows[6] == " ".join(["m"] * 50)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<long>")


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-9, 9, (400, 8))
    x[50:150] = x[50]  # many equal vectors
    data = vectors(spark, [(i, v.tolist()) for i, v in enumerate(x)] + [(3, x[3].tolist()), (None, [1] * 8), (900, [5])])
    found = {}
    for r in tree_search.search_exactly(data, data.where("id % 25 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 400, 25):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        assert found[q] == [(i, scores[i]) for i in best]
    assert 900 not in found  # nothing else has its length
    assert tree_search.search_exactly(data.limit(0), data.limit(0)).count() == 0


def test_hash_search_reaches_its_recall_with_exact_scores(spark):
    x = np.random.default_rng(6).normal(size=(1500, 16)) * np.random.default_rng(7).uniform(0.5, 2, (1500, 1))
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    rows = hash_search.search_by_hashing(data, data.where("id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 1500, 20):
        own = [r for r in rows if r["query_id"] == q]
        assert [r["rank"] for r in sorted(own, key=lambda r: r["rank"])] == list(range(1, 11))
        assert all(abs(r["score"] - x[q] @ x[r["vec_id"]]) < 1e-9 for r in own)
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 750
    assert hash_search.search_by_hashing(data.limit(0), data.limit(0)).count() == 0


def test_hash_search_compares_each_vector_once_where_neighbours_are_far():
    x = np.random.default_rng(3).normal(size=(20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids, asked = np.arange(len(x)), slice(0, 300)
    distance = hash_search.neighbour_distance(x[:4096], 1.0, len(x), 20)
    found, scores = hash_search.nearest_in_tile(x[asked], ids[asked], x, ids, 20, 1.0, distance, 0.95)
    products = x[asked] @ x.T
    np.fill_diagonal(products, -np.inf)
    nearest = np.argsort(-products, 1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, nearest, strict=True)]) >= 0.9
    assert all(len(set(row)) == 20 for row in found)
    cells = np.unique(np.floor(hash_search.places(x)), axis=0)
    assert hash_search.visited(hash_search.places(x[asked]), cells, distance, 0.95).mean() < 0.6


def test_hash_search_fills_up_queries_whose_cells_are_empty(spark):
    x = np.random.default_rng(8).normal(size=(300, 16))
    x[0] *= 1000  # next to it all others are almost one point
    for rows, k in ((x, 20), (x[1:13], 20)):
        data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, vector array<double>")
        found = {}
        for r in hash_search.search_by_hashing(data, data.where("id % 5 = 0"), k).collect():
            found.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert {q: len(ids) for q, ids in found.items()} == dict.fromkeys(range(0, len(rows), 5), min(k, len(rows) - 1))


def test_secrets_by_pattern_and_by_likelihood(spark):
    digest = hashlib.sha256(b"made up").hexdigest()
    texts = [f'é🙂 Token = "{digest}" x', "AKIA" + "Q7" * 9, "token=short", "secret:token:abcdefgh", "nothing to see",
             "kQ9zX2vLr8TmW4bNc7YpJ5hG", "internationalization-settings", None, "\u0001 api_key=abcdef\u0002"]
    model = secrets.train_random_model(secrets.random_strings(spark, 300).union(
        spark.createDataFrame([(w, False) for w in (" ".join(texts[4:5] * 50) + " international settings organisation localization").split()], "text string, is_random boolean")))
    rows = {r["doc_id"]: [[(s["kind"], s["start"], s["end"]) for s in r[c]] for c in ("base", "added")]
            for r in secrets.find_secrets(table(spark, texts), model).collect()}
    assert rows[1][0] == [(0, 3, 12 + 64), (2, 12, 12 + 64)]
    assert rows[2][0] == [(1, 0, 22)]
    assert rows[3] == rows[5] == rows[8] == [[], []] and rows[4][0] == []
    assert rows[6] == [[], [(3, 0, 24)]] and rows[7] == [[], []]
    assert rows[9][0] == [(0, 2, 16)]


def test_personal_data_is_found_repeated_and_masked(spark):
    card = "4000000000000002"
    texts = [f"mail a.b@mail.example.com now {card} or +1 (555) 555-0100.", f"from 10.0.0.1 {card} on", "in 2024 about 3.5 of 12", "", None]
    model = personal_data.train_personal_data(table(spark, [texts[0], texts[2]] * 30))
    docs = table(spark, texts)
    rows = {r["doc_id"]: r for r in docs.select("doc_id", personal_data.find_personal_data(F.col("text"), model).alias("f"),
                                                 personal_data.mask_personal_data(F.col("text"), model).alias("m")).collect()}
    assert [s["kind"] for s in rows[1]["f"]["base"]] == ["email", "card", "phone"]
    assert rows[1]["m"] == "mail [EMAIL] now [CARD] or [PHONE]."
    # The pattern joins the address's last part to the number and then drops both; the field finds it.
    assert [s["kind"] for s in rows[2]["f"]["base"]] == ["ip"] and rows[2]["m"] == "from [IP] [CARD] on"
    assert rows[3]["m"] == texts[2] and rows[4]["m"] == "" and rows[5]["m"] is None


def test_language_and_quality_on_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    known = language_id.language_dictionaries(docs.where("doc_id % 4 != 1"))
    rest = docs.where("doc_id % 4 = 1")
    right = rest.select((language_id.identify_language(F.col("text"), known)["lang_pred"] == F.col("lang")).cast("int").alias("r")).agg(F.avg("r")).first()[0]
    assert right > 0.95
    labelled = docs.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    model = quality.train_quality_model(labelled.where("doc_id % 4 != 1").select("text", "quality"))
    rows = labelled.where("doc_id % 4 = 1").select("quality", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert sum((r["s"] >= 0.7) == r["quality"] for r in rows) > 0.95 * len(rows)


def test_a_language_of_many_copies_has_a_dictionary(spark):
    copies = spark.range(10_000).select(F.concat(F.lit("made up text "), F.col("id") % 3).alias("text"), F.lit("xx").alias("lang"))
    assert language_id.language_dictionaries(copies)["xx"].count(b"made up") == 3
    assert 2 < hashed_sample(spark.range(20_000_000), F.col("id"), 10, 20_000_000).count() < 25


def test_odd_and_missing_rows_have_defined_results(odd_docs):
    rows = odd_docs.select("text", language_id.identify_language(F.col("text"), {"xx": b"word words"})["lang_pred"].alias("l"),
                           quality.quality_score(F.col("text"), None).alias("q")).collect()
    assert all(r["q"] == 0.5 and (r["l"] == "xx") == any(c.isalpha() for c in r["text"] or "") for r in rows)
    none = odd_docs.limit(0)
    assert language_id.language_dictionaries(none.withColumn("lang", F.lit("a"))) == {}
    assert quality.train_quality_model(none.withColumn("quality", F.lit(1))) is None
    assert personal_data.train_personal_data(none) is None
    assert near_duplicates.join_similar(none).count() == line_dedup.remove_repeated_lines(none).count() == 0
    assert packing.pack(stage(packing.tokenized_pieces(none, read_vocabulary("byte_bpe_50k.tiktoken")), "none")).count() == 0
