"""The whole way from documents to training sequences, on rows with nulls, repeated texts and odd characters."""

import corpus_pipeline


def test_sequences_are_gapless_and_hold_known_documents(spark, odd):
    ids = {r["doc_id"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, odd).collect()
    assert rows and {r["doc_id"] for r in rows} <= ids
    sequences, documents = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    for pieces in [*sequences.values(), *documents.values()]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
    assert all(sum(length for _, length in pieces) <= 1024 for pieces in sequences.values())


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        assert function(spark, docs.limit(0), odd).columns == docs.columns, name
