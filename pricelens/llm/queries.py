"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    bpe,
    divergence,
    hash_search,
    language_id,
    length_packing,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secrets,
    tree_search,
)
from pricelens.llm.common import held_out, hashed_sample, prepare, stage
from pricelens.llm.tokens import read_vocabulary
from pricelens.llm.vectors import finite

#: Labelled documents that the quality model is fitted on, at most.
LABELLED_DOCS = 3000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled three quarters."""
    prepare(spark)
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    known = language_id.language_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language_id.identify_language(F.col("text"), known).alias("found")).select(
        "doc_id", "held_out", "found.*")


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_DOCS) -> dict | None:
    """A quality model from about ``rows`` labelled documents that aren't held out.

    A document with contradictory labels teaches nothing."""
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
             .where("quality = most").select("doc_id", "quality"))
    sample = hashed_sample(known, F.col("doc_id"), rows, known.count())
    return quality.train_quality_model(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    prepare(spark)
    docs = read(spark, tables_dir, "documents")
    model = quality_model(docs, read(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    return pack_texts(read(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_texts(docs: DataFrame) -> DataFrame:
    """The token ids of each piece of each document and their place in training sequences of 1024 tokens."""
    return packing.pack(stage(packing.tokenized_pieces(docs, read_vocabulary("byte_bpe_50k.tiktoken")), "pieces", "zstd"))


def documents_packed_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer = read_vocabulary("word_bpe_49k.json").decode()
    pieces = stage(length_packing.word_pieces(read(spark, tables_dir, "documents"), tokenizer), "word-pieces", "zstd")
    return length_packing.pack_by_length(pieces).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every source of documents differs from the others of its language, and in which terms."""
    return divergence.source_divergence(read(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document's token ids and of the bytes they decode to."""
    vocabulary = read_vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(read(spark, tables_dir, "documents"), vocabulary)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


#: Base kinds of secrets and the one the Markov models add.
SECRET_KINDS = (*(p[0] for p in secrets.PATTERNS), secrets.RANDOM)
#: Documents whose words stand for ordinary text when the secret models are trained.
WORD_DOCS = 300


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    sample = hashed_sample(docs, F.col("doc_id"), WORD_DOCS, docs.count())
    model = secrets.train_random_model(secrets.random_strings(spark).unionByName(secrets.ordinary_words(sample)))
    found = secrets.find_secrets(docs, model)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(secrets.PATTERNS)],
                        F.sha2(secrets.span_list(F.col("base"), SECRET_KINDS), 256).alias("base_sha256"),
                        secrets.span_list(F.array_sort(F.concat("base", "added")), SECRET_KINDS).alias("spans"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and the number of documents it is linked with."""
    return near_duplicates.join_similar(read(spark, tables_dir, "documents"))


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by hashing."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    usable = vectors.where(finite(F.col("vector"))).where(F.exists("vector", lambda x: x != 0))
    return hash_search.search_by_hashing(usable, usable.where("id % 20 = 0"))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, exactly, on components in steps of 1/1024."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    steps = vectors.where(finite(F.col("vector"))).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * 1024)))
    return tree_search.search_exactly(steps, steps.where("id % 100 = 0"))


#: Documents with digits that the personal-data model is fitted on, about.
PERSONAL_DOCS = 2000


def personal_data_model(docs: DataFrame, rows: int = PERSONAL_DOCS) -> dict | None:
    signed = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    return personal_data.train_personal_data(hashed_sample(signed, F.col("text"), rows, signed.count()))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how many of each kind, and where."""
    prepare(spark)
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text"), personal_data_model(docs)).alias("f")).select(
        "doc_id", "f.*")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    order = F.array(*[F.lit(k) for k in personal_data.KINDS])
    in_order = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed(in_order).alias("spans"))
