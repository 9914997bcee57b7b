"""From raw documents to training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import line_dedup, near_duplicates, personal_data, quality, queries
from pricelens.llm.common import prepare, stage


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with the length of the changed text."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, doesn't reject."""
    prepare(spark)
    model = queries.quality_model(docs, queries.read(spark, sf_dir, "labels"))
    # Without any label there is no reason to reject a document.
    return docs if model is None else docs.where(quality.quality_score(F.col("text"), model) >= 0.7)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; one with nothing new stays, empty."""
    return with_text(line_dedup.remove_repeated_lines(docs), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    prepare(spark)
    model = queries.personal_data_model(docs)
    return with_text(docs.withColumn("text", personal_data.mask_personal_data(F.col("text"), model)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document and their place in the training sequences."""
    return queries.pack_texts(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; each result is written and read again."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
