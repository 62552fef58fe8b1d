"""Cleans a document table for language-model training and tokenises what is left.

``run(spark, path)`` takes ``<path>/documents.parquet`` through all stages.  Every stage gets all
that its predecessor kept, and its result is written to the shared folder and read again, so a
lost executor never costs more than one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import decontamination, overlap_join, quality, repeated_text, tree_encoding
from ratebook.llm.queries import table, tokenizer_file
from ratebook.llm.storage import stored

# Shorter than any passage of fifty words.
REPEATED_BYTES = 200


def _measured(docs: DataFrame, text: F.Column) -> DataFrame:
    """``docs`` with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that the quality scorer, trained on this corpus, finds good."""
    return quality.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group with 80 % of their five-word shingles in common."""
    return overlap_join.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents without long passages that occur elsewhere too."""
    cut = repeated_text.without_repeated_text(docs, length=REPEATED_BYTES)
    text = F.when(F.col("n_removed") > 0, repeated_text.as_text(F.col("kept"))).otherwise(F.col("text"))
    return _measured(cut, text).select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    clean = decontamination.without_benchmark_passages(docs, table(spark, path, "benchmark"))
    return _measured(clean, F.col("text"))


def encode_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents as token ids (packed 32-bit integers), with the text that these decode to."""
    coded = tree_encoding.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"), keep_text=False)
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """The encoded documents that all stages leave."""
    docs = table(spark, path, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, path), name.replace(" ", "-"))
    return docs
