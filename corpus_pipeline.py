"""Corpus preparation, from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
stored and read again as the next stage's documents.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.near_documents import one_of_each
from sessionrec.llm.packing import pack, token_pieces
from sessionrec.llm.personal_data import redacted
from sessionrec.llm.quality_classifier import document_statistics, learn, text_score
from sessionrec.llm.quality_rules import accepted
from sessionrec.llm.tables import read, store, tokenizer_file


def classified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = learn(document_statistics(docs), read(spark, folder, "labels"))
    return docs.where(text_score(model)(F.col("text")) >= 0.5)


def ruled(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return accepted(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return docs.withColumn("text", redacted(F.col("text")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each piece of each document, with its place in the training sequences."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", classified),
    ("quality rules", ruled),
    ("near-duplicates", deduplicated),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
