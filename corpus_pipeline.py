"""Prepare a corpus for training: identify languages, remove copies, mask secrets, pack sequences.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs, tables_dir)`` that
works on everything its predecessor kept. All but the last return documents with the columns
they came with; the last returns where each piece of each document lies in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.exact import drop_copies, exact_duplicates
from tarmac.llm.language import document_profiles, language_column
from tarmac.llm.packing import pack_documents, read_vocabulary
from tarmac.llm.secrets import mask_column
from tarmac.llm.simhash import near_duplicates
from tarmac.session import saved
from tarmac.sources.tables import read_table

#: A text scores below this only if it resembles none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the labelled
    documents are written in. Without any labelled document nothing is dropped."""
    profiles = document_profiles(docs)
    if not profiles.languages:
        return docs
    return docs.where(language_column(profiles)(F.col("text")).score >= LEAST_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = near_duplicates(docs)
    return drop_copies(docs, found.select("doc_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Overwrite secrets with asterisks; every document stays, at its length."""
    masked = F.when(F.col("text").isNotNull(), mask_column()(F.col("text")).text)
    return docs.withColumn("text", masked)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all remaining documents in sequences of 4096."""
    return pack_documents(docs, read_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
