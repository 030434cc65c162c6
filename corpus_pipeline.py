"""Cleaning and packing of a text corpus, stage by stage.

``STAGES`` names each stage with its function of ``(spark, docs, root)``. Each works on
what the stage before it kept; all but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm.near_duplicates import without_near_duplicates
from loyalflow.llm.packing import pack_documents
from loyalflow.llm.quality_rules import without_low_quality
from loyalflow.llm.repeated_passages import without_repeated_passages
from loyalflow.llm.secrets import without_secrets
from loyalflow.sources.sinks import fresh_folder


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the lengths of their changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a quality rule rejects, null and empty texts among them."""
    return without_low_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Null and empty texts resemble nothing and stay."""
    return without_near_duplicates(docs, n_words=5)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left. Other texts, null and empty ones included, stay as they are."""
    return _measured(without_repeated_passages(docs))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of credentials. Null and empty texts stay as they are."""
    return _measured(without_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in training sequences; a null or empty text has its closing token only."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``root/documents.parquet``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
