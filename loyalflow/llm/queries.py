"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and reads ``root/{table}.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm import (
    alignment, byte_pairs, language_model, near_duplicates, nearest_vectors, packing, quality_rules, ranked_search, repeated_passages, secrets,
    token_counts, toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(n: int) -> Column:
    """A document's fold among ``n``, which never changes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a word model learned from six of seven folds."""
    return language_model.score_texts(_table(spark, root, "documents"), _fold(7) == 2)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document of each that stays."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), n_words=2)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document, and whether it stays."""
    return quality_rules.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text they decode to."""
    return byte_pairs.encode_and_decode(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"), _fold(5) == 0)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of known forms, and all places found."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat an earlier one, and a digest of the text left."""
    return repeated_passages.kept_digests(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a vocabulary with word ends, and whether they exceed the context."""
    return token_counts.count_tokens(_table(spark, root, "documents"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth id."""
    return nearest_vectors.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return ranked_search.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    return alignment.align_tokens(_table(spark, root, "documents"))
