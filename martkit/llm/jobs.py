"""Corpus jobs: each reads tables from a folder and runs one operator over all their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (exact_dedup, language_id, line_dedup, near_dedup, packing, phrases, piece_bpe,
                         quality_classifier, quality_rules, sharding, token_alignment, top_k, toxicity)
from martkit.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"),
                                   read_table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector id."""
    return top_k.nearest(read_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    return quality_classifier.score_quality(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "labels"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and their decoded text."""
    return piece_bpe.encode_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the learned quality rules keep, with the counts they look at."""
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"),
                                     read_table(spark, data_dir, "labels"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language_id.identify(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a curve over language, source and length."""
    placed = sharding.place_in_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.phrases(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for the text of every document."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
