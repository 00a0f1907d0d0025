"""A training corpus from raw documents: filter, deduplicate, pack.

``run(spark, data_dir)`` applies the stages in order to the ``documents`` table
of a folder that also holds ``labels``.  Each stage's result is written to the
cluster's shared folder before the next one starts, so a lost executor costs at
most one stage.  All but the last return documents.

Null and empty texts pass the filters unless they are scored otherwise, are near
no other document, and are packed as an end id.  Rows that repeat an id and its
text are packed once.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import line_dedup, near_dedup, packing, quality_classifier, toxicity
from martkit.llm.texts import staged
from martkit.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids, which are written first so that Spark
    knows their size when it chooses the join."""
    return docs.join(staged(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def _without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each id and text.  Only texts of repeated ids are shuffled."""
    several = staged(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    repeated = docs.join(several, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(several, "doc_id", "left_anti").select(docs.columns).unionByName(repeated)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    scores = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, scores.where("predicted = 1"))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are scored as good."""
    scores = quality_classifier.score_quality(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, scores.where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones.

    A document that has nothing else goes; ``n_chars`` follows the new text.
    """
    found = line_dedup.remove_repeated_lines(docs)
    left = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of it."""
    return _without(_without_repeats(docs), near_dedup.near_duplicates(docs).where("not kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids and their place in training sequences."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
