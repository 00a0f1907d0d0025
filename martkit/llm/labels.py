"""Joining labels and splitting labelled documents for learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def with_label(rows: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """The rows that have a label of 0 or 1, with it as ``label``."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("_label_id"))
    known = known.agg(F.max(F.col(label).cast("int")).alias("label"))
    return rows.join(known, rows[id_col] == known["_label_id"]).drop("_label_id")
