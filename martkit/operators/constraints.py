"""Constraint reports.

Parquet tables enforce no NOT NULL, primary-key or foreign-key rule, so the
mart checks them as queries: one output row per offending row and rule.
Uniqueness is an aggregate joined back on the key; a reference check is an
anti join against the referenced keys, which Spark broadcasts when small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, columns: Sequence[str], report: Sequence[str],
                        prefix: str = "not_null:") -> list[DataFrame]:
    return [df.where(F.col(c).isNull()).select(*report, F.lit(prefix + c).alias("rule"))
            for c in columns]


def unique_violations(df: DataFrame, key: str, report: Sequence[str],
                      rule: str | None = None) -> DataFrame:
    """Every row whose ``key`` value occurs on more than one row."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1).select(F.col(key).alias("_dup")))
    return (df.join(repeated, df[key] == repeated["_dup"], "left_semi")
            .select(*report, F.lit(rule or f"unique:{key}").alias("rule")))


def reference_violations(df: DataFrame, column: str, parent: DataFrame, parent_key: str,
                         report: Sequence[str], rule: str | None = None) -> DataFrame:
    """Rows whose non-null ``column`` is absent from ``parent.parent_key``."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return (df.where(F.col(column).isNotNull())
            .join(keys, df[column] == keys["_pk"], "left_anti")
            .select(*report, F.lit(rule or f"fk:{column}").alias("rule")))


def check_constraints(df: DataFrame, report: Sequence[str], not_null: Sequence[str] = (),
                      unique: Sequence[str] = (),
                      references: Sequence[tuple[str, DataFrame, str]] = ()) -> DataFrame:
    """All violations of the given rules, one row per row and broken rule."""
    parts = not_null_violations(df, not_null, report)
    parts += [unique_violations(df, k, report) for k in unique]
    parts += [reference_violations(df, c, p, pk, report) for c, p, pk in references]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
