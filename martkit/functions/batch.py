"""Shaping a source batch before it is merged.

A load batch must hold at most one row per business key.  ``latest_per_key``
reduces it with an ordinary aggregate: Spark combines rows map-side before
the shuffle, so a key that holds a large share of the rows costs no more than
any other, and nothing is ever collected into one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeys(ValueError):
    """A batch holds a business key on more than one distinct row."""


def key_present(keys: Sequence[str]) -> Column:
    """True when no part of the key is null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Keep one copy of each set of identical rows."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   identity: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key: the greatest by ``order``, nulls lowest.

    Remaining ties are broken by the other columns, so the choice is the same
    on every run.  Rows with a null key part are all kept, each distinct row
    once.  Exact repeats need no separate pass for keyed rows, because only
    one row per key survives.  ``identity`` names a column that tells rows
    apart only for that distinct step (such as the raw source row behind a
    staged row); it is dropped from the result.  ``columns`` names the only
    columns to return: keyed rows then carry just those and the order columns
    through the shuffle, and ties are broken by them alone.
    """
    keys = list(keys)
    if columns is not None:
        unkeyed = df.where(~key_present(keys)).dropDuplicates().select(*columns)
        narrow = df.select(*[c for c in df.columns if c in {*keys, *order, *columns}])
        return _latest_keyed(narrow, keys, order).select(*columns).unionByName(unkeyed)
    if identity is not None:
        keyed_in = df.drop(identity)
        unkeyed = df.where(~key_present(keys)).dropDuplicates().drop(identity)
        return _latest_keyed(keyed_in, keys, order).unionByName(unkeyed)
    return _latest_keyed(df, keys, order).unionByName(df.where(~key_present(keys)).dropDuplicates())


def _latest_keyed(df: DataFrame, keys: list[str], order: Sequence[str]) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    ranked = list(order) + [c for c in others if c not in order]
    present = key_present(keys)
    best = (df.where(present)
            .groupBy(*keys)
            .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c)
                         for c in df.columns])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one distinct row, with that row count."""
    keys = list(keys)
    return (df.where(key_present(keys)).dropDuplicates()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def reduce_batch(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 on_duplicate: str = "latest") -> DataFrame:
    """Make a batch safe to merge.

    ``on_duplicate='latest'`` keeps the latest row per key.  ``'error'``
    drops exact repeats and raises :class:`DuplicateKeys` when a key still
    occurs twice; the check is one aggregate that returns at most one row.
    """
    if on_duplicate == "latest":
        return latest_per_key(df, keys, order)
    if on_duplicate != "error":
        raise ValueError(f"unknown on_duplicate policy {on_duplicate!r}")
    clash = duplicate_keys(df, keys).limit(1).collect()
    if clash:
        raise DuplicateKeys(f"key {[clash[0][k] for k in keys]} occurs on "
                            f"{clash[0]['row_count']} distinct rows")
    return df.dropDuplicates()
