"""Joining a large, skewed fact side to a dimension.

When the dimension is small (Spark's size estimate of its plan is under the
broadcast threshold), it is broadcast and skew does not matter.  Otherwise
the join shuffles both sides, and a key that holds a large share of the fact
rows would land in one task.  Such hot keys are found with one aggregate over
the fact keys (map-side combined).  There are at most
``fact rows / hot_rows`` of them, so the list has a size bound and is
broadcast.  A hot key's fact rows are spread over ``salts`` salt values by a
hash of the row; only that key's dimension rows are copied once per salt.
Every other key joins with salt 0, so the dimension is not multiplied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_SALTS = 32


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimized plan, in bytes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def broadcast_limit(spark: SparkSession) -> int:
    """The broadcast threshold in bytes (-1 when broadcasting is off)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(text[: -len(suffix)]) * units[suffix]
    return int(text)


def hot_keys(fact: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys of ``fact`` holding at least ``hot_rows`` rows (at most rows / hot_rows keys)."""
    return (fact.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= hot_rows).select(F.col(key).alias("_hot")))


def dimension_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str = "inner", hot_rows: int = DEFAULT_HOT_ROWS,
                   salts: int = DEFAULT_SALTS,
                   also: Callable[[DataFrame, DataFrame], Column] | None = None) -> DataFrame:
    """``fact`` joined to ``dim`` on ``fact_key == dim_key`` (inner or left).

    ``also(fact, dim)`` adds a condition on each pair, such as a validity
    range; in a left join a fact row whose key matches only pairs failing it
    still comes out once, with nulls.  The result has the columns of both
    sides; ``dim_key`` is kept.
    """
    if how not in ("inner", "left"):
        raise ValueError("a dimension join is inner or left")
    limit = broadcast_limit(fact.sparkSession)
    if 0 <= estimated_bytes(dim) <= limit:
        cond = fact[fact_key] == dim[dim_key]
        if also is not None:
            cond = cond & also(fact, dim)
        return fact.join(F.broadcast(dim), cond, how)
    hot = F.broadcast(hot_keys(fact, fact_key, hot_rows))
    flagged = fact.join(hot, fact[fact_key] == hot["_hot"], "left")
    salt = F.when(F.col("_hot").isNotNull(),
                  F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts)))
    salted_fact = flagged.withColumn("_salt", F.coalesce(salt, F.lit(0))).drop("_hot")
    dim_flagged = dim.join(hot, dim[dim_key] == hot["_hot"], "left")
    copies = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))
                    ).otherwise(F.array(F.lit(0)))
    salted_dim = dim_flagged.withColumn("_dsalt", F.explode(copies)).drop("_hot")
    cond = ((salted_fact[fact_key] == salted_dim[dim_key])
            & (salted_fact["_salt"] == salted_dim["_dsalt"]))
    if also is not None:
        cond = cond & also(salted_fact, salted_dim)
    return salted_fact.join(salted_dim, cond, how).drop("_salt", "_dsalt")
