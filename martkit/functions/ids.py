"""Surrogate ids for inserted rows.

A global ``row_number`` would pull every row into one partition, and
``monotonically_increasing_id`` changes when partitioning changes, so a
recomputed task could hand out other ids.  Instead each row goes to one of
``buckets`` hash buckets and is numbered inside its bucket in a total order of
its own values.  Bucket ``b`` hands out ``start + b``, ``start + b + buckets``,
``start + b + 2 * buckets`` and so on: the ids are distinct, all at least
``start``, identical on every recomputation, and need no counting pass.  Gaps
between buckets are allowed; only uniqueness matters to a surrogate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def next_id(df: DataFrame, id_col: str) -> int:
    """The first id above every id in ``df`` (1 for an empty table)."""
    top = df.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def id_buckets(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_BUCKETS))), 1)


def assign_ids(df: DataFrame, id_col: str, start: int, buckets: int | None = None,
               ignore: tuple[str, ...] = ()) -> DataFrame:
    """Fill ``id_col`` of every row with a fresh id of at least ``start``.

    Columns in ``ignore`` do not influence which id a row gets.
    """
    buckets = buckets or id_buckets(df.sparkSession)
    others = [c for c in df.columns if c != id_col and c not in ignore]
    sortable = [c for c in others if _orderable(df, c)]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in others]), F.lit(buckets))
    order = [F.xxhash64(*[F.col(c) for c in others]), F.hash(*[F.col(c) for c in others])]
    order += [F.col(c).asc_nulls_first() for c in sortable]
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    new_id = (F.lit(start) + F.col("_bucket") + (F.col("_n") - 1) * F.lit(buckets)).cast("bigint")
    return numbered.select(*[new_id.alias(c) if c == id_col else F.col(c) for c in df.columns])


def _orderable(df: DataFrame, name: str) -> bool:
    from pyspark.sql import types as T

    def ok(t):
        if isinstance(t, T.MapType) or isinstance(t, T.VariantType):
            return False
        if isinstance(t, T.ArrayType):
            return ok(t.elementType)
        if isinstance(t, T.StructType):
            return all(ok(f.dataType) for f in t.fields)
        return True

    return ok(df.schema[name].dataType)
