"""The previous row of the same key, without putting a key in one task.

A window partitioned by the key puts all of a key's rows in one task, which
fails when one key holds a large share of the rows.  Here rows are
range-partitioned by (key, order) instead, so a hot key spans many
partitions.  The partition number is written with the rows once, so both
steps below see the same layout:

1. ``lag`` within each range partition (partitions are balanced by the range
   bounds, whatever the keys);
2. the first row of each partition takes the last row of the nearest earlier
   non-empty partition as its previous row.  That table has one row per
   partition, a fixed bound, and is broadcast.

A row's previous row counts only when it has the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import new_run_dir

PID, POS, HAS_PREV = "_pid", "_pos", "_has_prev"


def prev_name(column: str) -> str:
    return f"_prev_{column}"


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``_prev_<c>`` for each ``carry`` column and ``_has_prev``.

    Rows are ordered by ``order`` within each key, ascending with nulls
    first; the order should be total (ties are broken arbitrarily).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys, order, carry = list(keys), list(order), list(carry)
    sort = [F.col(c).asc_nulls_first() for c in keys + order]
    ranged = df.repartitionByRange(n, *sort).select("*", F.spark_partition_id().alias(PID))
    path = f"{new_run_dir(spark, 'ordered')}/rows"
    ranged.write.parquet(path)
    rows = spark.read.parquet(path)

    w = Window.partitionBy(PID).orderBy(*sort)
    inner = rows.select("*", F.row_number().over(w).alias(POS),
                        *[F.lag(c).over(w).alias("_lk_" + c) for c in keys],
                        *[F.lag(c).over(w).alias(prev_name(c)) for c in carry])
    same = F.lit(True)
    for k in keys:
        same = same & F.col("_lk_" + k).eqNullSafe(F.col(k))
    has_prev = (F.col(POS) > 1) & same
    inner = inner.select(*[F.when(has_prev, F.col(c)).alias(c) if c in
                           [prev_name(x) for x in carry] else F.col(c) for c in inner.columns],
                         has_prev.alias(HAS_PREV))

    # The last row of every partition, then the last row before each partition.
    last = F.max_by(F.struct(*[F.col(c) for c in keys + carry]),
                    F.struct(*[F.col(c) for c in keys + order]))
    lasts = rows.groupBy(PID).agg(last.alias("_last"))
    before = F.broadcast(lasts.select(
        F.col(PID), F.lag("_last").over(Window.orderBy(PID)).alias("_before")))

    firsts = inner.where(F.col(POS) == 1).drop(*[prev_name(c) for c in carry], HAS_PREV)
    firsts = firsts.join(before, PID, "left")
    same_first = F.col("_before").isNotNull()
    for k in keys:
        same_first = same_first & F.col(f"_before.{k}").eqNullSafe(F.col(k))
    fixed = firsts.select(
        *[c for c in firsts.columns if c != "_before"],
        *[F.when(same_first, F.col(f"_before.{c}")).alias(prev_name(c)) for c in carry],
        same_first.alias(HAS_PREV))
    out = inner.where(F.col(POS) > 1).unionByName(fixed)
    return out.drop(PID, POS, *["_lk_" + k for k in keys])


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               name: str = "_max_before", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows of the same key that come
    strictly earlier in ``order`` (null for a key's first row).

    The order must be distinct within a key (aggregate ties first).  Rows are
    range-partitioned by (key, order); a running maximum runs inside each
    partition per key, and the maximum carried from earlier partitions comes
    from a table of one row per (partition, key), where a key has at most one
    row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys, order = list(keys), list(order)
    sort = [F.col(c).asc_nulls_first() for c in keys + order]
    ranged = df.repartitionByRange(n, *sort).select("*", F.spark_partition_id().alias(PID))
    path = f"{new_run_dir(spark, 'ordered')}/rows"
    ranged.write.parquet(path)
    rows = spark.read.parquet(path)
    inside = (Window.partitionBy(PID, *keys).orderBy(*[F.col(c) for c in order])
              .rowsBetween(Window.unboundedPreceding, -1))
    running = rows.withColumn("_inside", F.max(value).over(inside))
    per = rows.groupBy(PID, *keys).agg(F.max(value).alias("_part_max"))
    earlier = (Window.partitionBy(*keys).orderBy(PID)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per.select(PID, *keys, F.max("_part_max").over(earlier).alias("_carried"))
    out = running.join(carried, [PID, *keys], "left")
    return out.withColumn(name, F.greatest("_inside", "_carried")).drop(
        PID, "_inside", "_carried")


def number_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  name: str = "_no", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ``order`` within each key.

    Like :func:`max_before`, a range-partitioned scan: rows are numbered
    inside each partition per key, and each (partition, key) adds the count of
    the key's rows in earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys, order = list(keys), list(order)
    sort = [F.col(c).asc_nulls_first() for c in keys + order]
    ranged = df.repartitionByRange(n, *sort).select("*", F.spark_partition_id().alias(PID))
    path = f"{new_run_dir(spark, 'ordered')}/rows"
    ranged.write.parquet(path)
    rows = spark.read.parquet(path)
    inside = Window.partitionBy(PID, *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = rows.withColumn("_inside", F.row_number().over(inside))
    per = rows.groupBy(PID, *keys).agg(F.count(F.lit(1)).alias("_part_rows"))
    earlier = (Window.partitionBy(*keys).orderBy(PID)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per.select(PID, *keys,
                         F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)).alias("_carried"))
    out = numbered.join(carried, [PID, *keys], "left")
    return out.withColumn(name, (F.col("_inside") + F.col("_carried")).cast("int")).drop(
        PID, "_inside", "_carried")
