"""Replaying a sequence of daily batches onto a table in one pass.

A daily schedule applies batch ``d`` to the table the batch before left.  What
happens to a key depends only on its own rows and its own batch rows, so the
replay is a fold per key instead of one full merge per day:

1. The open rows of keys that occur in a batch, and the batch rows, are reduced
   to narrow control columns (id, hash, start, source date) and grouped by key.
   A key holds at most a few open rows and one batch row per day.
2. ``F.aggregate`` walks each key's days in order with the merge rules and gives
   the key's *changes*: which row was inserted, overwritten or closed on which
   day, and which batch row its fields come from.
3. Joins with the target and the batch rebuild the full rows of the changes,
   and inserted rows get the usual bucketed ids.

A row that never changes is neither folded nor written again.  The changes are
all that happened, so the table after any day is the target with the changes up
to that day (:func:`with_changes`).  Rows without a key are inserted on their
day without grouping.  A batch row whose day is null comes before all days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.batch import key_present
from martkit.functions.ids import assign_ids, next_id
from martkit.operators.scd import MergeRules
from martkit.session import new_run_dir
from martkit.spec import ACTION

DAY = "_day"          # the arrival day of a batch row, and of a change
DAY_NO = "_day_no"    # the same as a number, lowest for a null day
NO_DAY = -(1 << 31)


def day_number(day: Column) -> Column:
    """Days since 1970-01-01; a null day comes before all others."""
    return F.coalesce(F.unix_date(day), F.lit(NO_DAY))


def _day(number: Column) -> Column:
    return F.when(number != NO_DAY, F.date_from_unix_date(number))


def with_changes(base: DataFrame, changes: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """``base`` with the last of each row's ``changes``, which may be new rows.

    Only the ids of changed rows are compared with the base, so it is read once
    and not shuffled while those are few.
    """
    last = changes.groupBy(id_col).agg(
        F.max_by(F.struct(*base.columns), F.struct(*order)).alias("_row")).select("_row.*")
    return base.join(changes.select(id_col).distinct(), id_col, "left_anti").select(base.columns).unionByName(last)


@dataclass
class Replayed:
    """The table before a replay and all changes the replay made."""

    target: DataFrame
    changes: DataFrame
    id_col: str

    def version(self, day: dt.date | None = None) -> DataFrame:
        """The table after ``day`` (after the last day when ``day`` is None)."""
        changes = self.changes
        if day is not None:
            changes = changes.where(F.col(DAY_NO) <= day_number(F.lit(day.isoformat()).cast("date")))
        return with_changes(self.target, changes, self.id_col, [DAY_NO])

    def daily_counts(self) -> DataFrame:
        """Rows inserted, overwritten and closed on each day."""
        return self.changes.groupBy(F.col(DAY).alias("day")).agg(
            F.count_if(F.col(ACTION) == "insert").alias("inserted"),
            F.count_if(F.col(ACTION) == "overwrite").alias("overwritten"),
            F.count_if(F.col(ACTION) == "close").alias("closed"))


# A row as the fold sees it: ``ref`` is the id of a target row; other rows are
# known by the batch row that ``made`` them.  ``filled`` is the batch row its
# fields come from, null for a target row's own.
_BATCH = "struct<no:int,own:string>"
_ROW = f"struct<ref:bigint,made:{_BATCH},filled:{_BATCH},own:string,hash:string,start:date>"
_CHANGE = f"struct<ref:bigint,made:{_BATCH},filled:{_BATCH},no:int,closed_on:date,action:string>"


def _row(ref: Column, made: Column, filled: Column, own: Column, hash_: Column, start: Column) -> Column:
    return F.struct(ref.alias("ref"), made.alias("made"), filled.alias("filled"), own.alias("own"),
                    hash_.alias("hash"), start.alias("start")).cast(_ROW)


def _apply(state: Column, b: Column, policy: int) -> Column:
    """The fold's step: merge one batch row into the open rows of its key."""
    source = F.struct(b["no"].alias("no"), b["own"].alias("own"))
    close_on = F.date_sub(b["source_day"], 1)

    def matches(r: Column) -> Column:
        return ~b["several"] | r["own"].eqNullSafe(b["own"])

    def changed(r: Column) -> Column:
        return matches(r) & F.coalesce(r["hash"] != b["hash"], F.lit(False))

    def closed(r: Column) -> Column:
        return changed(r) & F.coalesce(r["start"] < close_on, F.lit(False)) if policy == 2 else F.lit(False)

    def change(r: Column) -> Column:
        ends = closed(r)
        return F.struct(r["ref"].alias("ref"), r["made"].alias("made"),
                        F.when(ends, r["filled"]).otherwise(source).alias("filled"), b["no"].alias("no"),
                        F.when(ends, close_on).alias("closed_on"),
                        F.when(ends, "close").otherwise("overwrite").alias("action")).cast(_CHANGE)

    def kept(r: Column) -> Column:
        return F.when(changed(r), _row(r["ref"], r["made"], source, b["own"], b["hash"], r["start"])).otherwise(r)

    rows = state["open"]
    insert = ~F.exists(rows, matches) | F.exists(rows, closed)
    new = _row(F.lit(None), source, source, b["own"], b["hash"], _day(b["no"]))
    inserted = F.struct(F.lit(None).alias("ref"), source.alias("made"), source.alias("filled"), b["no"].alias("no"),
                        F.lit(None).alias("closed_on"), F.lit("insert").alias("action")).cast(_CHANGE)
    return F.struct(
        F.concat(F.transform(F.filter(rows, lambda r: ~closed(r)), kept),
                 F.when(insert, F.array(new)).otherwise(F.array().cast(f"array<{_ROW}>"))).alias("open"),
        F.concat(state["changes"], F.transform(F.filter(rows, changed), change),
                 F.when(insert, F.array(inserted)).otherwise(F.array().cast(f"array<{_CHANGE}>"))).alias("changes"))


def _fold(rows: DataFrame, batch: DataFrame, keys: list[str], policy: int) -> DataFrame:
    """The changes of each key, one row each, from narrow open rows and batch rows."""
    t = rows.select(*keys, "row", F.lit(None).alias("batch"))
    b = batch.select(*keys, F.lit(None).alias("row"), "batch")
    by_key = t.unionByName(b).groupBy(*keys).agg(F.sort_array(F.collect_list("row")).alias("open"),
                                                 F.sort_array(F.collect_list("batch")).alias("batches"))
    start = F.struct(F.col("open").cast(f"array<{_ROW}>").alias("open"),
                     F.array().cast(f"array<{_CHANGE}>").alias("changes"))
    folded = F.aggregate("batches", start, lambda state, b: _apply(state, b, policy), lambda state: state["changes"])
    return by_key.select(*keys, F.inline(folded))


def replay(target: DataFrame, batches: DataFrame, rules: MergeRules, policy: int,
           id_start: int | None = None, own: str | None = None) -> Replayed:
    """Apply daily batches (column ``_day``) in day order by SCD 1 or SCD 2.

    ``batches`` holds at most one row per (day, key) plus any null-key rows;
    each day runs with as_of = the day and run time = the day at midnight.
    ``rules.id_col`` must identify target rows.  Equals applying
    :func:`martkit.operators.scd.scd1` or ``scd2`` once per day.  With ``own``, a
    key may have several rows a day that differ in that column; such rows match
    only target rows that are equal in it.
    """
    if policy not in (1, 2):
        raise ValueError("a replay folds SCD type 1 or 2")
    roles, id_col = rules.roles, rules.id_col
    keys = list(roles.key)
    start = id_start if id_start is not None else next_id(target, id_col)

    # The batches feed the key list, the fold, the null-key inserts and the
    # rebuild; writing them once spares each of those a source scan.
    spark = target.sparkSession
    scratch = new_run_dir(spark, "replay")
    own_of = (F.col(own) if own else F.lit(None)).cast("string")
    batches.withColumns({DAY_NO: day_number(F.col(DAY)), "_own": own_of}).write.parquet(f"{scratch}/batches")
    batches = spark.read.parquet(f"{scratch}/batches")
    keyed = batches.where(key_present(keys))
    touched = target.where(F.col(roles.valid_to).isNull() & key_present(keys)).join(
        keyed.select(*keys).distinct(), keys, "left_semi").select(target.columns)

    nothing = F.lit(None).cast(_BATCH)
    rows = touched.select(*keys, _row(F.col(id_col), nothing, nothing, own_of, F.col(roles.hash).cast("string"),
                                      F.col(roles.valid_from)).alias("row"))
    narrow = keyed.select(*keys, DAY_NO, "_own", F.col(roles.hash).cast("string").alias("_hash"),
                          F.to_date(roles.time).alias("_source_day"))
    if own:
        counts = narrow.groupBy(*keys, DAY_NO).agg((F.count(F.lit(1)) > 1).alias("_several"))
        narrow = narrow.join(counts, [*keys, DAY_NO])
    else:
        narrow = narrow.withColumn("_several", F.lit(False))
    narrow = narrow.select(*keys, F.struct(F.col(DAY_NO).alias("no"), F.col("_own").alias("own"), F.col("_hash").alias("hash"),
                                           F.col("_source_day").alias("source_day"),
                                           F.col("_several").alias("several")).alias("batch"))
    _fold(rows, narrow, keys, policy).write.parquet(f"{scratch}/changes")
    changes = spark.read.parquet(f"{scratch}/changes")

    inserted = _with_new_ids(changes, batches.where(~key_present(keys)), keys, start)
    rebuilt = _rebuild(changes, inserted.where("_row is null"), touched, keyed, target, rules, keys)
    unkeyed = inserted.where("_row is not null").select("_row.*", F.col("_id"), F.struct(
        F.col(f"_row.{DAY_NO}").alias("no"), F.lit(None).cast("string").alias("own")).alias("made"))
    return Replayed(target, rebuilt.unionByName(_null_inserts(unkeyed, target, rules)), id_col)


def _with_new_ids(changes: DataFrame, unkeyed: DataFrame, keys: list[str], start: int) -> DataFrame:
    """A fresh id for each inserted row: known by key and batch row, or the whole row without a key."""
    row = F.struct(*unkeyed.columns)
    nulls = unkeyed.select(*keys, F.lit(None).cast(_BATCH).alias("made"), row.alias("_row"))
    tags = changes.where(F.col("action") == "insert").select(
        *keys, "made", F.lit(None).cast(nulls.schema["_row"].dataType).alias("_row"))
    return assign_ids(tags.unionByName(nulls).withColumn("_id", F.lit(None).cast("bigint")), "_id", start)


def _defaults(rules: MergeRules, day: Column, types: dict) -> dict[str, Column]:
    values = {"true": F.lit(True), "run_time": day.cast("timestamp_ntz"), "as_of": day}
    return {c: values[kind].cast(types[c]) for c, kind in rules.defaults if c in types}


def _rebuild(changes: DataFrame, ids: DataFrame, touched: DataFrame, batch: DataFrame,
             target: DataFrame, rules: MergeRules, keys: list[str]) -> DataFrame:
    """Full rows of the changes of rows with a key."""
    roles, id_col = rules.roles, rules.id_col
    types = {f.name: f.dataType for f in target.schema.fields}
    t = touched.select(*[F.col(c).alias("_t_" + c) for c in target.columns])
    b = batch.select(*[F.col(c).alias("_b_" + c) for c in batch.columns])
    i = ids.select(*[F.col(k).alias("_i_" + k) for k in keys], F.col("made").alias("_i_made"), "_id")

    def same_key(prefix: str) -> Column:
        return reduce(lambda x, y: x & y, [F.col(k) == F.col(prefix + k) for k in keys])

    s = changes.select(*[F.col(k) for k in keys], "ref", "made", "filled", "no", "closed_on", "action")
    s = s.join(i, same_key("_i_") & (F.col("made.no") == F.col("_i_made.no"))
               & F.col("made.own").eqNullSafe(F.col("_i_made.own")), "left")
    s = s.join(t, F.col("ref") == F.col("_t_" + id_col), "left")
    s = s.join(b, same_key("_b_") & (F.col("filled.no") == F.col("_b_" + DAY_NO))
               & F.col("filled.own").eqNullSafe(F.col("_b__own")), "left")
    is_new = F.col("ref").isNull()
    fills = _defaults(rules, _day(F.col("made.no")), types)
    cols = []
    for c, kind in types.items():
        original = F.col("_t_" + c)
        if c == id_col:
            e = F.coalesce(F.col("_id"), original)
        elif c == roles.valid_to:
            e = F.col("closed_on")
        elif c in rules.loaded:
            e = F.when(F.col("filled").isNotNull(), F.col("_b_" + c).cast(kind)).otherwise(original)
        else:
            e = F.when(is_new, fills.get(c, F.lit(None))).otherwise(original)
        cols.append(e.cast(kind).alias(c))
    return s.select(*cols, _day(F.col("no")).alias(DAY), F.col("no").alias(DAY_NO), F.col("action").alias(ACTION))


def _null_inserts(rows: DataFrame, target: DataFrame, rules: MergeRules) -> DataFrame:
    types = {f.name: f.dataType for f in target.schema.fields}
    fills = _defaults(rules, F.col(DAY), types)
    cols = []
    for c, kind in types.items():
        e = F.col("_id") if c == rules.id_col else F.col(c) if c in rules.loaded else fills.get(c, F.lit(None))
        cols.append(e.cast(kind).alias(c))
    return rows.select(*cols, DAY, DAY_NO, F.lit("insert").alias(ACTION))
