"""Change detection and slowly-changing-dimension merges.

Every policy is a projection of one classification: the target's keyed rows
full-outer-joined to the batch on the business key.  With ``D`` a target row,
``S`` a batch row and ``t`` the date of ``S``'s source time:

* *open*: ``D.valid_to`` is null;
* *changed*: ``D.hash != S.hash`` is true, so a null hash on either side is
  never a change;
* *aged*: ``D.valid_from < t - 1``.

Rows with a null key never take part in a join: target rows pass through and
batch rows are inserted, so a large null group cannot skew a shuffle.  How the
rest meets depends on the batch's size.  A batch under the broadcast threshold
is sent to the target's rows, which are then never shuffled.  For a larger one
the target is shuffled once: one full outer join gives the rows that stay, the
new versions, the new keys and the archived images.  Types 3 and 6, which change
closed rows too, find new keys with an anti join on the key columns.  Only
inserted rows are shuffled once more, to number their surrogate ids.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.batch import key_present
from martkit.functions.ids import assign_ids, next_id
from martkit.operators.joins import broadcast_limit, estimated_bytes
from martkit.operators.staging import insert_defaults
from martkit.spec import ACTION, LoadResult, Roles, TargetSpec

S = "__s_"
IN_T = "_in_target"
IN_B = "_in_batch"
PAIR_KEY = "_pair_key"


@dataclass(frozen=True)
class MergeRules:
    """What a merge needs besides its inputs.

    ``loaded`` lists the columns an insert or overwrite takes from the batch;
    ``defaults`` maps other columns to the default an insert gives them.
    """

    roles: Roles
    loaded: tuple[str, ...]
    as_of: dt.date
    run_time: dt.datetime
    id_col: str | None = None
    defaults: tuple[tuple[str, str], ...] = ()
    id_start: int | None = None

    @staticmethod
    def for_target(spec: TargetSpec, as_of: dt.date, run_time: dt.datetime | None = None,
                   id_start: int | None = None) -> "MergeRules":
        """Rules of ``spec``; ``id_start`` is the first free id when already known."""
        return MergeRules(roles=spec.roles, loaded=spec.loaded_columns, as_of=as_of,
                          run_time=run_time or dt.datetime.combine(as_of, dt.time()),
                          id_col=spec.id_col, defaults=spec.defaults, id_start=id_start)


# ---------------------------------------------------------------- helpers

def current_rows(target: DataFrame, roles: Roles) -> DataFrame:
    """The open versions: rows whose ``valid_to`` is null."""
    return target.where(F.col(roles.valid_to).isNull())


def _split_open(target: DataFrame, roles: Roles) -> tuple[DataFrame, DataFrame]:
    present = key_present(roles.key)
    is_open = F.col(roles.valid_to).isNull()
    return target.where(is_open & present), target.where(~(is_open & present))


def _split_keyed(target: DataFrame, roles: Roles) -> tuple[DataFrame, DataFrame]:
    present = key_present(roles.key)
    return target.where(present), target.where(~present)


def _prefixed(batch: DataFrame) -> DataFrame:
    return batch.select(*[F.col(c).alias(S + c) for c in batch.columns])


def _pair(target_rows: DataFrame, batch: DataFrame, keys: tuple[str, ...],
          how: str = "full_outer") -> DataFrame:
    b = _prefixed(batch.where(key_present(keys))).withColumn(IN_B, F.lit(True))
    t = target_rows.withColumn(IN_T, F.lit(True))
    cond = reduce(lambda a, c: a & c, [t[k] == b[S + k] for k in keys])
    j = t.join(b, cond, how)
    return (j.withColumn(IN_T, F.coalesce(F.col(IN_T), F.lit(False)))
             .withColumn(IN_B, F.coalesce(F.col(IN_B), F.lit(False))))


def _sendable(batch: DataFrame) -> bool:
    """Whether the batch is small enough to send to every task."""
    return estimated_bytes(batch) <= broadcast_limit(batch.sparkSession)


def _new_keys(batch: DataFrame, target_rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Prefixed batch rows whose key has no row in ``target_rows``.

    An anti join that reads only the target's key columns.  Keys that are not in
    a small batch leave the target's side first, where they lie.
    """
    b = _prefixed(batch.where(key_present(keys)))
    t = target_rows.select(*[F.col(k).alias("_t_" + k) for k in keys])
    cond = reduce(lambda a, c: a & c, [b[S + k] == t["_t_" + k] for k in keys])
    if _sendable(batch):
        t = t.join(F.broadcast(b.select(*[S + k for k in keys])), cond, "left_semi").distinct()
        cond = reduce(lambda a, c: a & c, [b[S + k] == t["_t_" + k] for k in keys])
    return b.join(t, cond, "left_anti")


def _inserted(batch: DataFrame, open_keyed: DataFrame, roles: Roles, versions: bool) -> DataFrame:
    """Prefixed rows of a small batch whose key has no open row or, with
    ``versions``, closes one.

    The batch is sent to the key, hash and start columns of the target, and each
    task keeps one row for each key it finds there.
    """
    keys = roles.key
    b = _prefixed(batch.where(key_present(keys)))
    pairs = _pair(open_keyed.select(*keys, roles.hash, roles.valid_from),
                  F.broadcast(batch.select(*keys, roles.hash, roles.time)), keys, how="inner")
    found = pairs.groupBy(*[F.col(k).alias("_t_" + k) for k in keys]).agg(
        F.max(_changed(roles) & _aged(roles)).alias("_closes"))
    cond = reduce(lambda a, c: a & c, [b[S + k] == found["_t_" + k] for k in keys])
    if versions:
        cond = cond & ~found["_closes"]
    return b.join(found, cond, "left_anti")


def _changed(roles: Roles) -> Column:
    return F.coalesce(F.col(roles.hash) != F.col(S + roles.hash), F.lit(False))


def _close_date(roles: Roles) -> Column:
    return F.date_sub(F.to_date(F.col(S + roles.time)), 1)


def _aged(roles: Roles) -> Column:
    return F.coalesce(F.col(roles.valid_from) < _close_date(roles), F.lit(False))


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _target_columns(columns: list[str], types: dict[str, T.DataType], rules: MergeRules,
                    overwrite: Column | None = None, close: Column | None = None,
                    extra: dict[str, Column] | None = None) -> list[Column]:
    """A paired target row as the load leaves it, and what happened to it."""
    extra = extra or {}
    cols = []
    for c in columns:
        e = F.col(c)
        if overwrite is not None and c in rules.loaded:
            e = F.when(overwrite, F.col(S + c).cast(types[c])).otherwise(e)
        if close is not None and c == rules.roles.valid_to:
            e = F.when(close, _close_date(rules.roles)).otherwise(e)
        cols.append(extra.get(c, e).alias(c))
    action = F.lit("keep")
    if close is not None:
        action = F.when(close, F.lit("close")).otherwise(action)
    if overwrite is not None:
        action = F.when(overwrite, F.lit("overwrite")).otherwise(action)
    return [*cols, action.alias(ACTION)]


def _target_side(j: DataFrame, columns: list[str], types: dict[str, T.DataType],
                 rules: MergeRules, overwrite: Column | None = None,
                 close: Column | None = None, extra: dict[str, Column] | None = None
                 ) -> DataFrame:
    return j.where(F.col(IN_T)).select(*_target_columns(columns, types, rules, overwrite, close, extra))


def _insert_columns(schema: T.StructType, rules: MergeRules,
                    extra: dict[str, Column] | None = None) -> list[Column]:
    """A prefixed batch row as a new row of the target."""
    extra = extra or {}
    fills = insert_defaults(schema, dict(rules.defaults), rules.as_of, rules.run_time)
    cols = []
    for f in schema.fields:
        c = f.name
        if c in extra:
            e = extra[c]
        elif c in rules.loaded:
            e = F.col(S + c).cast(f.dataType)
        elif c in fills:
            e = fills[c].cast(f.dataType)
        else:
            e = F.lit(None).cast(f.dataType)
        cols.append(e.alias(c))
    return [*cols, F.lit("insert").alias(ACTION)]


def _insert_side(src: DataFrame, schema: T.StructType, rules: MergeRules,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """Project prefixed batch rows onto the target's columns as inserts."""
    return src.select(*_insert_columns(schema, rules, extra))


def _with_ids(inserts: DataFrame, target: DataFrame, rules: MergeRules,
              start: int | None = None, ignore: tuple[str, ...] = ()) -> DataFrame:
    if not rules.id_col:
        return inserts
    if start is None:
        start = rules.id_start
    if start is None:
        start = next_id(target, rules.id_col)
    return assign_ids(inserts, rules.id_col, start, ignore=ignore)


def _unkeyed_batch(batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return _prefixed(batch.where(~key_present(keys)))


def _check_batch(batch: DataFrame, rules: MergeRules) -> None:
    missing = [c for c in (*rules.loaded, *rules.roles.key, rules.roles.hash, rules.roles.time)
               if c not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks loaded or role columns {missing}")


# ---------------------------------------------------------- classification

def classify_changes(target: DataFrame, batch: DataFrame, roles: Roles,
                     id_col: str | None = None) -> DataFrame:
    """Label each (open row, batch row) pair of a key.

    ``new``: a batch row with no open row of its key (null keys included);
    ``absent``: an open row with no batch row; otherwise ``changed_aged``,
    ``changed_fresh`` or ``unchanged``.  A key with two open rows gives two
    rows.  Columns: the key, the open row's id (when ``id_col`` is given) and
    ``action``.
    """
    keys, types = roles.key, _types(target)
    small = _sendable(batch)
    open_keyed, _ = _split_open(target, roles)
    narrow = batch.select(*keys, roles.hash, roles.time)
    j = _pair(open_keyed, narrow, keys, how="left" if small else "full_outer")
    changed, aged = _changed(roles), _aged(roles)
    action = (F.when(~F.col(IN_B), "absent").when(~F.col(IN_T), "new")
              .when(changed & aged, "changed_aged").when(changed, "changed_fresh")
              .otherwise("unchanged"))
    pairs = j.select(*[F.coalesce(F.col(k), F.col(S + k).cast(types[k])).alias(k) for k in keys],
                     *([F.col(id_col)] if id_col else []), action.alias("action"))
    new = _unkeyed_batch(narrow, keys)
    if small:
        new = new.unionByName(_new_keys(narrow, open_keyed, keys))
    fresh = new.select(*[F.col(S + k).cast(types[k]).alias(k) for k in keys],
                       *([F.lit(None).cast(types[id_col]).alias(id_col)] if id_col else []),
                       F.lit("new").alias("action"))
    return pairs.unionByName(fresh)


# ------------------------------------------------------------- templates

def expire_versions(target: DataFrame, batch: DataFrame, roles: Roles) -> DataFrame:
    """Close changed, aged open rows at the source date minus one; insert nothing.

    A left join, so Spark may broadcast a small batch and leave the target
    where it lies.
    """
    open_keyed, rest = _split_open(target, roles)
    narrow = batch.select(*roles.key, roles.hash, roles.time)
    j = _pair(open_keyed, narrow, roles.key, how="left")
    close = F.col(IN_B) & _changed(roles) & _aged(roles)
    out = j.select(*[F.when(close, _close_date(roles)).otherwise(F.col(c)).alias(c)
                     if c == roles.valid_to else F.col(c) for c in target.columns])
    return out.unionByName(rest)


def archive_versions(target: DataFrame, batch: DataFrame, roles: Roles) -> DataFrame:
    """The unmodified image of each changed, aged open row (id kept, still open)."""
    open_keyed, _ = _split_open(target, roles)
    b = _prefixed(batch.where(key_present(roles.key)).select(*roles.key, roles.hash, roles.time))
    cond = reduce(lambda a, c: a & c, [open_keyed[k] == b[S + k] for k in roles.key])
    cond = cond & (open_keyed[roles.hash] != b[S + roles.hash]) & (
        open_keyed[roles.valid_from] < F.date_sub(F.to_date(b[S + roles.time]), 1))
    return open_keyed.join(b, cond, "left_semi")


def scd1(target: DataFrame, batch: DataFrame, rules: MergeRules) -> LoadResult:
    """Overwrite changed open rows; insert keys with no open row."""
    return _merge_open(target, batch, rules)


def scd4(target: DataFrame, history: DataFrame, batch: DataFrame,
         rules: MergeRules) -> LoadResult:
    """Archive changed, aged open rows to the history table, then overwrite.

    The archive is the image before the load.  A query that reads both outputs
    shuffles the target at most once.
    """
    result = _merge_open(target, batch, rules, archive=True)
    result.history = history.unionByName(result.archived.select(*history.columns))
    return result


def scd5(target: DataFrame, history: DataFrame, batch: DataFrame,
         rules: MergeRules) -> LoadResult:
    """Type 5 runs exactly the steps of type 4 (there is no mini-dimension)."""
    return scd4(target, history, batch, rules)


def _merge_open(target: DataFrame, batch: DataFrame, rules: MergeRules, versions: bool = False,
                archive: bool = False) -> LoadResult:
    """Merge a batch with one row for each key into the open rows of the target.

    Changed rows are overwritten; with ``versions``, aged ones are closed instead
    and the batch row is inserted.  ``archive`` asks for the images of changed,
    aged rows.
    """
    _check_batch(batch, rules)
    roles, types, cols = rules.roles, _types(target), target.columns
    open_keyed, rest = _split_open(target, roles)
    outdated = F.col(IN_B) & _changed(roles) & _aged(roles)
    close = outdated if versions else None
    overwrite = F.col(IN_B) & _changed(roles) & (~_aged(roles) if versions else F.lit(True))
    archived = None
    if _sendable(batch):
        j = _pair(open_keyed, F.broadcast(batch), roles.key, how="left")
        kept = _target_side(j, cols, types, rules, overwrite, close)
        inserts = _insert_side(_inserted(batch, open_keyed, roles, versions), target.schema, rules)
        if archive:
            archived = archive_versions(target, batch, roles)
    else:
        # Every branch below reads all columns of this join, so Spark shuffles
        # its inputs for the first one and reads them again for the others.
        j = _pair(open_keyed, batch, roles.key)
        key = F.struct(*[F.col(S + k) for k in roles.key]).alias(PAIR_KEY)
        inserted = F.col(IN_B) & (~F.col(IN_T) | outdated if versions else ~F.col(IN_T))
        images = [F.when(F.col(IN_T), F.struct(*_target_columns(cols, types, rules, overwrite, close), key)),
                  F.when(inserted, F.struct(*_insert_columns(target.schema, rules), key))]
        if archive:
            image = F.struct(*cols, F.lit("archive").alias(ACTION), key)
            images.append(F.when(F.col(IN_T) & outdated, image))
        written = j.select(F.inline(F.array(*images)))
        kept = written.where(F.col(ACTION).isin("keep", "close", "overwrite")).drop(PAIR_KEY)
        inserts = written.where(F.col(ACTION) == "insert")
        if versions:  # several open rows of a key may close for one new version
            inserts = inserts.dropDuplicates([PAIR_KEY])
        inserts = inserts.drop(PAIR_KEY)
        if archive:
            archived = written.where(F.col(ACTION) == "archive").select(*cols)
    unkeyed = _insert_side(_unkeyed_batch(batch, roles.key), target.schema, rules)
    inserts = _with_ids(inserts.unionByName(unkeyed), target, rules)
    rows = kept.unionByName(inserts).unionByName(rest.withColumn(ACTION, F.lit("keep")))
    return LoadResult(rows=rows, archived=archived)


def scd2(target: DataFrame, batch: DataFrame, rules: MergeRules) -> LoadResult:
    """Keep versions: close changed, aged open rows and insert the new version.

    A changed row that is not aged (its version began on the source date or
    the day before) is overwritten in place and keeps its id, creation time
    and ``valid_from``.  A batch row is inserted when its key has no open row
    or when one of its open rows was closed; a key whose two open rows both
    close still gets one new version.
    """
    return _merge_open(target, batch, rules, versions=True)


# ------------------------------------------------------- in-row history

def _history_struct(batch: DataFrame, rules: MergeRules, types: dict[str, T.DataType]) -> Column:
    return F.struct(*[F.col(S + c).cast(types.get(c, batch.schema[c].dataType)).alias(c)
                      for c in rules.loaded])


def _with_history_column(target: DataFrame, batch: DataFrame, rules: MergeRules) -> DataFrame:
    h = rules.roles.history
    if h in target.columns:
        return target
    types = _types(target)
    element = T.StructType([T.StructField(c, types.get(c, batch.schema[c].dataType))
                            for c in rules.loaded])
    return target.withColumn(h, F.lit(None).cast(T.ArrayType(element)))


def _appended(hist: Column, item: Column) -> Column:
    return F.when(hist.isNull(), F.array(item)).otherwise(F.array_append(hist, item))


def scd3(target: DataFrame, batch: DataFrame, rules: MergeRules) -> LoadResult:
    """In-row history: match on the key alone, overwrite on change, append the row.

    Every row of the key, open or closed, whose hash differs takes the loaded
    fields and appends the incoming row image to its history array; a closed
    row stays closed.  Keys with no row at all are inserted with a one-element
    history.
    """
    _check_batch(batch, rules)
    roles, h = rules.roles, rules.roles.history
    target = _with_history_column(target, batch, rules)
    types, cols = _types(target), target.columns
    keyed, rest = _split_keyed(target, roles)
    j = _pair(keyed, batch, roles.key, how="left")
    overwrite = F.col(IN_B) & _changed(roles)
    item = _history_struct(batch, rules, types)
    kept = _target_side(j, cols, types, rules, overwrite=overwrite,
                        extra={h: F.when(overwrite, _appended(F.col(h), item))
                               .otherwise(F.col(h))})
    new = _new_keys(batch, keyed, roles.key).unionByName(_unkeyed_batch(batch, roles.key))
    inserts = _insert_side(new, target.schema, rules, extra={h: F.array(item)})
    inserts = _with_ids(inserts, target, rules)
    rows = kept.unionByName(inserts).unionByName(rest.withColumn(ACTION, F.lit("keep")))
    return LoadResult(rows=rows)


def scd6(target: DataFrame, batch: DataFrame, rules: MergeRules) -> LoadResult:
    """Versions plus in-row history.

    Rows, ids and validity dates are exactly those of :func:`scd2`.  When a
    key is inserted or changes, the incoming row image is appended to the
    key's history array and the extended array is written to every version of
    the key, closed ones included.  The classification is made once, against
    the table before the load.
    """
    _check_batch(batch, rules)
    roles, h = rules.roles, rules.roles.history
    target = _with_history_column(target, batch, rules)
    types, cols = _types(target), target.columns
    keyed, rest = _split_keyed(target, roles)
    j = _pair(keyed, batch, roles.key, how="left")
    w = Window.partitionBy(*[F.col(k) for k in roles.key])
    is_open = F.col(IN_T) & F.col(roles.valid_to).isNull()
    changed, aged = _changed(roles), _aged(roles)
    close = is_open & F.col(IN_B) & changed & aged
    overwrite = is_open & F.col(IN_B) & changed & ~aged
    flagged = j.select(
        "*",
        F.max(is_open.cast("int")).over(w).alias("_key_open"),
        F.max((is_open & changed).cast("int")).over(w).alias("_key_changed"),
        F.max(close.cast("int")).over(w).alias("_key_closed"),
        F.max_by(F.col(h), F.struct(is_open.cast("int"), F.col(roles.valid_from),
                                    F.col(rules.id_col) if rules.id_col else F.lit(0))
                 ).over(w).alias("_key_hist"),
        F.row_number().over(w.orderBy(*[F.col(c).asc_nulls_last() for c in
                                        ([rules.id_col] if rules.id_col else [])],
                                      F.col(roles.valid_from).asc_nulls_last()))
        .alias("_key_rn"))
    item = _history_struct(batch, rules, types)
    triggered = F.col(IN_B) & ((F.col("_key_open") == 0) | (F.col("_key_changed") == 1))
    extended = _appended(F.col("_key_hist"), item)
    kept = _target_side(flagged, cols, types, rules, overwrite=overwrite, close=close,
                        extra={h: F.when(triggered, extended).otherwise(F.col(h))})
    insert_here = (F.col(IN_B) & (F.col("_key_rn") == 1)
                   & ((F.col("_key_open") == 0) | (F.col("_key_closed") == 1)))
    new = flagged.where(insert_here)
    inserts = _insert_side(new, target.schema, rules, extra={h: extended})
    fresh = _new_keys(batch, keyed, roles.key).unionByName(_unkeyed_batch(batch, roles.key))
    fresh = _insert_side(fresh, target.schema, rules, extra={h: F.array(item)})
    # The history array is left out of id assignment, so ids equal those of SCD 2.
    inserts = _with_ids(inserts.unionByName(fresh), target, rules, ignore=(h,))
    rows = kept.unionByName(inserts).unionByName(rest.withColumn(ACTION, F.lit("keep")))
    return LoadResult(rows=rows)


MERGES = {1: scd1, 2: scd2, 3: scd3, 6: scd6}


def merge(target: DataFrame, batch: DataFrame, rules: MergeRules, scd_type: int,
          history: DataFrame | None = None) -> LoadResult:
    """Apply the policy of ``scd_type`` (1 to 6)."""
    if scd_type in (4, 5):
        if history is None:
            raise ValueError(f"SCD type {scd_type} needs a history table")
        return scd4(target, history, batch, rules)
    if scd_type not in MERGES:
        raise ValueError(f"unknown SCD type {scd_type}")
    return MERGES[scd_type](target, batch, rules)
