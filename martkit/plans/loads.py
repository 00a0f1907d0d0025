"""Spec-driven loads: one target, several sources, facts, a whole mart, dry runs
and the load log.

Each load builds one lazy plan (stage, reduce, merge) and writes its result as
a new table version, which also cuts the lineage before the next load reads
it.  Row counts for the load log are gathered by ``DataFrame.observe`` during
that same write, so auditing costs no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.batch import key_present, latest_per_key, reduce_batch
from martkit.operators.keyed import lookup_id
from martkit.operators.scd import (IN_B, MergeRules, _aged, _changed, _new_keys, _pair,
                                   _split_keyed, _split_open, merge)
from martkit.operators.staging import stage
from martkit.sources.schemas import LOAD_AUDIT
from martkit.sources.sinks import TableStore
from martkit.sources.tables import transform_source
from martkit.spec import ACTION, LoadResult, SourceSpec, TargetSpec

RAW = "_raw"
MATCH = "_match"

SUCCEEDED = "SUCCEDDED"   # the load log's status text, spelled as the log stores it
FAILED = "FAILED"


def prepare_batch(source_df: DataFrame, spec: TargetSpec, source: SourceSpec | None = None,
                  on_duplicate: str = "latest", carry: Sequence[str] = ()) -> DataFrame:
    """Stage a source for ``spec`` and reduce it to one row per key.

    Exact repeats are judged on the raw source rows, so two source rows that
    differ only in columns the load does not read both survive when their key
    is null.  ``carry`` names source columns to keep beside the loaded ones.
    """
    raw = F.struct(*[F.col(c) for c in source_df.columns]).alias(RAW)
    projected = stage(source_df.select("*", raw), spec, source, carry=[RAW, *carry])
    roles = spec.roles
    if on_duplicate == "latest":
        return latest_per_key(projected, roles.key, [roles.time, roles.hash], identity=RAW)
    return reduce_batch(projected, roles.key, [roles.time, roles.hash], on_duplicate).drop(RAW)


def staged(batch: DataFrame, store: TableStore | None, table: str,
           version: str = "v0001") -> DataFrame:
    """Write a reduced batch once as the run's staging table and read it back.

    A merge reads its batch in several joins; reading a small staged table
    spares every join the source scan and the reduction, and the staging
    table records exactly what the load applied.
    """
    if store is None:
        return batch
    path = store.write_version(batch, f"staging_{table}", version)
    return batch.sparkSession.read.parquet(path)


def load_target(target: DataFrame, source_df: DataFrame, spec: TargetSpec,
                source: SourceSpec | None, as_of: dt.date,
                run_time: dt.datetime | None = None, history: DataFrame | None = None,
                on_duplicate: str = "latest", staging: TableStore | None = None,
                id_start: int | None = None) -> LoadResult:
    """Stage one source and merge it into ``target`` by the spec's SCD type.

    With ``staging`` the reduced batch is written there first (see
    :func:`staged`).
    """
    spec.validate()
    batch = staged(prepare_batch(source_df, spec, source, on_duplicate), staging, spec.table)
    return merge(target, batch, MergeRules.for_target(spec, as_of, run_time, id_start),
                 spec.scd_type, history)


class SourceLoadError(RuntimeError):
    """Some sources of a target could not be loaded; the others were."""

    def __init__(self, table: str, failures: Sequence[tuple[str, Exception]]):
        super().__init__(f"{table}: " + "; ".join(f"{label}: {err}" for label, err in failures))


def load_sources(target: DataFrame, sources: Sequence[tuple[SourceSpec, DataFrame | None]],
                 spec: TargetSpec, as_of: dt.date, store: TableStore, log: "LoadLog",
                 run_time: dt.datetime | None = None, history: DataFrame | None = None) -> DataFrame:
    """Load several sources into one target in order, each through its own map.

    Disabled sources, and sources whose table is missing (``None``), are
    skipped.  A source's query, if it has one, replaces the scan of its table
    and may read the target.  Each load runs on the previous one's written
    result, so the last source applied wins on shared keys, and every plan
    stays one load deep.  SCD 4 and 5 start from ``history`` and write each new
    state of it to ``store``.  One audit row per source goes to ``log``.  A
    failed source leaves the table as it was and the next one still runs; at
    the end :class:`SourceLoadError` names all that failed.
    """
    from martkit.functions.ids import next_id
    run_time = run_time or dt.datetime.combine(as_of, dt.time())
    current, start = target, next_id(target, spec.id_col)
    spark = target.sparkSession
    failures: list[tuple[str, Exception]] = []
    for n, (src, source_df) in enumerate(sources, 1):
        if not src.enabled or source_df is None:
            continue
        version = f"v{n:04d}"
        try:
            if src.transformation:
                source_df = transform_source(
                    spark, src.transformation, {src.table: source_df, spec.table: current},
                    {"TARGET_DATA": spec.table, "HISTORY_DATA": spec.history_table or spec.table})
            batch = staged(prepare_batch(source_df, spec, src), store, spec.table, version)
            result = merge(current, batch,
                           MergeRules.for_target(spec, as_of, run_time, id_start=start),
                           spec.scd_type, history)
            archive = None if result.history is None else store.write_version(
                result.history, spec.history_table or f"{spec.table}_history", version)
            path, counts = counted_write(result.rows, store, spec.table, version, spec.id_col)
        except Exception as err:
            log.append([failed_entry(spec.table, src.label, err)], run_time)
            failures.append((src.label, err))
            continue
        history = spark.read.parquet(archive) if archive else history
        log.append([entry_from_counts(spec.table, src.label, counts)], run_time)
        current = spark.read.parquet(path)
        start = max(start, (counts.get("max_id") or 0) + 1)
    if failures:
        raise SourceLoadError(spec.table, failures) from failures[0][1]
    return current


@dataclass(frozen=True)
class Lookup:
    """Resolve ``source_col`` of a fact batch to ``dim``'s surrogate id.

    ``dim`` should hold the rows to resolve against (normally the current
    rows); unmatched fact rows are dropped and a key held by two dimension
    rows gives two fact rows.
    """

    source_col: str
    dim: DataFrame
    dim_key: str
    id_col: str
    as_col: str


def load_fact(target: DataFrame, source_df: DataFrame, spec: TargetSpec,
              source: SourceSpec | None, as_of: dt.date, lookups: Sequence[Lookup] = (),
              run_time: dt.datetime | None = None, history: DataFrame | None = None,
              on_duplicate: str = "latest", staging: TableStore | None = None
              ) -> tuple[LoadResult, DataFrame]:
    """Load a fact with the same hash-gated merge, resolving dimension ids first.

    The batch is reduced per fact key before the lookups, so a hot dimension
    key multiplies at most one row per fact key.  Facts match on their own key,
    so a dimension row that got a new id since the last load updates its facts
    in place.  Only a fact key that resolves to several dimension rows also
    matches on the resolved ids, which keeps one row for each.  Returns the load
    and the batch rows that found no dimension row (for the load report).
    """
    spec.validate()
    carried = [lk.source_col for lk in lookups if lk.source_col not in spec.loaded_columns]
    batch = prepare_batch(source_df, spec, source, on_duplicate, carried)
    # The reduced batch feeds the lookups and the report of unmatched rows.
    batch = staged(batch, staging, f"{spec.table}_reduced")
    unmatched = batch
    for lk in lookups:
        resolved = lookup_id(batch.drop(lk.as_col) if lk.as_col in batch.columns else batch,
                             lk.dim, (lk.source_col, lk.dim_key), lk.id_col, lk.as_col)
        unmatched = unmatched.join(lk.dim.select(F.col(lk.dim_key).alias("_k")),
                                   unmatched[lk.source_col] == F.col("_k"), "left_anti")
        batch = resolved
    batch = batch.select(*[c for c in batch.columns if c not in carried or c in spec.loaded_columns])
    batch = staged(batch, staging, spec.table)
    keys = list(spec.roles.key)
    ids = [lk.as_col for lk in lookups if lk.as_col not in keys]
    several = (batch.where(key_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
               .where("_rows > 1").drop("_rows"))
    # These keys are few.  Once they are written Spark knows it, and leaves the fact where it lies.
    several = staged(several, staging, f"{spec.table}_several")
    matching = replace(spec, roles=replace(spec.roles, key=(*keys, MATCH)))
    result = merge(_with_match(target, several, keys, ids), _with_match(batch, several, keys, ids),
                   MergeRules.for_target(matching, as_of, run_time), spec.scd_type, history)
    result.rows = result.rows.drop(MATCH)
    return result, unmatched


def _with_match(df: DataFrame, several: DataFrame, keys: list[str], ids: list[str]) -> DataFrame:
    """Add what rows must share besides their key: the ids, for keys in ``several``.

    Rows without a key match nothing and stay out of the join.
    """
    no_ids = F.lit("")
    marked = df.where(key_present(keys)).join(several.withColumn("_several", F.lit(True)), keys, "left")
    # Never null, so that a test for null keys need not wait for this join.
    shared = F.coalesce(F.to_json(F.struct(*ids)), no_ids) if ids else no_ids
    marked = marked.select(*df.columns, F.when(F.col("_several"), shared).otherwise(no_ids).alias(MATCH))
    return marked.unionByName(df.where(~key_present(keys)).withColumn(MATCH, no_ids))


# -------------------------------------------------------------- dry runs

PREVIEW_ACTIONS = ("insert", "overwrite", "close", "archive", "keep")


def preview_load(target: DataFrame, batch: DataFrame, rules: MergeRules) -> DataFrame:
    """Dry run: rows each SCD type 1 to 6 would insert, overwrite, close, archive or keep.

    Left joins of the target to the batch (broadcast when the batch is small)
    and anti joins for new keys, over open rows for types 1, 2, 4, 5 and 6
    and over any row of the key for type 3, give a handful of counts; the 30
    result rows are derived from them and nothing is written.
    """
    roles = rules.roles
    spark = target.sparkSession
    open_keyed, _ = _split_open(target, roles)
    j = _pair(open_keyed, batch, roles.key, how="left")
    changed, aged = _changed(roles), _aged(roles)
    matched = F.col(IN_B)
    new_open = _new_keys(batch, open_keyed, roles.key).count()
    o = j.agg(
        F.count_if(matched & changed).alias("changed"),
        F.count_if(matched & changed & aged).alias("changed_aged"),
        # a key whose open rows close is inserted once, however many rows close
        F.count_distinct(F.when(matched & changed & aged,
                                F.struct(*[F.col(k) for k in roles.key]))).alias("reopened"),
    ).first()
    keyed, _ = _split_keyed(target, roles)
    j3 = _pair(keyed, batch, roles.key, how="left")
    a = j3.agg(F.count_if(F.col(IN_B) & _changed(roles)).alias("changed")).first()
    new_any = _new_keys(batch, keyed, roles.key).count()
    total = target.count()
    unkeyed = batch.where(~key_present(roles.key)).count()
    inserted = new_open + unkeyed
    counts = {
        1: (inserted, o["changed"], 0, 0),
        2: (inserted + o["reopened"], o["changed"] - o["changed_aged"], o["changed_aged"], 0),
        3: (new_any + unkeyed, a["changed"], 0, 0),
        4: (inserted, o["changed"], 0, o["changed_aged"]),
    }
    counts[5], counts[6] = counts[4], counts[2]
    rows = []
    for scd_type in range(1, 7):
        ins, over, closed, archived = counts[scd_type]
        values = (ins, over, closed, archived, total - over - closed)
        rows += [(scd_type, action, int(v)) for action, v in zip(PREVIEW_ACTIONS, values)]
    return spark.createDataFrame(rows, "scd_type int, action string, row_count bigint")


# ------------------------------------------------------------ load log

@dataclass
class AuditEntry:
    target: str
    source: str
    status: str = SUCCEEDED
    message: str = ""
    inserted: int = 0
    overwritten: int = 0
    closed: int = 0


def counted_write(result_rows: DataFrame, store: TableStore, table: str,
                  version: str, id_col: str | None = None) -> tuple[str, dict[str, int]]:
    """Write a load's rows and count its actions during the same pass.

    With ``id_col`` the greatest id written is observed too (``max_id``), so
    the next load in a chain knows its first free id without a query.
    """
    obs = Observation(f"{table}-{version}-{id(result_rows)}")
    metrics = [F.count_if(F.col(ACTION) == "insert").alias("inserted"),
               F.count_if(F.col(ACTION) == "overwrite").alias("overwritten"),
               F.count_if(F.col(ACTION) == "close").alias("closed"),
               F.count(F.lit(1)).alias("rows")]
    if id_col:
        metrics.append(F.max(id_col).alias("max_id"))
    observed = result_rows.observe(obs, *metrics)
    path = store.write_version(observed.drop(ACTION), table, version)
    return path, {k: (None if v is None else int(v)) for k, v in obs.get.items()}


class LoadLog:
    """The load log of a run: audit rows appended to a log table.

    Event ids continue after the greatest id already logged (in ``existing``
    and in earlier appends of this run).
    """

    def __init__(self, spark: SparkSession, store: TableStore, existing: DataFrame | None,
                 table: str = "ctrl_log"):
        self.spark, self.store, self.table = spark, store, table
        top = existing.agg(F.max("event_id")).first()[0] if existing is not None else None
        self.next_id = 1 if top is None else int(top) + 1
        self.paths: list[str] = []

    def append(self, entries: Sequence[AuditEntry],
               event_time: dt.datetime | Sequence[dt.datetime]) -> DataFrame:
        """Append audit rows in one write; ``event_time`` may give one time per row."""
        times = ([event_time] * len(entries) if isinstance(event_time, dt.datetime)
                 else list(event_time))
        rows = []
        for e, at in zip(entries, times):
            rows.append((self.next_id, at, e.target, e.source, e.status, e.message,
                         int(e.inserted), int(e.overwritten), int(e.closed)))
            self.next_id += 1
        df = self.spark.createDataFrame(rows, LOAD_AUDIT)
        self.store.append(df, self.table)
        return df

    def read(self) -> DataFrame:
        return self.spark.read.schema(LOAD_AUDIT).parquet(self.store.table_dir(self.table))


def entry_from_counts(target: str, source: str, counts: dict[str, int]) -> AuditEntry:
    return AuditEntry(target, source, SUCCEEDED, "", counts.get("inserted") or 0,
                      counts.get("overwritten") or 0, counts.get("closed") or 0)


def failed_entry(target: str, source: str, error: BaseException) -> AuditEntry:
    return AuditEntry(target, source, FAILED, f"{type(error).__name__}: {error}")


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows, which Spark knows to be empty: a first load is not shuffled to meet it."""
    return spark.createDataFrame([], schema).where(F.lit(False))
