"""Jobs of the person dimension.

Each job takes a Spark session and the folder holding the mart's tables, and
returns a DataFrame.  Loads write their results as new tables in a fresh run
folder under the cluster's shared checkpoint folder, append their audit rows
to that run's load log, and return the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.batch import duplicate_keys, key_present, latest_per_key
from martkit.functions.hashing import derive_hash, derive_key
from martkit.functions.ids import assign_ids, next_id
from martkit.functions.ordered import (HAS_PREV, max_before, number_in_key, prev_name,
                                      with_previous)
from martkit.operators import scd
from martkit.operators.constraints import check_constraints
from martkit.operators.keyed import apply_deletes, delete_keys, upsert_rows
from martkit.operators.scd import MergeRules, current_rows
from martkit.operators.staging import conform, map_fields, stage
from martkit.plans.loads import (AuditEntry, LoadLog, counted_write, entry_from_counts,
                                 failed_entry, load_sources, load_target, prepare_batch,
                                 preview_load)
from martkit.plans.registry import registered_specs, source_registry, target_registry, target_spec
from martkit.session import new_run_dir
from martkit.sources.schemas import DIM_PERSON
from martkit.sources.sinks import TableStore
from martkit.sources.tables import read_table, transform_source
from martkit.spec import ACTION, Field, Roles, TargetSpec

# The run date and run time of the person jobs' scheduled load.
AS_OF = dt.date(2024, 5, 1)
RUN_TIME = dt.datetime(2024, 5, 1)

PERSON_FIELDS = ("full_name", "first_name", "last_name", "title", "photo_url", "score",
                 "platform_id", "organization_id", "data_key", "data_hash", "load_time")
NAME_FIELDS = ("full_name", "first_name", "last_name")
KEY_FIELDS = ("full_name", "first_name", "last_name", "platform_id")
HASH_FIELDS = ("full_name", "first_name", "last_name", "title", "platform_id")
PERSON_ROLES = Roles(key=("data_key",), hash="data_hash", time="load_time")
PERSON_DEFAULTS = (("viewable", "true"), ("created_at", "run_time"), ("valid_from", "as_of"))


def person_spec(scd_type: int = 1, trim_names: bool = False) -> TargetSpec:
    """The person dimension: every feed column but the change tag and arrival
    time, plus ``updated_at`` taken from the source time."""
    fields = [Field("person_id", "IDENTITY")]
    fields += [Field(c, "TRIM(?)" if trim_names and c in NAME_FIELDS else "",
                     for_key=c in KEY_FIELDS, for_hash=c in HASH_FIELDS) for c in PERSON_FIELDS]
    return TargetSpec(table="dim_person", scd_type=scd_type, roles=PERSON_ROLES,
                      data_fields=tuple(fields), meta_fields=(Field("updated_at", "load_time"),),
                      history_table="person_history", id_col="person_id",
                      defaults=PERSON_DEFAULTS)


class Run:
    """Output folder and load log of one job run; runs may share a log."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, log: LoadLog | None = None):
        self.spark = spark
        self.store = TableStore(spark, new_run_dir(spark, job))
        self.log = log or LoadLog(spark, self.store, read_table(spark, data_dir, "ctrl_log"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "person"), read_table(spark, data_dir, "dim_person")


def _person_batch(person: DataFrame, spec: TargetSpec | None = None) -> DataFrame:
    return prepare_batch(person, spec or person_spec())


def _load_person(spark: SparkSession, data_dir: str, scd_type: int, job: str, log: LoadLog | None) -> DataFrame:
    person, dim = _inputs(spark, data_dir)
    run = Run(spark, data_dir, job, log)
    spec = person_spec(scd_type)
    try:
        result = load_target(dim, person, spec, None, AS_OF, RUN_TIME, staging=run.store)
        path, counts = counted_write(result.rows, run.store, "dim_person", "v0001")
    except Exception as err:
        run.log.append([failed_entry("dim_person", "person", err)], RUN_TIME)
        raise
    run.log.append([entry_from_counts("dim_person", "person", counts)], RUN_TIME)
    return spark.read.parquet(path)


# ------------------------------------------------------------- loads

def person_scd1_load(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """Load the person change feed into the person dimension by overwrite (SCD 1)."""
    return _load_person(spark, data_dir, 1, "person_scd1_load", log)


def person_scd2_load(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """Load the person feed keeping versions (SCD 2)."""
    return _load_person(spark, data_dir, 2, "person_scd2_load", log)


def person_scd3_load(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """Load the person feed with in-row history (SCD 3)."""
    return _load_person(spark, data_dir, 3, "person_scd3_load", log)


def person_scd6_load(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """Load the person feed with versions and in-row history (SCD 6)."""
    return _load_person(spark, data_dir, 6, "person_scd6_load", log)


def _load_with_history(spark: SparkSession, data_dir: str, scd_type: int, job: str, log: LoadLog | None) -> DataFrame:
    person, dim = _inputs(spark, data_dir)
    history = read_table(spark, data_dir, "person_history")
    run = Run(spark, data_dir, job, log)
    spec = person_spec(scd_type)
    try:
        result = load_target(dim, person, spec, None, AS_OF, RUN_TIME, history=history,
                             staging=run.store)
        archived = (history.withColumn(ACTION, F.lit("keep"))
                    .unionByName(result.archived.withColumn(ACTION, F.lit("insert"))))
        hist_path, hist_counts = counted_write(archived, run.store, "person_history", "v0001")
        path, counts = counted_write(result.rows, run.store, "dim_person", "v0001")
    except Exception as err:
        run.log.append([failed_entry(t, "person", err) for t in ("person_history", "dim_person")], RUN_TIME)
        raise
    run.log.append([entry_from_counts("person_history", "person", hist_counts),
                    entry_from_counts("dim_person", "person", counts)], RUN_TIME)
    target = spark.read.parquet(path).select(F.lit("target").alias("output"), "*")
    hist = spark.read.parquet(hist_path).select(F.lit("history").alias("output"), "*")
    return target.unionByName(hist)


def person_scd4_load(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """SCD 4: archive changed, aged rows to the history table, then overwrite."""
    return _load_with_history(spark, data_dir, 4, "person_scd4_load", log)


def person_scd5_load(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """SCD 5: the same steps and result as SCD 4 (no mini-dimension)."""
    return _load_with_history(spark, data_dir, 5, "person_scd5_load", log)


def person_load_with_deletes(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """SCD 2 load that honours DELETE tags.

    Upsert rows (any tag but DELETE, null included) load as SCD 2; keys the
    feed only deletes get their open version closed at the later of its start
    and the delete date minus one.  A DELETE row never inserts or overwrites.
    """
    person, dim = _inputs(spark, data_dir)
    run = Run(spark, data_dir, "person_load_with_deletes", log)
    feed = person.dropDuplicates()
    try:
        result = load_target(dim, upsert_rows(feed), person_spec(2), None, AS_OF, RUN_TIME,
                             staging=run.store)
        deletes = delete_keys(feed, PERSON_ROLES)
        closed = apply_deletes(result.rows, deletes, PERSON_ROLES, action_col=ACTION)
        path, counts = counted_write(closed, run.store, "dim_person", "v0001")
    except Exception as err:
        run.log.append([failed_entry("dim_person", "person", err)], RUN_TIME)
        raise
    run.log.append([entry_from_counts("dim_person", "person", counts)], RUN_TIME)
    return spark.read.parquet(path)


def person_multi_source_load(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """Load the person feed, then the member export, into one dimension by SCD 1.

    Sources and field maps come from the source registry; disabled sources
    are skipped.  Field values are loaded as the sources hold them.
    """
    return _registered_sources_load(spark, data_dir, person_spec(1), "person_multi_source_load", log)


def registered_person_load(spark: SparkSession, data_dir: str, log: LoadLog | None = None) -> DataFrame:
    """Load dim_person exactly as the registries say: spec, enabled sources, order."""
    targets = read_table(spark, data_dir, "ctrl_target")
    row = target_registry(targets).where(F.col("target_data") == "dim_person").first()
    spec = target_spec(row, id_col="person_id", defaults=PERSON_DEFAULTS).validate()
    return _registered_sources_load(spark, data_dir, spec, "registered_person_load", log)


def _registered_sources_load(spark: SparkSession, data_dir: str, spec: TargetSpec,
                             job: str, log: LoadLog | None) -> DataFrame:
    from martkit.sources.sinks import path_exists
    from martkit.sources.tables import table_path
    targets = read_table(spark, data_dir, "ctrl_target")
    sources = read_table(spark, data_dir, "ctrl_source")
    _, registered = registered_specs(targets, sources).get(spec.table, (None, []))
    run = Run(spark, data_dir, job, log)
    inputs = [(src, read_table(spark, data_dir, src.table)
               if src.enabled and path_exists(spark, table_path(data_dir, src.table)) else None)
              for src in registered]
    return load_sources(read_table(spark, data_dir, spec.table), inputs, spec, AS_OF,
                        run.store, run.log, RUN_TIME,
                        read_table(spark, data_dir, "person_history") if spec.scd_type in (4, 5) else None)


PERSON_LOADS = (person_scd1_load, person_scd2_load, person_scd3_load, person_scd4_load, person_scd5_load,
                person_scd6_load, person_load_with_deletes, person_multi_source_load, registered_person_load)


def person_load_log(spark: SparkSession, data_dir: str, loads=PERSON_LOADS) -> DataFrame:
    """Run all person loads and return what they appended to the load log.

    Each load starts from the tables as they are and writes its own results; the
    log is shared, so event ids are distinct.  A load that fails has logged its
    error and the next one runs.
    """
    log = Run(spark, data_dir, "person_load_log").log
    name = F.lit(None).cast("string")
    for load in loads:
        first = log.next_id
        try:
            load(spark, data_dir, log)
        except Exception as err:
            if log.next_id == first:  # it failed before it had anything to log
                log.append([failed_entry("dim_person", "person", err)], RUN_TIME)
        name = F.when(F.col("event_id").between(first, log.next_id - 1), load.__name__).otherwise(name)
    return log.read().select("event_id", "event_time", name.alias("load_name"), "target", "source", "event_status",
                             "event_message", "inserted", "overwritten", "closed")


# -------------------------------------------------------- daily replays

def _daily_batches(person: DataFrame, store: TableStore) -> tuple[str, list[dt.date]]:
    """Reduce the feed per (arrival day, key) in one aggregate and write it once.

    The table is not laid out by day: a single busy day must not become a
    single task.  The list of days is an aggregate of at most one row per day.
    """
    by_day = person.withColumn("batch_day", F.to_date("arrived_at"))
    reduced = latest_per_key(by_day, ["batch_day", "data_key"], ["load_time", "data_hash"])
    path = f"{store.root}/batches"
    reduced.write.parquet(path)
    days = [r[0] for r in reduced.sparkSession.read.parquet(path)
            .select("batch_day").distinct().orderBy("batch_day").collect()]
    return path, days


def replay_daily(spark: SparkSession, start: DataFrame, person: DataFrame, run: Run,
                 scd_type: int = 2) -> DataFrame:
    """Apply the feed day by day, as a scheduled daily load would.

    Day ``d``'s batch (the feed rows that arrived on ``d``, reduced per key)
    runs with as_of ``d`` on the table the day before left.  The whole replay
    is one per-key fold (:func:`martkit.operators.replay.replay`).  What it
    changes is written with its day, which gives the table after every day, and
    each day gets one audit row.
    """
    from martkit.operators.replay import Replayed, replay
    from martkit.sources.changes import ChangedTable
    spec = person_spec(scd_type)
    batches_path, days = _daily_batches(person, run.store)
    raw = spark.read.parquet(batches_path)
    batch = stage(raw, spec, carry=["batch_day"]).withColumnRenamed("batch_day", "_day")
    rules = MergeRules.for_target(spec, days[0] if days else AS_OF)
    table = ChangedTable(run.store, "dim_person", start, "person_id")
    written = Replayed(start, table.append(replay(start, batch, rules, scd_type).changes, "v0001"), "person_id")
    counts = {r["day"]: r for r in written.daily_counts().collect()}
    entries = []
    for day in days:
        c = counts.get(day)
        entries.append(AuditEntry("dim_person", "person", inserted=c["inserted"] if c else 0,
                                  overwritten=c["overwritten"] if c else 0,
                                  closed=c["closed"] if c else 0))
    run.log.append(entries, [dt.datetime.combine(day, dt.time()) for day in days])
    return table.current()


def person_daily_replay_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the person feed day by day onto the existing dimension under SCD 2."""
    person, dim = _inputs(spark, data_dir)
    return replay_daily(spark, dim, person, Run(spark, data_dir, "person_daily_replay_scd2"))


def person_rebuild_from_feed_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the person dimension from empty by replaying the whole feed (backfill)."""
    person = read_table(spark, data_dir, "person")
    empty = spark.createDataFrame([], DIM_PERSON)
    return replay_daily(spark, empty, person, Run(spark, data_dir, "person_rebuild_from_feed"))


# --------------------------------------------------- merge steps alone

def classify_person_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each (open row, batch row) pair new, changed_aged, changed_fresh,
    unchanged or absent."""
    person, dim = _inputs(spark, data_dir)
    return scd.classify_changes(dim, _person_batch(person), PERSON_ROLES, id_col="person_id")


def expire_person_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close changed, aged open rows without inserting anything."""
    person, dim = _inputs(spark, data_dir)
    return scd.expire_versions(dim, _person_batch(person), PERSON_ROLES)


def archive_person_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-load image of each changed, aged open row."""
    person, dim = _inputs(spark, data_dir)
    return scd.archive_versions(dim, _person_batch(person), PERSON_ROLES)


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh ids for the rows an SCD 1 person load inserts."""
    person, dim = _inputs(spark, data_dir)
    batch = _person_batch(person)
    open_keys = current_rows(dim, PERSON_ROLES).where(F.col("data_key").isNotNull()).select("data_key")
    new = (batch.where(key_present(["data_key"])).join(open_keys, "data_key", "left_anti")
           .unionByName(batch.where(~key_present(["data_key"]))))
    rows = new.select("data_key", "data_hash", "load_time",
                      F.lit(None).cast("bigint").alias("person_id"))
    return assign_ids(rows, "person_id", next_id(dim, "person_id"))


def apply_person_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the open version of every key the feed deletes and does not upsert."""
    person, dim = _inputs(spark, data_dir)
    return apply_deletes(dim, delete_keys(person, PERSON_ROLES), PERSON_ROLES)


def dedupe_person_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person feed reduced to the latest row per key (null keys all kept)."""
    person = read_table(spark, data_dir, "person")
    return latest_per_key(person, ["data_key"], ["load_time", "data_hash"])


def batch_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on more than one distinct feed row, which a plain load rejects."""
    return duplicate_keys(read_table(spark, data_dir, "person"), ["data_key"])


def person_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the person load under each SCD type 1 to 6."""
    person, dim = _inputs(spark, data_dir)
    rules = MergeRules.for_target(person_spec(1), AS_OF, RUN_TIME)
    return preview_load(dim, _person_batch(person), rules)


def scd3_history_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of the in-row history the SCD 3 person load writes."""
    loaded = person_scd3_load(spark, data_dir)
    return loaded.select("data_key", F.col("valid_to").isNull().alias("row_open"),
                         F.posexplode("history").alias("pos", "h")).select(
        "data_key", "row_open", (F.col("pos") + 1).cast("int").alias("element_no"),
        F.col("h.data_hash").alias("data_hash"), F.col("h.load_time").alias("load_time"))


# -------------------------------------------------------------- staging

def read_person_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person feed, checked against its declared schema."""
    return read_table(spark, data_dir, "person")


def stage_person_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed through the latest dim_person registration."""
    person = read_table(spark, data_dir, "person")
    row = target_registry(read_table(spark, data_dir, "ctrl_target")).where(
        F.col("target_data") == "dim_person").first()
    return stage(person, target_spec(row, id_col="person_id"))


def _member_source(spark: SparkSession, data_dir: str):
    registry = source_registry(read_table(spark, data_dir, "ctrl_source"),
                               read_table(spark, data_dir, "ctrl_target"))
    row = registry.where((F.col("target_data") == "dim_person")
                         & (F.col("source_label") == "member_export")).first()
    from martkit.plans.registry import source_spec
    return source_spec(row)


def map_member_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one for the member export through its registered field map."""
    member = read_table(spark, data_dir, "member_export")
    src = _member_source(spark, data_dir)
    return map_fields(member, person_spec().loaded_fields, src.mapping())


def conform_member_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged member export cast to the dimension's types with insert defaults."""
    member = read_table(spark, data_dir, "member_export")
    staged = stage(member, person_spec(), _member_source(spark, data_dir))
    return conform(staged, DIM_PERSON, dict(PERSON_DEFAULTS), AS_OF, RUN_TIME)


def source_query_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the registered source query that reads only rows newer than the target."""
    person, dim = _inputs(spark, data_dir)
    sources = read_table(spark, data_dir, "ctrl_source")
    sql = sources.where(F.col("source_id") == 5).select("transformation").first()[0]
    return transform_source(spark, sql, {"person": person, "dim_person": dim},
                            {"TARGET_DATA": "dim_person"})


def derive_person_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business key of each feed row from the fields flagged for the key."""
    person = read_table(spark, data_dir, "person").select(*KEY_FIELDS)
    return derive_key(person, KEY_FIELDS)


def derive_person_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change hash of each feed row from the fields flagged for the hash."""
    person = read_table(spark, data_dir, "person").select(*HASH_FIELDS)
    return derive_hash(person, HASH_FIELDS)


# ------------------------------------------------------- dimension views

def current_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open versions of the person dimension."""
    return current_rows(read_table(spark, data_dir, "dim_person"), PERSON_ROLES)


def as_of_rows(dim: DataFrame, day: dt.date, roles: Roles = PERSON_ROLES) -> DataFrame:
    """Rows valid on ``day`` (``valid_to`` is inclusive)."""
    d = F.lit(day.isoformat()).cast("date")
    return dim.where((F.col(roles.valid_from) <= d)
                     & (F.col(roles.valid_to).isNull() | (F.col(roles.valid_to) >= d)))


def person_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time view of the person dimension on 2023-12-01."""
    return as_of_rows(read_table(spark, data_dir, "dim_person"), dt.date(2023, 12, 1))


def person_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known version of each person across the dimension and its history,
    numbered in source-time order (equal times share a number)."""
    dim = read_table(spark, data_dir, "dim_person").withColumn("origin", F.lit("dimension"))
    hist = read_table(spark, data_dir, "person_history").withColumn("origin", F.lit("history"))
    rows = dim.unionByName(hist).where(F.col("data_key").isNotNull())
    # Number the distinct (key, time) pairs with a range-partitioned scan, so
    # a key with many versions spans many tasks, then join the numbers back.
    times = rows.select("data_key", "load_time").distinct()
    numbered = number_in_key(times, ["data_key"], ["load_time"], "version_no").select(
        F.col("data_key").alias("_k"), F.col("load_time").alias("_t"), "version_no")
    cond = (rows["data_key"] == numbered["_k"]) & rows["load_time"].eqNullSafe(numbered["_t"])
    return rows.join(numbered, cond).select(
        "origin", "person_id", "data_key", "data_hash", "title", "load_time", "valid_from",
        "valid_to", "version_no")


def validity_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose versions overlap, leave gaps or have more than one open row.

    Each row is compared with the previous version of its key (by start,
    then id) through a range-partitioned scan, so a key with many versions
    spans many tasks.
    """
    dim = read_table(spark, data_dir, "dim_person").where(F.col("data_key").isNotNull()).select(
        "data_key", "valid_from", "person_id", "valid_to")
    rows = with_previous(dim, ["data_key"], ["valid_from", "person_id"], ["valid_to"])
    prev_to, has_prev = F.col(prev_name("valid_to")), F.col(HAS_PREV)
    pairs = rows.select(
        "data_key", F.col("valid_to").isNull().alias("is_open"),
        (has_prev & (prev_to.isNull() | (F.col("valid_from") <= prev_to))).alias("overlap"),
        (has_prev & prev_to.isNotNull() & (F.datediff("valid_from", prev_to) > 1)).alias("gap"))
    out = pairs.groupBy("data_key").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if("is_open").alias("open_rows"),
        F.count_if("overlap").alias("overlaps"), F.count_if("gap").alias("gaps"))
    return out.where((F.col("open_rows") > 1) | (F.col("overlaps") > 0) | (F.col("gaps") > 0))


def check_person_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows breaking not-null, primary-key or reference rules."""
    dim = read_table(spark, data_dir, "dim_person")
    platform = read_table(spark, data_dir, "platform")
    organization = read_table(spark, data_dir, "organization")
    return check_constraints(
        dim, report=["person_id", "data_key"], not_null=["data_key", "data_hash"],
        unique=["person_id"],
        references=[("platform_id", platform, "platform_id"),
                    ("organization_id", organization, "organization_id")])


# ------------------------------------------------------------ feed checks

def newer_arrivals(feed: DataFrame) -> DataFrame:
    """Per (key, arrival time): the greatest source time of rows of the key that
    arrived strictly earlier.

    Rows are first reduced to one per (key, arrival time) with map-side
    combining; the running maximum then runs over those reduced rows as a
    range-partitioned scan, so a key with many arrivals spans many tasks.
    """
    per_arrival = (feed.where(F.col("data_key").isNotNull())
                   .groupBy("data_key", "arrived_at").agg(F.max("load_time").alias("_lt")))
    running = max_before(per_arrival, ["data_key"], ["arrived_at"], "_lt", "newer_load_time")
    return running.select("data_key", "arrived_at", "newer_load_time")


def _with_newer(feed: DataFrame) -> DataFrame:
    newer = newer_arrivals(feed)
    return feed.join(newer, ["data_key", "arrived_at"], "left")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that arrived after a newer version of their key had arrived."""
    person = read_table(spark, data_dir, "person")
    rows = _with_newer(person.where(F.col("data_key").isNotNull()))
    return rows.where(F.col("load_time") < F.col("newer_load_time")).select(
        "data_key", "load_time", "arrived_at", "newer_load_time")


def unhashed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed updates that changed score or photo but kept the hash.

    A hash-gated load ignores them, so they are listed for follow-up.  Rows of
    a key are compared with the previous row in source-time order through a
    range-partitioned scan, so a key with many rows spans many tasks.
    """
    person = read_table(spark, data_dir, "person").dropDuplicates().where(
        F.col("data_key").isNotNull())
    order = ["load_time", "arrived_at", "data_hash", "score", "photo_url"]
    rest = [c for c in person.columns if c not in order and c != "data_key"]
    rows = with_previous(person, ["data_key"], order + rest, ["data_hash", "score", "photo_url"])
    prev = {c: F.col(prev_name(c)) for c in ("data_hash", "score", "photo_url")}
    same_hash = (F.col(HAS_PREV) & F.col("data_hash").isNotNull()
                 & (F.col("data_hash") == prev["data_hash"]))
    out = rows.select(
        "data_key", "load_time", "arrived_at", F.coalesce(same_hash, F.lit(False)).alias("_same"),
        (~F.col("score").eqNullSafe(prev["score"])).alias("score_changed"),
        (~F.col("photo_url").eqNullSafe(prev["photo_url"])).alias("photo_changed"))
    return out.where(F.col("_same") & (F.col("score_changed") | F.col("photo_changed"))).drop("_same")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10000) -> DataFrame:
    """Each row ``count_col`` times, without one task producing a large group.

    A row standing for many copies is first split into chunks of at most
    ``chunk`` copies, the chunks are spread over the cluster, and each chunk
    is expanded where it lands.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / chunk).cast("int") - 1)))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in chunks.columns]))
    size = F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).drop(
        "_chunk", "_copy", count_col)


def validate_person_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each feed row with its first problem, or null when it is clean.

    Problems in order: repeat (an extra copy of a row), null_key, null_hash,
    unknown_platform, unknown_organization, late.  Clean rows are written to a
    staging table and the others, with their problem, to a quarantine table.
    """
    person = read_table(spark, data_dir, "person")
    platforms = read_table(spark, data_dir, "platform").select(
        F.col("platform_id").alias("_pid")).distinct()
    orgs = read_table(spark, data_dir, "organization").select(
        F.col("organization_id").alias("_oid")).distinct()
    copies = person.groupBy(*person.columns).agg(F.count(F.lit(1)).alias("_copies"))
    checked = (_with_newer(copies)
               .join(platforms, F.col("platform_id") == F.col("_pid"), "left")
               .join(orgs, F.col("organization_id") == F.col("_oid"), "left"))
    problem = (F.when(F.col("data_key").isNull(), "null_key")
               .when(F.col("data_hash").isNull(), "null_hash")
               .when(F.col("platform_id").isNotNull() & F.col("_pid").isNull(), "unknown_platform")
               .when(F.col("organization_id").isNotNull() & F.col("_oid").isNull(),
                     "unknown_organization")
               .when(F.col("load_time") < F.col("newer_load_time"), "late"))
    first_copy = checked.select(*person.columns, problem.alias("problem"))
    extra = repeat_rows(copies.where(F.col("_copies") > 1)
                        .withColumn("_copies", F.col("_copies") - 1), "_copies")
    tagged = first_copy.unionByName(extra.withColumn("problem", F.lit("repeat")))
    store = TableStore(spark, new_run_dir(spark, "validate_person_feed"))
    tagged = tagged.persist()
    try:
        clean = store.write_version(tagged.where(F.col("problem").isNull()), "person_staging", "v0001")
        quarantine = store.write_version(tagged.where(F.col("problem").isNotNull()),
                                         "person_quarantine", "v0001")
    finally:
        tagged.unpersist()
    return spark.read.parquet(clean).unionByName(spark.read.parquet(quarantine))


def person_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn of the feed: rows, distinct keys, new keys and delete tags."""
    person = read_table(spark, data_dir, "person")
    month = F.trunc("load_time", "month").cast("date")
    by_month = person.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("data_key").alias("keys"),
        F.count_if(F.col("digest") == "DELETE").alias("deletes"))
    first_seen = (person.where(F.col("data_key").isNotNull()).groupBy("data_key")
                  .agg(F.min("load_time").alias("_first"))
                  .groupBy(F.trunc("_first", "month").cast("date").alias("month"))
                  .agg(F.count(F.lit(1)).alias("new_keys")))
    return by_month.join(first_seen, "month", "left").select(
        "month", "row_count", "keys", F.coalesce("new_keys", F.lit(0)).alias("new_keys"),
        "deletes")
