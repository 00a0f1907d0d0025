"""Streaming jobs of the mart.

Each job reads its source as a file stream (by default the source table's own
file in the data folder; in production the landing folder new files arrive
in), applies the arrival days of each micro-batch in day order on the previous
result, and returns the table after everything available was processed.  Passing the same
``run_dir`` again resumes from the stream's checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.batch import latest_per_key
from martkit.functions.hashing import digest
from martkit.operators.keyed import lookup_id
from martkit.operators.replay import DAY, DAY_NO, Replayed, replay
from martkit.operators.scd import MergeRules
from martkit.operators.staging import stage
from martkit.plans.contacts import contact_fact_spec, person_lookup
from martkit.plans.control import log_summary
from martkit.plans.person import person_spec
from martkit.session import new_run_dir
from martkit.sources.changes import ChangedTable
from martkit.sources.schemas import CTRL_LOG, FACT_CONTACT, PERSON, PERSON_CONTACT, struct
from martkit.sources.sinks import TableStore
from martkit.sources.tables import read_table, table_path
from martkit.spec import Roles
from martkit.streaming.stream_load import StreamTableLoader, file_stream, run_stream

EVENTS = struct("event_id bigint, ts timestamp_ntz, user_id bigint, "
                              "event_type string, value double, props string")
USER_DIM = struct("user_sk bigint, user_id bigint, event_type string, value double, "
                                "load_time timestamp_ntz, created_at timestamp_ntz, "
                                "valid_from date, valid_to date, data_hash string")
USER_COLUMNS = [f.name for f in USER_DIM.fields if f.name != "data_hash"]


def _source(data_dir: str, source_dir: str | None, table: str) -> str:
    """Where a stream reads: a landing folder, or the table itself, which is one
    file or a folder of part files."""
    return source_dir or table_path(data_dir, table)


def person_stream_load_scd1(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                            run_dir: str | None = None, max_files: int | None = None
                            ) -> DataFrame:
    """Load the person feed as a stream into the person dimension by SCD 1.

    Starts from ``dim_person``; each arrival day runs with as_of that day.
    """
    store = TableStore(spark, run_dir or new_run_dir(spark, "person_stream_load_scd1"))
    spec = person_spec(1)
    rules = MergeRules.for_target(spec, dt.date(2000, 1, 1))

    def load(current: DataFrame, rows: DataFrame) -> Replayed:
        reduced = latest_per_key(rows, [DAY, "data_key"], ["load_time", "data_hash"])
        return replay(current, stage(reduced, spec, carry=[DAY]), rules, 1)

    table = ChangedTable(store, "dim_person", read_table(spark, data_dir, "dim_person"), "person_id")
    handler = StreamTableLoader(table, F.to_date("arrived_at"), load)
    path = _source(data_dir, source_dir, "person")
    run_stream(file_stream(spark, path, PERSON, max_files=max_files), handler,
               f"{store.root}/_checkpoint")
    return table.current()


def contact_stream_load(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                        run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load the contact feed as a stream into an initially empty contact fact.

    Each day's rows are reduced per contact key, resolve their person to the
    current dimension rows (unmatched rows are dropped) and merge by SCD 1 on
    the contact key.  A contact that gives several rows on a day, since its
    person has several open rows, matches the fact rows of the same person only.
    """
    store = TableStore(spark, run_dir or new_run_dir(spark, "contact_stream_load"))
    spec = contact_fact_spec()
    lookup = person_lookup(read_table(spark, data_dir, "dim_person"))
    rules = MergeRules.for_target(spec, dt.date(2000, 1, 1))

    def load(current: DataFrame, rows: DataFrame) -> Replayed:
        reduced = latest_per_key(rows, [DAY, "data_key"], ["load_time", "data_hash"])
        staged = stage(reduced, spec, carry=[DAY, "person_key"]).drop("person_id")
        batch = lookup_id(staged, lookup.dim, ("person_key", "data_key"), "person_id")
        return replay(current, batch.drop("person_key"), rules, 1, own="person_id")

    table = ChangedTable(store, "fact_contact", spark.createDataFrame([], FACT_CONTACT), "person_contact_id")
    handler = StreamTableLoader(table, F.to_date("arrived_at"), load)
    path = _source(data_dir, source_dir, "person_contact")
    run_stream(file_stream(spark, path, PERSON_CONTACT, max_files=max_files), handler,
               f"{store.root}/_checkpoint")
    return table.current()


def user_batch(events: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """One row per user (latest by time, then event id); null users all kept.

    The change hash covers the event type, value and time, so any difference
    counts as a change.  ``keys`` may add a day column to reduce per day.
    """
    extra = [k for k in keys if k != "user_id"]
    latest = latest_per_key(events.dropDuplicates(), list(keys), ["ts", "event_id"])
    staged = latest.select(*extra, "user_id", "event_type", "value",
                           F.col("ts").alias("load_time"))
    return staged.withColumn("data_hash", digest(staged, ["event_type", "value", "load_time"]))


USER_RULES = MergeRules(roles=Roles(key=("user_id",), hash="data_hash", time="load_time"),
                        loaded=("user_id", "event_type", "value", "load_time", "data_hash"),
                        as_of=dt.date(2000, 1, 1), run_time=dt.datetime(2000, 1, 1),
                        id_col="user_sk",
                        defaults=(("created_at", "run_time"), ("valid_from", "as_of")))


def events_user_stream_load(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                            run_dir: str | None = None, max_files: int | None = None
                            ) -> DataFrame:
    """Stream the events feed into a user dimension holding each user's latest event.

    Events without a time come before all others; users they insert have no dates.
    """
    store = TableStore(spark, run_dir or new_run_dir(spark, "events_user_stream_load"))

    def load(current: DataFrame, rows: DataFrame) -> Replayed:
        batch = user_batch(rows, (DAY_NO, "user_id")).withColumn(DAY, F.to_date("load_time"))
        return replay(current, batch, USER_RULES, 1)

    table = ChangedTable(store, "dim_user", spark.createDataFrame([], USER_DIM), "user_sk")
    handler = StreamTableLoader(table, F.to_date("ts"), load)
    path = _source(data_dir, source_dir, "events")
    run_stream(file_stream(spark, path, EVENTS, max_files=max_files), handler,
               f"{store.root}/_checkpoint")
    return table.current().select(*USER_COLUMNS)


def load_log_stream_monitor(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                            run_dir: str | None = None, max_files: int | None = None
                            ) -> DataFrame:
    """Running per-day, per-status statement counts over the load log as a stream.

    A streaming aggregate keeps its counts in the checkpoint's state store, so
    a restart continues the counts without counting a row twice.  Every
    micro-batch writes the complete current counts as a new version.
    """
    store = TableStore(spark, run_dir or new_run_dir(spark, "load_log_stream_monitor"))
    path = _source(data_dir, source_dir, "ctrl_log")
    counts = log_summary(file_stream(spark, path, CTRL_LOG, max_files=max_files))

    def handler(batch: DataFrame, batch_id: int) -> None:
        store.write_version(batch, "log_summary", f"{batch_id:010d}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(handler)
             .option("checkpointLocation", f"{store.root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = store.read_latest("log_summary")
    if latest is None:
        return spark.createDataFrame([], "day date, status string, statements bigint, "
                                         "with_message bigint")
    return latest
