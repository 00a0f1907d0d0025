"""Streams over tables stored as folders of part files, and odd events."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.plans.loads import LoadLog, SourceLoadError, load_sources
from martkit.plans.person import person_spec
from martkit.sources.sinks import TableStore
from martkit.sources.tables import read_table
from martkit.spec import SourceSpec
from martkit.streaming import jobs


def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path):
    for table in ("dim_person", "person", "ctrl_log", "events"):
        read_table(spark, small_dir, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job, ids in ((jobs.person_stream_load_scd1, ["person_id"]), (jobs.load_log_stream_monitor, []),
                     (jobs.events_user_stream_load, ["user_sk"])):
        one, parts = job(spark, small_dir).drop(*ids), job(spark, str(tmp_path)).drop(*ids)
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts).isEmpty()


def test_events_without_a_time_keep_ids_and_come_first(spark, tmp_path):
    rows = [(1, None, 7, "view", 1.0, "{}"), (2, dt.datetime(2024, 1, 2), 7, "buy", 2.0, "{}"),
            (3, None, 8, "view", 3.0, "{}")]
    spark.createDataFrame(rows, jobs.EVENTS).write.parquet(f"{tmp_path}/events.parquet")
    users = {r["user_id"]: r for r in jobs.events_user_stream_load(spark, str(tmp_path)).collect()}
    assert users[7]["event_type"] == "buy" and users[8]["value"] == 3.0
    assert all(r["user_sk"] is not None for r in users.values())
    assert users[8]["valid_from"] is None


def test_person_stream_keeps_ids_beyond_double_precision(spark, small_dir, tmp_path):
    shift = 2 ** 53 + 1
    people = read_table(spark, small_dir, "dim_person")
    people.withColumn("person_id", F.col("person_id") + shift).write.parquet(f"{tmp_path}/dim_person.parquet")
    read_table(spark, small_dir, "person").write.parquet(f"{tmp_path}/person.parquet")
    loaded = jobs.person_stream_load_scd1(spark, str(tmp_path))
    before = people.select((F.col("person_id") + shift).alias("person_id"))
    assert before.join(loaded, "person_id", "left_anti").isEmpty()


def test_sources_run_their_query_and_a_failure_is_raised_at_the_end(spark, small_dir, tmp_path):
    people, feed = (read_table(spark, small_dir, t) for t in ("dim_person", "person"))
    store = TableStore(spark, str(tmp_path))
    log = LoadLog(spark, store, None)
    spec = person_spec(1)
    first = SourceSpec(label="none", table="person", transformation="select * from person where false")
    assert load_sources(people, [(first, feed)], spec, dt.date(2024, 5, 1), store, log).count() == people.count()
    broken = SourceSpec(label="broken", table="person", transformation="select missing from person")
    with pytest.raises(SourceLoadError, match="broken"):
        load_sources(people, [(broken, feed)], spec, dt.date(2024, 5, 1), store, log)
    assert log.read().where("event_status = 'FAILED' and event_message <> ''").count() == 1
