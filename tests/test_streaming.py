"""Streaming loads restart from their checkpoint and equal a day-by-day batch replay."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from martkit.functions.ids import next_id
from martkit.operators import scd
from martkit.operators.scd import MergeRules
from martkit.plans.control import log_summary
from martkit.plans.loads import prepare_batch
from martkit.plans.person import person_spec
from martkit.sources.tables import read_table
from martkit.streaming import jobs
from tests.compare import normalized


def land(df, day_col, days, landing):
    """Write one file per day, in day order, as files would arrive."""
    for day in days:
        (df.where(F.to_date(day_col) == F.lit(day)).coalesce(1)
         .write.parquet(f"{landing}/day={day.isoformat()}"))


def first_days(df, day_col, n):
    rows = df.select(F.to_date(day_col).alias("d")).distinct().orderBy("d").limit(n).collect()
    return [r.d for r in rows]


def test_person_stream_restarts_and_equals_replay(spark, small_dir):
    person = read_table(spark, small_dir, "person")
    days = first_days(person, "arrived_at", 6)
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = tempfile.mkdtemp(prefix="stream-run-")
    land(person, "arrived_at", days[:3], landing)
    jobs.person_stream_load_scd1(spark, small_dir, source_dir=landing, run_dir=run_dir,
                                 max_files=1)
    land(person, "arrived_at", days[3:], landing)
    streamed = jobs.person_stream_load_scd1(spark, small_dir, source_dir=landing,
                                            run_dir=run_dir, max_files=1)
    again = jobs.person_stream_load_scd1(spark, small_dir, source_dir=landing, run_dir=run_dir)

    spec = person_spec(1)
    current = read_table(spark, small_dir, "dim_person")
    for day in days:
        rows = person.where(F.to_date("arrived_at") == F.lit(day))
        rules = MergeRules.for_target(spec, day, dt.datetime.combine(day, dt.time()),
                                      next_id(current, "person_id"))
        current = spark.createDataFrame(
            scd.scd1(current, prepare_batch(rows, spec), rules).target.collect(), current.schema)
    # Which fresh id a new row gets is free; everything else must match.
    assert normalized(streamed.drop("person_id").collect()) == normalized(
        current.drop("person_id").collect())
    ids = [r.person_id for r in streamed.collect()]
    assert len(ids) == len(set(ids))
    assert normalized(again.collect()) == normalized(streamed.collect())


def test_log_monitor_restart_counts_each_row_once(spark, small_dir):
    log = read_table(spark, small_dir, "ctrl_log")
    days = [r.d for r in log.select(F.to_date("event_time").alias("d")).distinct()
            .orderBy("d").collect()]
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = tempfile.mkdtemp(prefix="stream-run-")
    half = len(days) // 2
    (log.where(F.to_date("event_time") < F.lit(days[half])).coalesce(1)
     .write.parquet(f"{landing}/part=1"))
    jobs.load_log_stream_monitor(spark, small_dir, source_dir=landing, run_dir=run_dir)
    (log.where(F.to_date("event_time") >= F.lit(days[half])).coalesce(1)
     .write.parquet(f"{landing}/part=2"))
    final = jobs.load_log_stream_monitor(spark, small_dir, source_dir=landing, run_dir=run_dir)
    assert normalized(final.collect()) == normalized(log_summary(log).collect())


def test_events_stream_keeps_latest_event_per_user(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/events.parquet")
    days = first_days(events, "ts", 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = tempfile.mkdtemp(prefix="stream-run-")
    land(events, "ts", days[:2], landing)
    jobs.events_user_stream_load(spark, small_dir, source_dir=landing, run_dir=run_dir,
                                 max_files=1)
    land(events, "ts", days[2:], landing)
    users = jobs.events_user_stream_load(spark, small_dir, source_dir=landing, run_dir=run_dir)
    seen = events.where(F.to_date("ts").isin(days))
    latest = {r.user_id: r for r in seen.groupBy("user_id").agg(
        F.max(F.struct("ts", "event_id", "event_type", "value")).alias("m")).select(
        "user_id", "m.*").collect()}
    got = {r.user_id: r for r in users.collect()}
    assert set(got) == set(latest)
    for uid, r in got.items():
        assert (r.load_time, r.event_type) == (latest[uid].ts, latest[uid].event_type)
    assert len({r.user_sk for r in got.values()}) == len(got)
