"""The per-key replay equals merging one day at a time (the brute-force way)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.functions.batch import latest_per_key
from martkit.functions.ids import next_id
from martkit.operators import scd
from martkit.operators.replay import replay
from martkit.operators.scd import MergeRules
from martkit.operators.staging import stage
from martkit.plans.person import person_spec
from martkit.session import new_run_dir
from martkit.sources.changes import ChangedTable
from martkit.sources.sinks import TableStore
from martkit.sources.tables import read_table
from martkit.spec import Roles
from tests.compare import normalized


def daily_batches(person, days):
    by_day = person.withColumn("batch_day", F.to_date("arrived_at")).where(
        F.col("batch_day").isin(days))
    return latest_per_key(by_day, ["batch_day", "data_key"], ["load_time", "data_hash"])


def arrival_days(person):
    """Every twentieth arrival day from the first to the last."""
    found = person.select(F.to_date("arrived_at").alias("d")).distinct().orderBy("d").collect()
    return [r.d for r in found][::20]


def one_day_at_a_time(spark, start, batches, spec, days, policy):
    current = start
    versions = {}
    for day in days:
        rows = batches.where(F.col("batch_day") == F.lit(day)).drop("batch_day")
        rules = MergeRules.for_target(spec, day, dt.datetime.combine(day, dt.time()),
                                      next_id(current, "person_id"))
        out = scd.merge(current, stage(rows, spec), rules, policy).target
        current = spark.createDataFrame(out.collect(), start.schema)
        versions[day] = current
    return versions


@pytest.mark.parametrize("policy", [1, 2])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_equals_daily_merges(spark, request, folder, policy):
    data_dir = request.getfixturevalue(folder)
    person = read_table(spark, data_dir, "person")
    dim = read_table(spark, data_dir, "dim_person")
    days = arrival_days(person)
    spec = person_spec(policy)
    batches = daily_batches(person, days)
    expected = one_day_at_a_time(spark, dim, batches, spec, days, policy)
    staged = stage(batches, spec, carry=["batch_day"]).withColumnRenamed("batch_day", "_day")
    result = replay(dim, staged, MergeRules.for_target(spec, days[0]), policy)
    for day in (days[2], days[-1]):
        got = result.version(day)
        assert normalized(got.drop("person_id").collect()) == normalized(
            expected[day].drop("person_id").collect())
        ids = [r.person_id for r in got.collect()]
        assert len(ids) == len(set(ids))
    final = result.version()
    top = dim.agg(F.max("person_id")).first()[0]
    new_ids = [r.person_id for r in final.join(dim.select("person_id"), "person_id", "left_anti").collect()]
    assert all(i > top for i in new_ids)


def test_rebuild_from_empty_equals_daily_merges(spark, small_dir):
    from martkit.sources.schemas import DIM_PERSON
    person = read_table(spark, small_dir, "person")
    empty = spark.createDataFrame([], DIM_PERSON)
    days = arrival_days(person)
    spec = person_spec(2)
    batches = daily_batches(person, days)
    expected = one_day_at_a_time(spark, empty, batches, spec, days, 2)[days[-1]]
    staged = stage(batches, spec, carry=["batch_day"]).withColumnRenamed("batch_day", "_day")
    got = replay(empty, staged, MergeRules.for_target(spec, days[0]), 2).version()
    assert normalized(got.drop("person_id").collect()) == normalized(
        expected.drop("person_id").collect())
    assert got.count() == got.select("person_id").distinct().count()


RULES = MergeRules(roles=Roles(key=("k",), hash="h", time="t"), loaded=("k", "h", "t", "who"), as_of=dt.date(2024, 1, 1),
                   run_time=dt.datetime(2024, 1, 1), id_col="id", defaults=(("valid_from", "as_of"),))
TABLE = "id bigint, k string, h string, t timestamp_ntz, who bigint, valid_from date, valid_to date"


def daily(spark, rows):
    return spark.createDataFrame([(None if d is None else dt.date(2024, 1, d), k, h, dt.datetime(2024, 1, 1), who)
                                  for d, k, h, who in rows], "_day date, k string, h string, t timestamp_ntz, who bigint")


def rows_of(df):
    return sorted((r.k or "", r.h, r.who, r.valid_from and r.valid_from.day or 0) for r in df.collect())


def test_several_rows_of_a_key_match_their_own(spark):
    empty = spark.createDataFrame([], TABLE)
    batches = daily(spark, [(1, "a", "1", 7), (2, "a", "2", 8), (3, "a", "3", 8), (3, "a", "3", 9),
                            (None, "b", "1", 1), (2, "b", "2", 1), (None, None, "1", 1)])
    done = replay(empty, batches, RULES, 1, own="who")
    # A single row takes over the key's row, with another person if need be.
    assert rows_of(done.version(dt.date(2024, 1, 2))) == [("", "1", 1, 0), ("a", "2", 8, 1), ("b", "2", 1, 0)]
    assert rows_of(done.version()) == [("", "1", 1, 0), ("a", "3", 8, 1), ("a", "3", 9, 3), ("b", "2", 1, 0)]


def test_changes_are_kept_by_day_and_compacted(spark):
    store = TableStore(spark, new_run_dir(spark, "changes"))
    table = ChangedTable(store, "t", spark.createDataFrame([], TABLE), "id", compact_after=2)
    for day in range(1, 6):
        batch = daily(spark, [(day, "a", str(day), day), (day, f"new {day}", "0", 0)])
        for _ in range(2 if day == 3 else 1):  # the third is written again, as after a restart
            table.append(replay(table.current(f"v{day}"), batch, RULES, 1).changes, f"v{day}")
    assert len(store.versions("t")) == 2
    for day in (2, 3, 5):
        expected = sorted([("a", str(day), day, 1)] + [(f"new {d}", "0", 0, d) for d in range(1, day + 1)])
        assert rows_of(table.after_day(dt.date(2024, 1, day))) == expected
    assert rows_of(table.current()) == expected
