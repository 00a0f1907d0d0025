"""Facts keep one open row per contact and person when dimension ids change;
a mart run covers every dimension and binds source queries safely."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.functions.batch import DuplicateKeys
from martkit.plans.contacts import contact_fact_spec, person_lookup
from martkit.plans.loads import MATCH, _with_match, empty_like, load_fact
from martkit.plans.mart import mart_load
from martkit.sources.schemas import DIM_PERSON, FACT_CONTACT
from martkit.sources.tables import read_table, transform_source

DAY = dt.date(2024, 5, 1)


def people(spark, ids_by_key):
    rows = [(i, key) for key, ids in ids_by_key.items() for i in ids]
    df = spark.createDataFrame(rows, "person_id bigint, data_key string")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in DIM_PERSON.fields])


def contacts(spark, small_dir, rows):
    """One feed row per (contact key, person key, hash)."""
    made = spark.createDataFrame(rows, "data_key string, person_key string, data_hash string")
    like = read_table(spark, small_dir, "person_contact").schema
    given = {"load_time": F.lit(dt.datetime(2024, 4, 1)).cast("timestamp_ntz").alias("load_time")}
    return made.select(*[F.col(f.name) if f.name in made.columns
                         else given.get(f.name, F.lit(None).cast(f.dataType).alias(f.name))
                         for f in like.fields])


def load(fact, feed, dim, **options):
    result, _ = load_fact(fact, feed, contact_fact_spec(), None, DAY, [person_lookup(dim)], **options)
    return result.rows.drop("_action")


def test_reload_updates_facts_whose_person_got_a_new_id(spark, small_dir, tmp_path):
    empty = spark.createDataFrame([], FACT_CONTACT)
    first = contacts(spark, small_dir, [("c1", "p", "a"), ("c2", "two", "a"), (None, "p", "a")])
    load(empty, first, people(spark, {"p": [1], "two": [5, 6]})).write.parquet(f"{tmp_path}/fact")
    second = contacts(spark, small_dir, [("c1", "p", "b"), ("c2", "two", "b"), ("c3", "gone", "b")])
    after = load(spark.read.parquet(f"{tmp_path}/fact"), second, people(spark, {"p": [2], "two": [5, 6]}))
    assert after.columns == FACT_CONTACT.names
    found = sorted(((r["data_key"] or "", r["person_id"], r["data_hash"]) for r in after.collect()))
    assert found == [("", 1, "a"), ("c1", 2, "b"), ("c2", 5, "b"), ("c2", 6, "b")]


def test_fact_load_can_refuse_duplicate_keys(spark, small_dir):
    twice = contacts(spark, small_dir, [("c1", "p", "a"), ("c1", "p", "b")])
    with pytest.raises(DuplicateKeys):
        load(spark.createDataFrame([], FACT_CONTACT), twice, people(spark, {"p": [1]}), on_duplicate="error")


def test_source_queries_leave_no_views(spark):
    numbers = transform_source(spark, "select id + 1 as n from passing_view", {"passing_view": spark.range(2)})
    assert not spark.catalog.tableExists("passing_view")
    assert sorted(r["n"] for r in numbers.collect()) == [1, 2]


def test_mart_run_loads_the_named_target_type(spark, small_dir):
    with pytest.raises(ValueError):
        mart_load(spark, small_dir, target_type="OTHER")
    log = {r["target"]: r for r in mart_load(spark, small_dir, target_type="DIM").collect()}
    assert log["dim_platform"]["inserted"] == read_table(spark, small_dir, "platform").count()
    assert log["dim_organization"]["event_status"] == "SUCCEDDED"
    assert "dim_person" in log and not any(t.startswith("fact") for t in log)


def test_first_loads_meet_no_table(spark):
    joined = empty_like(spark, FACT_CONTACT).join(spark.range(5).selectExpr("cast(id as string) as data_key"), "data_key", "full")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == 5


def test_null_keys_are_found_before_facts_are_matched(spark):
    fact = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "data_key string, person_id long")
    marked = _with_match(fact, spark.createDataFrame([("b",)], "data_key string"), ["data_key"], ["person_id"])
    assert not marked.schema[MATCH].nullable
    assert {r.person_id: r[MATCH] for r in marked.collect()} == {1: "", 2: '{"person_id":2}', 3: ""}
