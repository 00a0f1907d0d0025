"""Physical plans stay Spark-native: no row-at-a-time Python, no Cartesian
products, filters and column pruning reach the Parquet scan, and merges do
not shuffle the target when the batch is small."""

from __future__ import annotations

import datetime as dt

import pytest

from martkit.operators import scd
from martkit.operators.scd import MergeRules
from martkit.plans import contacts, person
from martkit.plans.loads import prepare_batch
from martkit.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    person.classify_person_changes, person.expire_person_versions,
    person.late_arrival_report, person.check_person_constraints,
    contacts.contacts_by_organization, contacts.contact_star_summary,
    contacts.top_connected_persons, contacts.contact_person_version_lookup,
])
def test_reports_have_no_python_or_cartesian_steps(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_current_rows_filter_reaches_the_scan(spark, small_dir):
    df = person.current_person_rows(spark, small_dir).select("person_id", "data_key")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(valid_to)]" in text
    assert "ReadSchema: struct<person_id:bigint,data_key:string,valid_to:date>" in text


def test_small_batch_merge_does_not_shuffle_the_target(spark, small_dir):
    dim = read_table(spark, small_dir, "dim_person")
    batch = prepare_batch(read_table(spark, small_dir, "person"), person.person_spec(1))
    rules = MergeRules.for_target(person.person_spec(1), dt.date(2024, 5, 1), id_start=10 ** 9)
    rows = scd.scd1(dim, batch, rules).rows
    rows.collect()
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("scd_type", [2, 4])
def test_large_batch_merge_shuffles_the_target_once(spark, small_dir, tmp_path, scd_type):
    dim = read_table(spark, small_dir, "dim_person")
    spec = person.person_spec(scd_type)
    prepare_batch(read_table(spark, small_dir, "person"), spec).write.parquet(str(tmp_path / "batch"))
    batch = spark.read.parquet(str(tmp_path / "batch"))
    rules = MergeRules.for_target(spec, dt.date(2024, 5, 1), id_start=10 ** 9)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        result = scd.merge(dim, batch, rules, scd_type, dim.limit(0))
        rows = result.rows.drop(scd.ACTION)
        if result.archived is not None:
            rows = rows.unionByName(result.archived)
        rows.collect()
        final = plan(rows).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set(limit, before)
    reused = [line for line in final.splitlines() if "ReusedExchange [person_id" in line]
    shuffled = [line for line in final.splitlines() if "- Exchange hashpartitioning(data_key" in line]
    assert len(shuffled) == 1 and len(reused) == scd_type // 2
