"""Person loads equal their SQL except for the free choice of new ids, and the
approximate sketches stay within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from martkit.plans import contacts, person
from martkit.plans.sql.loads import load_sql
from martkit.sources.tables import read_table
from tests.compare import assert_same

LOADS = load_sql()


@pytest.mark.parametrize("name", sorted(LOADS))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_load_matches_sql_but_for_ids(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    if name == "contact_fact_load":
        loaded = contacts.contact_fact_load(spark, data_dir)
        assert_same(loaded.drop("person_contact_id"), data_dir, LOADS[name])
        ids = [r.person_contact_id for r in loaded.collect()]
        assert len(ids) == len(set(ids))
        return
    loaded = getattr(person, name)(spark, data_dir)
    assert_same(loaded.drop("person_id"), data_dir, LOADS[name])
    dim = read_table(spark, data_dir, "dim_person")
    top = dim.agg(F.max("person_id")).first()[0]
    if "output" in loaded.columns:
        loaded = loaded.where("output = 'target'")
    ids = [r.person_id for r in loaded.collect()]
    assert len(ids) == len(set(ids))
    fresh = set(ids) - {r.person_id for r in dim.collect()}
    assert all(i > top for i in fresh)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx = {r.platform_id: r.approx_contacts for r in
              contacts.approx_distinct_contacts_per_platform(spark, data_dir).collect()}
    exact = {r.platform_id: r.n for r in read_table(spark, data_dir, "person_contact")
             .groupBy("platform_id").agg(F.count_distinct("contact_key").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.platform_id: r for r in contacts.relationship_score_quantiles(spark, data_dir).collect()}
    latest = contacts.latest_contacts(read_table(spark, data_dir, "person_contact"))
    score = F.col("relationship_score")
    scores = {}
    for r in latest.where(score.isNotNull() & ~F.isnan(score)).select("platform_id", score).collect():
        scores.setdefault(r.platform_id, []).append(r.relationship_score)
    assert set(got) == set(scores)
    for k, values in scores.items():
        values.sort()
        n = len(values)
        assert got[k].scores == n
        for q, value in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
