"""The merge rules on a hand-built table covering every case.

Target rows carry note 'old' and batch rows note 'new'; dates are January
2024 and the run date is the 10th.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.functions.batch import DuplicateKeys, reduce_batch
from martkit.operators import scd
from martkit.operators.scd import MergeRules
from martkit.spec import Roles

AS_OF = dt.date(2024, 1, 10)
ROLES = Roles(key=("data_key",), hash="data_hash", time="load_time")
RULES = MergeRules(roles=ROLES, loaded=("data_key", "data_hash", "note", "load_time"),
                   as_of=AS_OF, run_time=dt.datetime(2024, 1, 10), id_col="id",
                   defaults=(("valid_from", "as_of"),))
TARGET_SCHEMA = ("id bigint, data_key string, data_hash string, note string, "
                 "load_time timestamp_ntz, valid_from date, valid_to date")
BATCH_SCHEMA = "data_key string, data_hash string, note string, load_time timestamp_ntz"


def d(day):
    return dt.date(2024, 1, day)


def t(day):
    return dt.datetime(2024, 1, day, 12)


@pytest.fixture(scope="module", params=["small batch", "large batch"], autouse=True)
def batch_size(spark, request):
    """Merges send small batches to the target and shuffle large ones."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, before if request.param == "small batch" else "-1")
    yield request.param
    spark.conf.set(limit, before)


@pytest.fixture(scope="module")
def target(spark):
    rows = [(1, "same", "h1", "old", t(1), d(1), None),
            (2, "aged", "h1", "old", t(8), d(8), None),
            (3, "fresh", "h1", "old", t(9), d(9), None),
            (4, "absent", "h1", "old", t(1), d(1), None),
            (5, "closed", "h1", "old", t(1), d(1), d(5)),
            (6, "nullhash", None, "old", t(1), d(1), None),
            (7, "late", "h1", "old", t(5), d(5), None)]
    return spark.createDataFrame(rows, TARGET_SCHEMA)


@pytest.fixture(scope="module")
def batch(spark):
    rows = [("same", "h1", "new", t(10)), ("aged", "h2", "new", t(10)),
            ("fresh", "h2", "new", t(10)), ("closed", "h2", "new", t(10)),
            ("nullhash", "h2", "new", t(10)), ("late", "h2", "new", t(3)),
            ("new", "h1", "new", t(10)), (None, "h1", "new", t(10))]
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["data_key"], []).append(r)
    return out


def test_scd1_overwrites_changed_open_rows(target, batch):
    rows = scd.scd1(target, batch, RULES).target
    assert rows.count() == 10
    k = by_key(rows)
    assert [r.note for r in k["same"]] == ["old"]
    assert [r.note for r in k["aged"]] == ["new"] and k["aged"][0].id == 2
    assert [r.note for r in k["fresh"]] == ["new"]
    assert [r.note for r in k["absent"]] == ["old"]
    assert sorted(r.note for r in k["closed"]) == ["new", "old"]
    assert [r.note for r in k["nullhash"]] == ["old"]
    assert [r.note for r in k["late"]] == ["new"]
    assert k["new"][0].valid_from == AS_OF and k[None][0].valid_to is None


def test_scd2_closes_aged_rows_and_inserts_versions(target, batch):
    rows = scd.scd2(target, batch, RULES).target
    assert rows.count() == 11
    k = by_key(rows)
    aged = sorted(k["aged"], key=lambda r: r.valid_from)
    assert (aged[0].id, aged[0].note, aged[0].valid_to) == (2, "old", d(9))
    assert (aged[1].note, aged[1].valid_from, aged[1].valid_to) == ("new", AS_OF, None)
    assert aged[1].id > 7
    fresh = k["fresh"]
    assert len(fresh) == 1 and (fresh[0].id, fresh[0].note, fresh[0].valid_from) == (3, "new", d(9))
    assert [r.note for r in k["late"]] == ["new"]


def test_open_rows_of_one_key_close_for_one_version(spark):
    target = spark.createDataFrame([(1, "twice", "h1", "old", t(1), d(1), None),
                                    (2, "twice", "h3", "old", t(2), d(2), None)], TARGET_SCHEMA)
    batch = spark.createDataFrame([("twice", "h2", "new", t(10))], BATCH_SCHEMA)
    rows = scd.scd2(target, batch, RULES).target.collect()
    assert sorted((r.note, r.valid_to) for r in rows if r.valid_to) == [("old", d(9))] * 2
    assert [r.note for r in rows if not r.valid_to] == ["new"]


def test_scd4_archives_aged_rows(target, batch, spark):
    history = spark.createDataFrame([], TARGET_SCHEMA)
    result = scd.scd4(target, history, batch, RULES)
    assert result.target.count() == 10
    archived = result.history.collect()
    assert [(r.id, r.data_key, r.note, r.valid_to) for r in archived] == [(2, "aged", "old", None)]
    five = scd.scd5(target, history, batch, RULES)
    assert sorted(five.target.collect()) == sorted(result.target.collect())


def test_scd3_appends_incoming_rows(target, batch):
    rows = scd.scd3(target, batch, RULES).target
    assert rows.count() == 9
    k = by_key(rows)
    closed = k["closed"][0]
    assert closed.note == "new" and closed.valid_to == d(5)
    assert [h.note for h in closed.history] == ["new"]
    assert k["same"][0].history is None and k["nullhash"][0].history is None
    assert [h.data_hash for h in k["aged"][0].history] == ["h2"]


def test_scd6_has_scd2_rows_and_shared_history(target, batch):
    six = scd.scd6(target, batch, RULES).target
    two = scd.scd2(target, batch, RULES).target
    assert sorted(six.drop("history").collect()) == sorted(two.collect())
    aged = by_key(six)["aged"]
    assert len(aged) == 2 and all([h.note for h in r.history] == ["new"] for r in aged)


def test_reload_adds_only_the_null_key(target, batch):
    once = scd.scd1(target, batch, RULES).target
    rules = MergeRules(**{**RULES.__dict__, "id_start": None})
    twice = scd.scd1(once, batch, rules).target
    assert twice.count() == once.count() + 1
    assert twice.where(F.col("data_key").isNotNull()).drop("id").exceptAll(
        once.where(F.col("data_key").isNotNull()).drop("id")).count() == 0


def test_duplicate_keys_raise_unless_latest(spark, batch):
    extra = spark.createDataFrame([("aged", "h3", "newer", t(11))], BATCH_SCHEMA)
    doubled = batch.unionByName(extra)
    with pytest.raises(DuplicateKeys):
        reduce_batch(doubled, ["data_key"], ["load_time", "data_hash"], on_duplicate="error")
    latest = reduce_batch(doubled, ["data_key"], ["load_time", "data_hash"], on_duplicate="latest")
    assert [r.note for r in latest.where("data_key = 'aged'").collect()] == ["newer"]


def test_new_ids_are_distinct_and_above_existing(target, batch):
    rows = scd.scd2(target, batch, RULES).target
    ids = [r.id for r in rows.collect()]
    assert len(ids) == len(set(ids))
    assert min(i for i in ids if i not in range(1, 8)) > 7


def test_classification_labels(target, batch):
    labels = {(r.data_key, r.action) for r in
              scd.classify_changes(target, batch, ROLES, id_col="id").collect()}
    assert labels == {("same", "unchanged"), ("aged", "changed_aged"), ("fresh", "changed_fresh"),
                      ("absent", "absent"), ("closed", "new"), ("nullhash", "unchanged"),
                      ("late", "changed_fresh"), ("new", "new"), (None, "new")}


def test_expire_and_archive_alone(target, batch):
    expired = by_key(scd.expire_versions(target, batch, ROLES))
    assert expired["aged"][0].valid_to == d(9) and len(expired["aged"]) == 1
    assert expired["fresh"][0].valid_to is None
    archived = scd.archive_versions(target, batch, ROLES).collect()
    assert [r.data_key for r in archived] == ["aged"]
