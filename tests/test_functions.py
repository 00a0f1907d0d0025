"""Keys, hashes, calendar attributes, ids, upserts and deletes on small rows."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martkit.functions.batch import latest_per_key
from martkit.functions.calendar import date_dimension
from martkit.functions.hashing import derive_key
from martkit.functions.ids import assign_ids
from martkit.plans.person import repeat_rows
from martkit.sources.sinks import write_table


def test_key_keeps_null_apart_from_empty_and_separators(spark):
    rows = [("a|b", "c"), ("a", "b|c"), (None, "x"), ("", "x"), ("É", "x"), ("É", "x"),
            ("a|b", "c")]
    df = spark.createDataFrame(rows, "p string, q string")
    keys = [r.derived_key for r in derive_key(df, ["p", "q"]).collect()]
    assert keys[0] == keys[6]
    assert len(set(keys[:6])) == 6
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_calendar_attributes(spark):
    cal = {r.data_date: r for r in date_dimension(spark, "2022-01-01", 800).collect()}
    expect = {dt.date(2022, 1, 1): ("Jan", "6", 52, 1), dt.date(2022, 1, 2): ("Jan", "0", 52, 2),
              dt.date(2022, 1, 3): ("Jan", "1", 1, 3), dt.date(2022, 12, 31): ("Dec", "6", 52, 365),
              dt.date(2024, 2, 29): ("Feb", "4", 9, 60)}
    for day, (month, dow, week, doy) in expect.items():
        r = cal[day]
        assert (r.month_name, r.day_of_week, r.week_of_year, r.day_of_year) == (month, dow, week, doy)
    assert len(cal) == 800


def test_ids_are_stable_and_distinct(spark):
    df = spark.range(500).select((F.col("id") % 7).alias("k"), F.lit(None).cast("bigint").alias("sid"))
    a = sorted(r.sid for r in assign_ids(df, "sid", 100, buckets=4).collect())
    b = sorted(r.sid for r in assign_ids(df.repartition(3), "sid", 100, buckets=4).collect())
    assert a == b and len(set(a)) == 500 and min(a) >= 100


def test_latest_per_key_keeps_null_keys_once(spark):
    rows = [("k", 1, "a"), ("k", 2, None), ("k", 2, "b"), (None, 1, "x"), (None, 1, "x"),
            (None, 1, "y")]
    df = spark.createDataFrame(rows, "key string, t int, h string")
    out = sorted((r.key or "", r.t, r.h) for r in latest_per_key(df, ["key"], ["t", "h"]).collect())
    assert out == [("", 1, "x"), ("", 1, "y"), ("k", 2, "b")]


def test_repeat_rows_expands_large_counts(spark):
    df = spark.createDataFrame([("a", 25001), ("b", 1), ("c", 0)], "v string, n bigint")
    out = repeat_rows(df, "n", chunk=1000)
    counts = {r.v: r["count"] for r in out.groupBy("v").count().collect()}
    assert counts == {"a": 25001, "b": 1}


def test_strict_read_fails_on_missing_or_mistyped_columns(spark, tmp_path):
    import pytest
    from martkit.sources.tables import SchemaMismatch, read_table
    good = spark.createDataFrame([("a", "x")], "platform_name string, platform_type string")
    bad = good.withColumn("platform_id", F.lit("1"))
    bad.write.parquet(str(tmp_path / "platform.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "platform")
    good.write.parquet(str(tmp_path / "other" / "platform.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path / "other"), "platform")


def test_plain_loads_fail_on_repeated_keys(spark, small_dir):
    import pytest
    from martkit.functions.batch import DuplicateKeys
    from martkit.plans.loads import prepare_batch
    from martkit.plans.orders import latest_lines
    from martkit.plans.person import person_spec
    from martkit.sources.tables import read_table
    with pytest.raises(DuplicateKeys):
        prepare_batch(read_table(spark, small_dir, "person"), person_spec(1), on_duplicate="error")
    lines = read_table(spark, small_dir, "lineitem", strict=False)
    with pytest.raises(DuplicateKeys):
        latest_lines(lines, keep_latest=False)
    assert latest_lines(lines).count() > 0


def test_salted_dimension_join_equals_plain_join(spark):
    from martkit.operators.joins import dimension_join
    # A hot key holds most of the fact rows; one key has two dimension rows.
    fact = spark.range(3000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hub")).otherwise((F.col("id") % 50).cast("string"))
        .alias("k"), F.col("id").alias("v"))
    dim = spark.createDataFrame([("hub", 1), ("3", 2), ("3", 3), ("7", 4)], "dk string, sid bigint")
    expected = sorted(tuple(r) for r in fact.join(dim, fact.k == dim.dk, "left").collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how in ("inner", "left"):
            got = dimension_join(fact, dim, "k", "dk", how, hot_rows=100, salts=8)
            want = [r for r in expected if how == "left" or r[2] is not None]
            assert sorted(tuple(r) for r in got.collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_previous_row_across_range_partitions(spark):
    from pyspark.sql import Window
    from martkit.functions.ordered import with_previous
    # One hot key with many rows and a few small keys, spread over 16 ranges.
    df = spark.range(2000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string"))
        .alias("k"), F.col("id").alias("t"), (F.col("id") * 7 % 11).cast("double").alias("v"))
    got = with_previous(df, ["k"], ["t"], ["v", "t"], partitions=16)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt"))
    g = sorted((r.k, r.t, r._prev_v, r._prev_t, r._has_prev) for r in got.collect())
    e = sorted((r.k, r.t, r.pv, r.pt, r.pt is not None) for r in want.collect())
    assert g == e


def test_max_before_across_range_partitions(spark):
    from pyspark.sql import Window
    from martkit.functions.ordered import max_before
    df = spark.range(2000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string"))
        .alias("k"), F.col("id").alias("t"), (F.col("id") * 7919 % 1009).alias("v"))
    got = max_before(df, ["k"], ["t"], "v", partitions=16)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "t", F.max("v").over(w).alias("m"))
    assert sorted((r.k, r.t, r._max_before) for r in got.collect()) == sorted(
        (r.k, r.t, r.m) for r in want.collect())


def test_number_in_key_across_range_partitions(spark):
    from pyspark.sql import Window
    from martkit.functions.ordered import number_in_key
    df = spark.range(2000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string"))
        .alias("k"), F.col("id").alias("t"))
    got = number_in_key(df, ["k"], ["t"], partitions=16)
    want = df.select("k", "t", F.row_number().over(Window.partitionBy("k").orderBy("t")).alias("n"))
    assert sorted((r.k, r.t, r._no) for r in got.collect()) == sorted(
        (r.k, r.t, r.n) for r in want.collect())


def test_salted_join_with_range_condition(spark):
    from martkit.operators.joins import dimension_join
    fact = spark.range(2000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hub")).otherwise(F.lit("x")).alias("k"),
        (F.col("id") % 30).alias("day"))
    dim = spark.createDataFrame([("hub", 0, 9, 1), ("hub", 10, None, 2), ("x", 5, 20, 3)],
                                "dk string, lo int, hi int, sid int")

    def within(f, d):
        return (d["lo"] <= f["day"]) & (d["hi"].isNull() | (f["day"] <= d["hi"]))

    plain = fact.join(dim, (fact.k == dim.dk) & within(fact, dim), "left")
    expected = sorted((r.k, r.day, r.sid) for r in plain.collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = dimension_join(fact, dim, "k", "dk", "left", hot_rows=100, salts=8, also=within)
        assert sorted((r.k, r.day, r.sid) for r in got.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_tables_are_written_with_zstandard(spark, tmp_path):
    path = write_table(spark.range(10), f"{tmp_path}/table")
    files = [pq.ParquetFile(f) for f in glob.glob(f"{path}/*.parquet")]
    found = {f.metadata.row_group(0).column(0).compression for f in files if f.metadata.num_row_groups}
    assert found == {"ZSTD"}
