"""Customer dimension, orders fact and line-item loads over the order tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.batch import key_present, latest_per_key, reduce_batch
from martkit.functions.hashing import digest
from martkit.functions.ids import assign_ids
from martkit.operators import scd
from martkit.operators.keyed import lookup_id
from martkit.operators.scd import MergeRules, current_rows
from martkit.plans.loads import counted_write, staged
from martkit.session import new_run_dir
from martkit.sources.schemas import struct
from martkit.sources.sinks import TableStore
from martkit.sources.tables import read_table
from martkit.spec import ACTION, Roles

CUSTOMER_DIM = struct(
    "customer_id bigint, c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
    "c_mktsegment string, data_hash string, load_time timestamp_ntz, created_at timestamp_ntz, "
    "valid_from date, valid_to date")
CUSTOMER_HASH = ("c_name", "c_mktsegment")
CUSTOMER_ROLES = Roles(key=("c_custkey",), hash="data_hash", time="load_time")


def customer_rules(as_of: dt.date, id_start: int | None = None) -> MergeRules:
    """Customer dimension: key ``c_custkey``, hash over name and market segment."""
    return MergeRules(roles=CUSTOMER_ROLES,
                      loaded=("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment",
                              "data_hash", "load_time"),
                      as_of=as_of, run_time=dt.datetime.combine(as_of, dt.time()),
                      id_col="customer_id",
                      defaults=(("created_at", "run_time"), ("valid_from", "as_of")),
                      id_start=id_start)


def customer_batch(customers: DataFrame, day: dt.date) -> DataFrame:
    """A customer extract as a load batch: source time ``day`` and the change hash."""
    staged = customers.select("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment")
    return staged.withColumns({
        "data_hash": digest(staged, CUSTOMER_HASH),
        "load_time": F.lit(day.isoformat()).cast("date").cast("timestamp_ntz")})


def load_customer_batches(spark: SparkSession, batches: Sequence[tuple[dt.date, DataFrame]],
                          scd_type: int, store: TableStore, table: str = "dim_customer"
                          ) -> list[tuple[str, str | None, dict]]:
    """Load customer extracts in order into an empty dimension under ``scd_type``.

    Each batch runs with as_of its date, as its own run, and its result is
    written as a table version.  Returns (target path, history path, counts)
    per batch.
    """
    target = spark.createDataFrame([], CUSTOMER_DIM)
    history = spark.createDataFrame([], CUSTOMER_DIM) if scd_type in (4, 5) else None
    next_free, out = 1, []
    for n, (day, extract) in enumerate(batches, 1):
        batch = staged(reduce_batch(customer_batch(extract, day), ["c_custkey"],
                                    ["load_time", "data_hash"], "latest"),
                       store, table, f"b{n:03d}")
        result = scd.merge(target, batch, customer_rules(day, next_free), scd_type, history)
        path, counts = counted_write(result.rows, store, table, f"b{n:03d}", "customer_id")
        hist_path = None
        if result.history is not None:
            hist_path = store.write_version(result.history, f"{table}_history", f"b{n:03d}")
            history = spark.read.parquet(hist_path)
        target = spark.read.parquet(path)
        next_free = max(next_free, (counts.get("max_id") or 0) + 1)
        out.append((path, hist_path, counts))
    return out


def segment_counts(spark: SparkSession, batches: Sequence[tuple[dt.date, DataFrame]],
                   job: str = "customer_segments") -> DataFrame:
    """Load the extracts by SCD 1 and count current customers per market segment."""
    store = TableStore(spark, new_run_dir(spark, job))
    runs = load_customer_batches(spark, batches, 1, store)
    final = spark.read.parquet(runs[-1][0])
    return (current_rows(final, CUSTOMER_ROLES).groupBy("c_mktsegment")
            .agg(F.count(F.lit(1)).alias("customers")))


def table_sizes_by_scd_type(spark: SparkSession, batches: Sequence[tuple[dt.date, DataFrame]],
                            job: str = "customer_scd_sizes") -> DataFrame:
    """Target size after each batch under every SCD type, with history sizes."""
    from concurrent.futures import ThreadPoolExecutor

    store = TableStore(spark, new_run_dir(spark, job))

    def chain(scd_type: int):
        return load_customer_batches(spark, batches, scd_type, store,
                                     table=f"dim_customer_scd{scd_type}")

    # The six chains share nothing, so they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=6) as pool:
        chains = dict(zip(range(1, 7), pool.map(chain, range(1, 7))))
    rows = []
    for scd_type in range(1, 7):
        runs = chains[scd_type]
        sizes = [int(c["rows"]) for _, _, c in runs]
        final_path, hist_path, _ = runs[-1]
        history_rows = spark.read.parquet(hist_path).count() if hist_path else 0
        elements = 0
        if scd_type in (3, 6):
            elements = spark.read.parquet(final_path).agg(
                F.sum(F.coalesce(F.size("history"), F.lit(0)))).first()[0] or 0
        rows.append((scd_type, *sizes, int(history_rows), int(elements)))
    by_batch = "".join(f"rows_b{n} bigint, " for n in range(1, len(batches) + 1))
    return spark.createDataFrame(rows, f"scd_type int, {by_batch}history_rows bigint, "
                                       "history_elements bigint")


def orders_fact_load(spark: SparkSession, data_dir: str,
                     as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Load the customer dimension, then the orders fact resolved to customer ids.

    Facts are append-only: every order whose customer has a dimension row is
    inserted with a fresh order id; orders with no customer are dropped.
    """
    store = TableStore(spark, new_run_dir(spark, "orders_fact_load"))
    customers = read_table(spark, data_dir, "customer", strict=False)
    orders = read_table(spark, data_dir, "orders", strict=False)
    runs = load_customer_batches(spark, [(as_of, customers)], 1, store)
    dim = current_rows(spark.read.parquet(runs[0][0]), CUSTOMER_ROLES)
    resolved = lookup_id(orders, dim, ("o_custkey", "c_custkey"), "customer_id")
    fact = resolved.select(
        F.lit(None).cast("bigint").alias("order_id"), "customer_id", "o_orderkey", "o_custkey",
        "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority",
        F.col("o_orderdate").alias("load_time"),
        F.lit(as_of.isoformat()).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"))
    fact = assign_ids(fact, "order_id", 1).withColumn(ACTION, F.lit("insert"))
    path, _ = counted_write(fact, store, "fact_orders", "v0001")
    return spark.read.parquet(path)


LINE_KEY = ("l_orderkey", "l_linenumber")
LINE_ORDER = ("l_shipdate", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice",
              "l_discount", "l_tax", "l_returnflag", "l_linestatus")


def latest_lines(lines: DataFrame, keep_latest: bool = True) -> DataFrame:
    """One line item per (order, line number): the latest ship date, then the
    greatest remaining values; rows with a null key part all stay.

    With ``keep_latest=False`` a repeated key is an error, as in a plain load.
    """
    if not keep_latest:
        reduce_batch(lines, LINE_KEY, LINE_ORDER, on_duplicate="error")
    keyed = latest_per_key(lines.where(key_present(LINE_KEY)), LINE_KEY, LINE_ORDER)
    return keyed.unionByName(lines.where(~key_present(LINE_KEY)))


def lineitem_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line items into an empty table, keeping the latest row per key."""
    store = TableStore(spark, new_run_dir(spark, "lineitem_latest_load"))
    lines = read_table(spark, data_dir, "lineitem", strict=False)
    path = store.write_version(latest_lines(lines), "lineitem_latest", "v0001")
    return spark.read.parquet(path)
