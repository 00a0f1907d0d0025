"""Jobs over the control tables: registries, load planning and the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.registry import field_lists, load_order, source_registry, target_registry
from martkit.sources.tables import read_table


def target_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert target registrations by table name; later ones replace earlier values."""
    return target_registry(read_table(spark, data_dir, "ctrl_target"))


def source_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert source registrations by (target, label), resolving target ids."""
    return source_registry(read_table(spark, data_dir, "ctrl_source"),
                           read_table(spark, data_dir, "ctrl_target")).drop("target_data")


def spec_field_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered field with its expression, flags and loadability."""
    return field_lists(target_registry(read_table(spark, data_dir, "ctrl_target")))


def target_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order a mart run loads its registered targets in, and which can run."""
    return load_order(read_table(spark, data_dir, "ctrl_target"),
                      read_table(spark, data_dir, "ctrl_source"))


def check_registry_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows breaking the declared not-null, key and reference rules."""
    targets = read_table(spark, data_dir, "ctrl_target")
    sources = read_table(spark, data_dir, "ctrl_source")

    def rows(df, table, id_col, cond, rule):
        return df.where(cond).select(F.lit(table).alias("table_name"),
                                     F.col(id_col).alias("row_id"), F.lit(rule).alias("rule"))

    def repeated(df, id_col):
        dup = (df.where(F.col(id_col).isNotNull()).groupBy(id_col).count()
               .where(F.col("count") > 1).select(F.col(id_col).alias("_dup")))
        return df.join(dup, df[id_col] == dup["_dup"], "left_semi")

    known = targets.select(F.col("target_data").alias("_t")).where(F.col("_t").isNotNull()).distinct()
    orphans = sources.join(known, sources["target_data"] == known["_t"], "left_anti")
    parts = [
        rows(targets, "ctrl_target", "target_id", F.col("target_data").isNull(), "target_not_null"),
        rows(repeated(targets, "target_id"), "ctrl_target", "target_id", F.lit(True), "target_pk"),
        rows(sources, "ctrl_source", "source_id",
             F.col("source_data").isNull() | F.col("target_data").isNull(), "source_not_null"),
        rows(repeated(sources, "source_id"), "ctrl_source", "source_id", F.lit(True), "source_pk"),
        rows(orphans.where(F.col("target_data").isNotNull()), "ctrl_source", "source_id",
             F.lit(True), "source_fk"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_summary(log: DataFrame) -> DataFrame:
    """Statements per day and status (null status as 'UNKNOWN'), and how many
    recorded a message."""
    message = F.col("event_message")
    return (log.groupBy(F.to_date("event_time").alias("day"),
                        F.coalesce(F.col("event_status"), F.lit("UNKNOWN")).alias("status"))
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.count_if(message.isNotNull() & (message != "")).alias("with_message")))


def load_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the load log per day and status."""
    return log_summary(read_table(spark, data_dir, "ctrl_log"))


def failed_load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed statements with the table they were merging into."""
    log = read_table(spark, data_dir, "ctrl_log").where(F.col("event_status") == "FAILED")
    query = F.col("event_query")
    target = F.when(F.instr(query, "MERGE INTO ") > 0,
                    F.regexp_extract(query, r"MERGE INTO (\S*)", 1))
    return log.select("event_id", "event_time", target.alias("target"),
                      F.nullif(F.col("event_message"), F.lit("")).alias("message"))
