"""Snapshot dimensions, rebuilt in full on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.snapshots import snapshot_dimension
from martkit.session import new_run_dir
from martkit.sources.schemas import ORGANIZATION, PLATFORM, struct
from martkit.sources.sinks import TableStore
from martkit.sources.tables import read_table

GEOGRAPHY = struct("n_nationkey int, n_name string, n_regionkey int, r_name string")


def refresh(spark: SparkSession, df: DataFrame, table: str, job: str) -> DataFrame:
    """Write ``df`` as the new, complete version of ``table`` and read it back."""
    store = TableStore(spark, new_run_dir(spark, job))
    return spark.read.parquet(store.write_version(df, table, "v0001"))


def platform_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild dim_platform from the platform source, cast to the declared types."""
    src = read_table(spark, data_dir, "platform")
    return refresh(spark, snapshot_dimension(src, PLATFORM), "dim_platform",
                   "platform_dimension_refresh")


def organization_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild dim_organization from the organization source."""
    src = read_table(spark, data_dir, "organization")
    return refresh(spark, snapshot_dimension(src, ORGANIZATION), "dim_organization",
                   "organization_dimension_refresh")


def geography_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the nation dimension with its region name."""
    nation = read_table(spark, data_dir, "nation", strict=False)
    region = read_table(spark, data_dir, "region", strict=False).select(
        F.col("r_regionkey").alias("_rk"), "r_name")
    joined = nation.join(region, nation["n_regionkey"] == region["_rk"], "left")
    return refresh(spark, snapshot_dimension(joined, GEOGRAPHY), "dim_nation",
                   "geography_snapshot")

