"""Writing tables.

Parquet has no in-place update, so every load writes its result as a new
table version in a new folder and never over a path it reads.  A version is
complete once Spark's ``_SUCCESS`` marker exists, so a reader never sees a
half-written version, and a retried write lands in a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path``.

    Keys and hashes are hexadecimal text, which Zstandard halves and Spark's
    default compression leaves as it is.

    ``mode='append'`` adds rows (history and audit tables).  Overwriting is
    refused when ``path`` is one of the inputs of ``df``: the overwrite would
    delete the files the plan is about to read.
    """
    if mode == "overwrite":
        target = path.rstrip("/")
        for f in df.inputFiles():
            if f.replace("file://", "").startswith(target.replace("file://", "") + "/"):
                raise ValueError(f"refusing to overwrite {path}: the result reads from it")
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return path


MANIFEST = "_manifest"


class TableStore:
    """Versioned Parquet tables under one folder.

    ``<root>/<table>/<version>-<attempt>`` holds one complete version.  The
    latest complete version of a table is its current state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write_version(self, df: DataFrame, table: str, version: str) -> str:
        path = f"{self.table_dir(table)}/{version}-{uuid.uuid4().hex[:8]}"
        write_table(df, path)
        return path

    def versions(self, table: str) -> list[tuple[str, str]]:
        """(version, path) of every complete version, oldest first."""
        out = []
        for name in list_dirs(self.spark, self.table_dir(table)):
            path = f"{self.table_dir(table)}/{name}"
            if is_complete(self.spark, path):
                out.append((name.rsplit("-", 1)[0], path))
        return out

    def latest(self, table: str, before: str | None = None) -> str | None:
        found = [p for v, p in self.versions(table) if before is None or v < before]
        return found[-1] if found else None

    def read_latest(self, table: str, before: str | None = None) -> DataFrame | None:
        path = self.latest(table, before)
        return None if path is None else self.spark.read.parquet(path)

    def publish(self, paths: dict[str, list[str]], version: str) -> None:
        """Make these folders the current state of their tables, all at once.

        Readers of :meth:`published` see either all of them or none, so tables
        that belong together never differ by a failed load.
        """
        rows = [(table, path) for table, found in paths.items() for path in found]
        self.write_version(self.spark.createDataFrame(rows, "name string, path string"), MANIFEST, version)

    def published(self) -> dict[str, list[str]]:
        """The folders of every table as last published."""
        latest = self.read_latest(MANIFEST)
        out: dict[str, list[str]] = {}
        for row in latest.orderBy("path").collect() if latest is not None else []:
            out.setdefault(row["name"], []).append(row["path"])
        return out

    def append(self, df: DataFrame, table: str) -> str:
        path = self.table_dir(table)
        df.write.mode("append").parquet(path)
        return path
