"""Reading sources: full scans of declared tables and registered source queries."""

from __future__ import annotations

import re
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Fail unless every declared column is stored with the declared type."""
    by_name = {f.name.lower(): f for f in stored.fields}
    problems = []
    for want in declared.fields:
        have = by_name.get(want.name.lower())
        if have is None:
            problems.append(f"missing column {want.name}")
        elif have.dataType != want.dataType:
            problems.append(f"{want.name} is {have.dataType.simpleString()}, "
                            f"declared {want.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, path: str, schema: T.StructType | None = None,
                name: str | None = None) -> DataFrame:
    """Full scan of a Parquet table.

    With a declared schema, the stored schema (read from the file footers, no
    data) is checked first; the result has the declared columns in the
    declared order and ignores extra stored columns.  Catalyst still prunes
    the scan to whatever columns the rest of the plan uses.
    """
    df = spark.read.parquet(path)
    if schema is None:
        return df
    check_schema(df.schema, schema, name or path)
    return df.select(*[df[f.name] for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read ``name`` from ``data_dir``, checked against its declared schema."""
    schema = DECLARED.get(name) if strict else None
    return read_source(spark, table_path(data_dir, name), schema, name)


_VIEWS = threading.Lock()  # temporary views belong to the session, which loads share
_PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z_]+)\s*\}\}")


def transform_source(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
                     placeholders: dict[str, str] | None = None) -> DataFrame:
    """Run a registered source query in place of a table scan.

    Each entry of ``tables`` is bound as a temporary view under its name, so
    the query text names tables as usual.  ``{{NAME}}`` placeholders (such as
    ``{{TARGET_DATA}}``) are replaced by the view they stand for, which lets a
    query read the target itself, for example to load only rows newer than the
    target's high-water mark.  The views last only until the query is analysed,
    and loads that run at the same time bind theirs one after another.
    """
    mapping = {k.upper(): v for k, v in (placeholders or {}).items()}

    def bind(match: re.Match) -> str:
        name = match.group(1).upper()
        if name not in mapping:
            raise KeyError(f"source query names unbound placeholder {{{{{name}}}}}")
        return f"`{mapping[name]}`"

    query = _PLACEHOLDER.sub(bind, sql)
    with _VIEWS:
        try:
            for view, df in tables.items():
                df.createOrReplaceTempView(view)
            return spark.sql(query)
        finally:
            for view in tables:
                spark.catalog.dropTempView(view)
