"""Snapshot dimensions: rebuilt in full from their source on every load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snapshot_dimension(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick the declared columns and cast them to the declared types.

    Rows are kept as they are, repeats and nulls included; the caller writes
    the result as the new version of the dimension.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
