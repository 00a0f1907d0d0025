"""Business keys and change hashes derived from flagged fields.

Each value is encoded as ``<byte length>:<text>`` and a null as ``-``, and the
encodings are joined with ``|`` before taking the MD5.  The length prefix keeps
``('a|b', 'c')`` apart from ``('a', 'b|c')``, and the null marker keeps a null
apart from every text, the empty string included.  Text is hashed as its UTF-8
bytes, so case, spaces and Unicode normal form all count.  Everything runs as
built-in expressions inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def encode_value(c: Column, dtype: T.DataType | None = None) -> Column:
    """Null-safe, length-prefixed text encoding of one value."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Doubles print differently across engines; a fixed decimal does not.
        text = F.format_string("%.17g", c)
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """32-character lower-case hex digest of ``columns`` of ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [encode_value(F.col(c), types.get(c)) for c in columns]
    return F.md5(F.concat_ws("|", *parts))


def derive_key(df: DataFrame, columns: Sequence[str], name: str = "derived_key") -> DataFrame:
    """Add the business key built from the fields flagged for the key."""
    return df.withColumn(name, digest(df, columns))


def derive_hash(df: DataFrame, columns: Sequence[str], name: str = "derived_hash") -> DataFrame:
    """Add the change hash built from the fields flagged for the hash."""
    return df.withColumn(name, digest(df, columns))
