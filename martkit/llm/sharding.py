"""Shards along a Hilbert curve over document metadata.

Each dimension is cut at its quantiles, so every cell of the grid holds a
similar share.  A Hilbert curve visits the cells so that neighbours stay close
in all dimensions at once.  Documents sorted by curve index and cut into runs
of equal size give files that each cover a small box of the metadata, and a
filter on any of the dimensions can skip most of them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.llm.texts import staged


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the curve of each column of ``cells`` (dimensions by points).

    Works from the highest bit down: where a coordinate's bit is set the lower
    bits of the first one are flipped, elsewhere they are swapped with it, and
    a Gray code over all bits then gives the position.
    """
    x = cells.astype(np.int64).copy()
    high = 1 << (bits - 1)
    bit = high
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & bit, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    bit = high
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    out = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for row in x:
            out = (out << 1) | ((row >> b) & 1)
    return out


def _as_number(docs: DataFrame, name: str) -> Column:
    """A dimension as a number in the same order.

    Text counts by the six bytes after the prefix that all values share, which
    is the one that the smallest and the largest value share.
    """
    if isinstance(docs.schema[name].dataType, T.NumericType):
        return F.col(name).cast("double")
    text = F.col(name).cast("string")
    ends = docs.agg(F.min(text).alias("low"), F.max(text).alias("high")).first()
    shared = len(os.path.commonprefix([(ends["low"] or "").encode(), (ends["high"] or "").encode()]))
    part = F.hex(F.substring(F.encode(text, "UTF-8"), shared + 1, 6))
    return F.conv(F.rpad(part, 12, "0"), 16, 10).cast("double")


def place_in_shards(docs: DataFrame, dimensions: Sequence[str] = ("lang", "source", "n_chars"),
                    shards: int = 8, bits: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``curve``, ``shard`` and ``slot`` of every document.

    Shard sizes differ by one document at most, and slots count from 0 along the
    curve.  Documents of one cell are ordered by id, so a cell of any size is
    spread.  A null dimension counts as the lowest value, a null text as empty.
    """
    keys = {f"at{i}": _as_number(docs, name) for i, name in enumerate(dimensions)}
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), *[c.alias(n) for n, c in keys.items()])
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    limits = rows.agg(*[F.percentile_approx(n, F.array(*map(F.lit, steps)), 10_000).alias(n)
                        for n in keys]).first()
    cells = [sum((F.coalesce((F.col(n) > b).cast("int"), F.lit(0)) for b in limits[n] or []), F.lit(0))
             for n in keys]

    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy().T, bits))

    indexed = rows.select("id", "size", "text_crc32", curve(F.struct(*[
        c.alias(n) for n, c in zip(keys, cells)])).alias("curve"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["curve", "id", "text_crc32"]
    ordered = staged(indexed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "sharding")
    # The upper bits of ``place`` are the partition and the lower 33 the row in it.
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = sorted((r["part"], r["count"]) for r in ordered.groupBy(part.alias("part")).count().collect())
    before, total = [], 0
    for number, count in sizes:
        before.append((number, total))
        total += count
    starts = docs.sparkSession.createDataFrame(before, "part long, before long")
    ranked = ordered.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "rank", F.col("before") + row)
    shard = F.expr(f"((rank + 1) * {shards} - 1) div {max(total, 1)}").cast("int")
    return ranked.withColumn("shard", shard).select(
        F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard",
        (F.col("rank") - F.expr(f"(shard * {total}L) div {shards}")).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents as one folder for each shard, in curve order."""
    rows = docs.join(placed.select(id_col, "shard", "slot"), id_col)
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
