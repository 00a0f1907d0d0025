"""Incremental loads of arriving files with Structured Streaming.

The file source tracks which files each micro-batch read in the stream's
checkpoint, so after a stop or a crash the stream restarts where it left off
with no file lost or read twice.  The target table itself is the state: micro-
batch ``n`` reads the table as the loads before ``n`` left it and writes the rows
it changes as its own version, so a replayed batch gives the same result again
and later batches are unaffected.  Within a micro-batch the rows are applied one
arrival day at a time, in day order, as one per-key fold
(:mod:`martkit.operators.replay`), so the result does not depend on how many
files a micro-batch picks up, and the table after each day can be read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.operators.replay import DAY, DAY_NO, Replayed, day_number
from martkit.sources.changes import ChangedTable

# load(current table, the micro-batch's rows with their arrival day) -> what changes.
BatchLoad = Callable[[DataFrame, DataFrame], Replayed]


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (recursively) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def version_name(batch_id: int) -> str:
    return f"{batch_id:010d}"


class StreamTableLoader:
    """Apply each micro-batch to a table.

    ``load(current, rows)`` replays the micro-batch's rows, which carry their
    arrival day in ``_day`` and its number in ``_day_no``, on the current table.
    """

    def __init__(self, table: ChangedTable, day: Column, load: BatchLoad):
        self.table, self.day, self.load = table, day, load

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = version_name(batch_id)
        rows = batch.withColumns({DAY: self.day, DAY_NO: day_number(self.day)})
        self.table.append(self.load(self.table.current(version), rows).changes, version)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, available_now: bool = True,
               timeout_s: float | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handler`` per micro-batch and wait until it has
    processed what is available (``availableNow``) or for ``timeout_s``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination(timeout_s)
    return query
