"""Tables stored as a full copy and the rows that changed since.

A load that touches few rows writes only those, with the day and kind of each
change.  Reading puts the last change of each row in the place of the row.
After a number of loads the current rows are written in full as a new base, so
a reader never goes through more changes than that.  No version is overwritten:
the changes also give the table after any earlier day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.replay import DAY_NO, day_number, with_changes
from martkit.sources.sinks import TableStore

BATCH = "_batch"


class ChangedTable:
    """``initial`` is the table before the first load; ``id_col`` identifies its rows.

    Loads append under version names that grow.  Writing a version again, as a
    restarted stream does, replaces the first attempt.
    """

    def __init__(self, store: TableStore, table: str, initial: DataFrame, id_col: str, compact_after: int = 16):
        self.store, self.table, self.initial, self.id_col = store, table, initial, id_col
        self.compact_after = compact_after

    def _changes(self, after: str = "", before: str | None = None) -> dict[str, str]:
        found = dict(self.store.versions(f"{self.table}_changes"))
        return {v: path for v, path in found.items() if v > after and (before is None or v < before)}

    def _read(self, base: DataFrame, paths: dict[str, str], day: dt.date | None = None) -> DataFrame:
        if not paths:
            return base
        changes = self.store.spark.read.parquet(*paths.values())
        if day is not None:
            changes = changes.where(F.col(DAY_NO) <= day_number(F.lit(day.isoformat()).cast("date")))
        return with_changes(base, changes, self.id_col, [BATCH, DAY_NO])

    def current(self, before: str | None = None) -> DataFrame:
        """The table after the last load, or after the last one before a version."""
        bases = [(v, path) for v, path in self.store.versions(self.table) if before is None or v < before]
        version, base = "", self.initial
        if bases:
            version, base = bases[-1][0], self.store.spark.read.parquet(bases[-1][1])
        return self._read(base, self._changes(version, before))

    def after_day(self, day: dt.date) -> DataFrame:
        """The table after the loads of ``day`` and all days before."""
        return self._read(self.initial, self._changes(), day)

    def append(self, changes: DataFrame, version: str) -> DataFrame:
        """Write a load's changes and return them as written."""
        path = self.store.write_version(changes.withColumn(BATCH, F.lit(version)), f"{self.table}_changes", version)
        bases = self.store.versions(self.table)
        if len(self._changes(bases[-1][0] if bases else "")) >= self.compact_after:
            self.store.write_version(self.current(), self.table, version)
        return self.store.spark.read.parquet(path)
