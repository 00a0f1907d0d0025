"""Target and source specifications.

A target spec says which table a load writes, which columns the load fills
(data fields read from the source, meta fields computed from them), which
columns play the control roles, and which slowly-changing-dimension policy
applies.  A source spec says where the rows come from and how source columns
map onto the target's data fields.  Specs are plain frozen dataclasses built on
the Spark driver; they are configuration, never data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

# FIELD_TRANS values that mark a column the table generates itself.
GENERATED_TRANS = ("IDENTITY", "AUTOINCREMENT")

# Control roles and the column each defaults to when a target leaves it out.
DEFAULT_ROLE_COLUMNS = {
    "DATA_KEY": "data_key",
    "DATA_HASH": "data_hash",
    "DATA_TIME": "data_time",
    "VALID_FROM": "valid_from",
    "VALID_TO": "valid_to",
}

SCD_TYPES = (1, 2, 3, 4, 5, 6)


@dataclass(frozen=True)
class Field:
    """One loadable column of a target."""

    name: str
    trans: str = ""
    type: str | None = None
    for_key: bool = False
    for_hash: bool = False
    for_xref: bool = False

    @property
    def generated(self) -> bool:
        return self.trans.strip().upper() in GENERATED_TRANS

    @staticmethod
    def from_json(obj: dict[str, Any]) -> "Field":
        trans = obj.get("FIELD_TRANS")
        return Field(
            name=str(obj["FIELD_NAME"]).lower(),
            trans="" if trans is None else str(trans),
            type=obj.get("FIELD_TYPE"),
            for_key=bool(obj.get("FIELD_FOR_KEY") or False),
            for_hash=bool(obj.get("FIELD_FOR_HASH") or False),
            for_xref=bool(obj.get("FIELD_FOR_XREF") or False),
        )


@dataclass(frozen=True)
class Roles:
    """Columns playing the control roles of a managed table.

    ``key`` may name several columns; a key with any null part matches
    nothing.  ``valid_to`` is the last valid day, inclusive; null means open.
    """

    key: tuple[str, ...] = ("data_key",)
    hash: str = "data_hash"
    time: str = "data_time"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    history: str = "history"

    def __post_init__(self):
        if isinstance(self.key, str):
            object.__setattr__(self, "key", (self.key,))

    @staticmethod
    def from_ctrl_field(obj: dict[str, Any] | None) -> "Roles":
        obj = {str(k).upper(): v for k, v in (obj or {}).items()}

        def role(name: str) -> str:
            value = obj.get(name)
            return str(value).lower() if value else DEFAULT_ROLE_COLUMNS[name]

        return Roles(key=(role("DATA_KEY"),), hash=role("DATA_HASH"), time=role("DATA_TIME"),
                     valid_from=role("VALID_FROM"), valid_to=role("VALID_TO"))


@dataclass(frozen=True)
class TargetSpec:
    """A managed dimension or fact.

    ``defaults`` maps a column to the default an insert gives it when the load
    does not fill it: ``"true"``, ``"run_time"`` or ``"as_of"``; other
    unfilled columns are null.  ``id_col`` is the generated surrogate id.
    """

    table: str
    scd_type: int = 1
    roles: Roles = field(default_factory=Roles)
    data_fields: tuple[Field, ...] = ()
    meta_fields: tuple[Field, ...] = ()
    target_type: str = "DIM"
    label: str | None = None
    history_table: str | None = None
    priority: int | None = None
    target_id: int | None = None
    id_col: str | None = None
    defaults: tuple[tuple[str, str], ...] = ()

    @property
    def loaded_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.data_fields if not f.generated)

    @property
    def loaded_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.loaded_fields) + tuple(f.name for f in self.meta_fields)

    def validate(self) -> "TargetSpec":
        if self.scd_type not in SCD_TYPES:
            raise ValueError(f"{self.table}: unknown SCD type {self.scd_type}")
        if self.scd_type in (4, 5) and not self.history_table:
            raise ValueError(f"{self.table}: SCD type {self.scd_type} needs a history table")
        names = [f.name for f in self.data_fields] + [f.name for f in self.meta_fields]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.table}: a field is listed twice")
        return self


@dataclass(frozen=True)
class MappedField:
    """Where a target data field comes from in one source."""

    source_column: str
    trans: str = "?"


@dataclass(frozen=True)
class SourceSpec:
    """One registered source of a target."""

    label: str
    table: str
    target_table: str | None = None
    enabled: bool = True
    field_map: tuple[tuple[str, MappedField], ...] = ()
    transformation: str | None = None
    source_id: int | None = None
    target_id: int | None = None

    def mapping(self) -> dict[str, MappedField]:
        return dict(self.field_map)

    @staticmethod
    def parse_field_map(text: str | None) -> tuple[tuple[str, MappedField], ...]:
        if not text:
            return ()
        obj = json.loads(text) or {}
        out = []
        for target_col, entry in obj.items():
            entry = {str(k).upper(): v for k, v in (entry or {}).items()}
            trans = entry.get("FIELD_TRANS")
            out.append((str(target_col).lower(),
                        MappedField(str(entry["FIELD_NAME"]), "?" if trans is None else str(trans))))
        return tuple(out)


@dataclass
class LoadResult:
    """What a load produced.

    ``rows`` is the target after the load with an ``_action`` column naming
    what happened to each row (``insert``, ``overwrite``, ``close`` or
    ``keep``).  ``history`` holds the archived images for SCD 4 and 5.
    """

    rows: DataFrame
    history: DataFrame | None = None
    archived: DataFrame | None = None

    @property
    def target(self) -> DataFrame:
        return self.rows.drop(ACTION)


ACTION = "_action"
