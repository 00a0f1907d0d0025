"""Staging a source into a target's shape.

Stage one maps each data field from its source column (renamed or computed
through the source's field map); stage two applies each field's own
expression; meta fields are computed from stage-one values.  Both stages are
single ``select`` calls that Catalyst collapses into one projection over a
pruned scan.  In expressions ``?`` stands for the column being mapped, the way
registered specs write them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.spec import Field, MappedField, SourceSpec, TargetSpec


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _apply(trans: str | Column | None, column: str) -> Column:
    if isinstance(trans, Column):
        return trans
    if trans is None or trans.strip() in ("", "?"):
        return F.col(column)
    return F.expr(trans.replace("?", _quoted(column)))


def map_fields(df: DataFrame, fields: Iterable[Field],
               field_map: Mapping[str, MappedField] | None = None,
               carry: Sequence[str] = ()) -> DataFrame:
    """Stage one: one column per data field, other source columns dropped.

    A mapped field reads its mapped source column through the map's
    expression (an empty expression is a plain rename); an unmapped field
    reads the source column of its own name.
    """
    field_map = field_map or {}
    cols = []
    for f in fields:
        entry = field_map.get(f.name)
        if entry is None:
            cols.append(F.col(f.name).alias(f.name))
        else:
            cols.append(_apply(entry.trans, entry.source_column).alias(f.name))
    return df.select(*cols, *carry)


def transform_fields(df: DataFrame, fields: Iterable[Field],
                     meta: Iterable[Field] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Stage two: each field's own expression over its stage-one value.

    Meta fields are added in the same projection and see stage-one values
    only, never another field's transformed value.
    """
    fields = list(fields)
    cols = [_apply(f.trans, f.name).alias(f.name) for f in fields]
    cols += [_apply(m.trans, m.name).alias(m.name) for m in meta]
    return df.select(*cols, *carry)


def meta_fields(df: DataFrame, meta: Iterable[Field]) -> DataFrame:
    """Add computed columns that are not read from the source."""
    return df.withColumns({m.name: _apply(m.trans, m.name) for m in meta})


def stage(df: DataFrame, target: TargetSpec, source: SourceSpec | None = None,
          carry: Sequence[str] = ()) -> DataFrame:
    """Both stages for one source of a target, leaving out generated fields.

    ``carry`` names extra columns passed through both stages unchanged.
    """
    fields = target.loaded_fields
    mapping = source.mapping() if source else {}
    return transform_fields(map_fields(df, fields, mapping, carry), fields,
                            target.meta_fields, carry)


def _default(kind: str, dtype: T.DataType, as_of: dt.date, run_time: dt.datetime) -> Column:
    if kind == "true":
        return F.lit(True)
    if kind == "run_time":
        return F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz")
    if kind == "as_of":
        return F.lit(as_of.isoformat()).cast("date")
    raise ValueError(f"unknown default {kind!r}")


def insert_defaults(schema: T.StructType, defaults: Mapping[str, str], as_of: dt.date,
                    run_time: dt.datetime) -> dict[str, Column]:
    """Column expressions for the defaults an insert gives unfilled columns."""
    types = {f.name: f.dataType for f in schema.fields}
    return {c: _default(kind, types[c], as_of, run_time).cast(types[c])
            for c, kind in defaults.items() if c in types}


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, str] | None = None,
            as_of: dt.date | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Cast to the target's types and fill the columns an insert leaves out.

    Columns present in ``df`` are cast, keeping their nulls; absent ones take
    their default (constant true, the run time or the run date) or null.
    """
    as_of = as_of or dt.date.today()
    run_time = run_time or dt.datetime.combine(as_of, dt.time())
    fills = insert_defaults(schema, defaults or {}, as_of, run_time)
    present = {c.lower() for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name.lower() in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in fills:
            cols.append(fills[f.name].alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def cast_to(df: DataFrame, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Cast the listed columns of ``df`` to their types in ``schema``."""
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types and c in columns
                       else F.col(c) for c in df.columns])
