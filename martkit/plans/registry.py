"""The target and source registries.

Registrations arrive as rows of the control tables, in submission order.  A
later registration of the same target table (or the same source of a target)
replaces the earlier one's values, nulls included, while the first
registration's id stays.  Resolving a registry is an ordinary aggregate; the
resolved registry is configuration-sized, so turning it into specs on the
driver is cheap.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.spec import Field, Roles, SourceSpec, TargetSpec

TARGET_VALUES = ["target_label", "target_type", "history_data", "process_priority",
                 "scd_type", "ctrl_field", "data_field", "meta_field"]
SOURCE_VALUES = ["source_data", "source_enabled", "field_map", "transformation"]

FIELD_SCHEMA = ("array<struct<FIELD_NAME:string,FIELD_TRANS:string,FIELD_TYPE:string,"
                "FIELD_FOR_KEY:boolean,FIELD_FOR_HASH:boolean,FIELD_FOR_XREF:boolean>>")

GENERATED = ("IDENTITY", "AUTOINCREMENT")


def _latest(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """Per key: the first ``order`` value and the latest registration's values."""
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order))
    return (df.groupBy(*keys)
            .agg(F.min(order).alias(order), latest.alias("_latest"))
            .select(*keys, order, *[F.col(f"_latest.{c}").alias(c) for c in values]))


def target_registry(ctrl_target: DataFrame) -> DataFrame:
    """Upsert target registrations by target table name."""
    out = _latest(ctrl_target, ["target_data"], "target_id", TARGET_VALUES)
    return out.select("target_id", "target_label", "target_type", "target_data",
                      "history_data", "process_priority", "scd_type", "ctrl_field",
                      "data_field", "meta_field")


def source_registry(ctrl_source: DataFrame, ctrl_target: DataFrame) -> DataFrame:
    """Upsert source registrations by (target, label), resolving the target id.

    A registration for a target table that is not registered is dropped.
    """
    sources = _latest(ctrl_source, ["target_data", "source_label"], "source_id", SOURCE_VALUES)
    targets = target_registry(ctrl_target).select("target_data", "target_id")
    return (sources.join(targets, "target_data", "inner")
            .select("target_id", "source_id", "source_label", "source_data",
                    "source_enabled", "field_map", "transformation", "target_data"))


def field_lists(registry: DataFrame) -> DataFrame:
    """One row per registered field: expression, flags and whether a load fills it."""
    def explode(kind: str, column: str) -> DataFrame:
        parsed = F.from_json(F.col(column), FIELD_SCHEMA)
        return (registry.select("target_data", F.posexplode(parsed).alias("pos", "f"))
                .select("target_data", F.lit(kind).alias("field_kind"),
                        (F.col("pos") + 1).cast("int").alias("field_no"),
                        F.col("f.FIELD_NAME").alias("field_name"),
                        F.coalesce(F.col("f.FIELD_TRANS"), F.lit("")).alias("field_trans"),
                        F.col("f.FIELD_TYPE").alias("field_type"),
                        F.coalesce(F.col("f.FIELD_FOR_KEY"), F.lit(False)).alias("for_key"),
                        F.coalesce(F.col("f.FIELD_FOR_HASH"), F.lit(False)).alias("for_hash")))

    out = explode("data", "data_field").unionByName(explode("meta", "meta_field"))
    return out.withColumn("loadable", ~F.upper(F.col("field_trans")).isin(*GENERATED))


def load_order(ctrl_target: DataFrame, ctrl_source: DataFrame) -> DataFrame:
    """Order the registered targets for a mart run and flag those that cannot run.

    Dimensions load before facts; within each, by integer priority (null
    last), then target id.  The registry is configuration-sized, so the
    numbering window over it is cheap.
    """
    registry = target_registry(ctrl_target).where(F.col("target_type").isin("DIM", "FACT"))
    enabled = (source_registry(ctrl_source, ctrl_target)
               .where(F.col("source_enabled") == F.lit(True))
               .groupBy("target_id").agg(F.count(F.lit(1)).cast("int").alias("sources")))
    priority = F.expr("try_cast(process_priority AS INT)")
    scd = F.col("scd_type")
    runnable = scd.between(1, 6) & (~scd.isin(4, 5) | F.col("history_data").isNotNull())
    order = [F.when(F.col("target_type") == "DIM", 0).otherwise(1),
             F.col("priority").asc_nulls_last(), F.col("target_id")]
    return (registry.withColumn("priority", priority)
            .join(enabled, "target_id", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("load_position"),
                    "target_id", "target_data", "target_type", "priority", "scd_type",
                    F.coalesce(runnable, F.lit(False)).alias("runnable"),
                    F.coalesce(F.col("sources"), F.lit(0)).cast("int").alias("sources")))


# ------------------------------------------------------------------ specs

def parse_fields(text: str | None) -> tuple[Field, ...]:
    if not text:
        return ()
    return tuple(Field.from_json(obj) for obj in (json.loads(text) or []))


def target_spec(row, id_col: str | None = None,
                defaults: tuple[tuple[str, str], ...] = ()) -> TargetSpec:
    """A :class:`TargetSpec` from one resolved target-registry row."""
    roles = Roles.from_ctrl_field(json.loads(row["ctrl_field"]) if row["ctrl_field"] else {})
    data = parse_fields(row["data_field"])
    if id_col is None:
        generated = [f.name for f in data if f.generated]
        id_col = generated[0] if generated else None
    priority = row["process_priority"]
    try:
        priority = int(priority) if priority is not None else None
    except ValueError:
        priority = None
    return TargetSpec(table=row["target_data"], scd_type=int(row["scd_type"]),
                      roles=roles, data_fields=data, meta_fields=parse_fields(row["meta_field"]),
                      target_type=row["target_type"], label=row["target_label"],
                      history_table=row["history_data"], priority=priority,
                      target_id=row["target_id"], id_col=id_col, defaults=defaults)


def source_spec(row) -> SourceSpec:
    """A :class:`SourceSpec` from one resolved source-registry row."""
    return SourceSpec(label=row["source_label"], table=row["source_data"],
                      target_table=row["target_data"],
                      enabled=bool(row["source_enabled"]),
                      field_map=SourceSpec.parse_field_map(row["field_map"]),
                      transformation=row["transformation"], source_id=row["source_id"],
                      target_id=row["target_id"])


def registered_specs(ctrl_target: DataFrame, ctrl_source: DataFrame
                     ) -> dict[str, tuple[dict, list[SourceSpec]]]:
    """Resolved registry rows by target table, each with its sources in id order."""
    targets = {r["target_data"]: r.asDict() for r in target_registry(ctrl_target).collect()}
    sources: dict[str, list[SourceSpec]] = {}
    for r in source_registry(ctrl_source, ctrl_target).orderBy("source_id").collect():
        sources.setdefault(r["target_data"], []).append(source_spec(r))
    return {t: (row, sources.get(t, [])) for t, row in targets.items()}
