"""A whole mart run, driven by the registries.

The platform and organization dimensions are rebuilt from their sources first.
Registered targets load in the planned order (dimensions, then facts, each by integer
priority), each by its registered SCD type from its enabled sources in
registration order.  Facts resolve persons against the dimension as this run
left it.  A target that cannot run, or fails, is logged as failed and keeps
its previous state; the other targets continue.  Independent loads are
independent Spark jobs; the driver only sequences them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import scd
from martkit.operators.scd import MergeRules
from martkit.operators.snapshots import snapshot_dimension
from martkit.plans.contacts import CONTACT_DEFAULTS, person_lookup
from martkit.plans.loads import (AuditEntry, FAILED, counted_write, empty_like, entry_from_counts,
                                 failed_entry, load_fact, prepare_batch, staged)
from martkit.plans.person import AS_OF, PERSON_DEFAULTS, RUN_TIME, Run
from martkit.plans.registry import load_order, registered_specs, target_spec
from martkit.sources.schemas import DIM_PERSON, FACT_CONTACT, ORGANIZATION, PLATFORM
from martkit.sources.sinks import path_exists
from martkit.sources.tables import read_table, table_path, transform_source
from martkit.spec import ACTION


def _existing(spark: SparkSession, data_dir: str, table: str | None):
    if table and path_exists(spark, table_path(data_dir, table)):
        return spark.read.parquet(table_path(data_dir, table))
    return None


def _chains(steps, specs) -> list[list]:
    """Split one tier's targets into chains that share no table.

    Targets whose target or history tables overlap run one after another in
    planned order; disjoint chains are independent Spark jobs and run at once.
    """
    chains: list[tuple[set, list]] = []
    for step in steps:
        row, _ = specs[step["target_data"]]
        tables = {row["target_data"]}
        if row["history_data"] and row["scd_type"] in (4, 5):
            tables.add(row["history_data"])
        joined = [c for c in chains if c[0] & tables]
        merged = (set().union(tables, *[c[0] for c in joined]),
                  sorted([s for c in joined for s in c[1]] + [step],
                         key=lambda r: r["load_position"]))
        chains = [c for c in chains if c not in joined] + [merged]
    return [c[1] for c in chains]


SNAPSHOTS = (("dim_platform", "platform", PLATFORM), ("dim_organization", "organization", ORGANIZATION))


def _refresh_snapshot(run: Run, data_dir: str, target: str, source: str, schema) -> AuditEntry:
    """Rebuild one snapshot dimension; a failure is reported in the log row."""
    try:
        rows = snapshot_dimension(read_table(run.spark, data_dir, source), schema)
        _, counts = counted_write(rows.withColumn(ACTION, F.lit("insert")), run.store, target, "v0001")
        return entry_from_counts(target, source, counts)
    except Exception as err:
        return failed_entry(target, source, err)


def mart_load(spark: SparkSession, data_dir: str, parallel: int = 4,
              target_type: str | None = None) -> DataFrame:
    """Load every registered target; returns the run's load log rows.

    ``target_type`` (``DIM`` or ``FACT``) limits the run to targets of that
    type.  Dimensions load before facts.  Within a tier, targets that share no table
    load concurrently (up to ``parallel`` at once); the log rows are appended
    in planned order at the end.
    """
    from concurrent.futures import ThreadPoolExecutor

    if target_type not in (None, "DIM", "FACT"):
        raise ValueError(f"unknown target type {target_type!r}")
    ctrl_target = read_table(spark, data_dir, "ctrl_target")
    ctrl_source = read_table(spark, data_dir, "ctrl_source")
    plan = load_order(ctrl_target, ctrl_source).orderBy("load_position").collect()
    specs = registered_specs(ctrl_target, ctrl_source)
    run = Run(spark, data_dir, "mart_load")
    current: dict[str, DataFrame] = {}
    logged: dict[int, list[AuditEntry]] = {}

    def table(name: str | None, schema):
        if name not in current:
            found = _existing(spark, data_dir, name)
            current[name] = found if found is not None else empty_like(spark, schema)
        return current[name]

    def load_target(step) -> None:
        row, sources = specs[step["target_data"]]
        name, is_fact = row["target_data"], row["target_type"] == "FACT"
        schema = FACT_CONTACT if is_fact else DIM_PERSON
        entries = logged.setdefault(step["load_position"], [])
        if not step["runnable"]:
            entries.append(AuditEntry(name, "", FAILED, f"SCD type {row['scd_type']} "
                                      "cannot run with this registration"))
            return
        spec = target_spec(row, defaults=CONTACT_DEFAULTS if is_fact else PERSON_DEFAULTS)
        for n, src in enumerate(sources, 1):
            source_df = _existing(spark, data_dir, src.table)
            if not src.enabled or source_df is None:
                continue
            try:
                target = table(name, schema)
                if src.transformation:
                    source_df = transform_source(
                        spark, src.transformation, {src.table: source_df, name: target},
                        {"TARGET_DATA": name, "HISTORY_DATA": spec.history_table or name})
                history = table(spec.history_table, schema) if spec.scd_type in (4, 5) else None
                version = f"v{step['load_position']:03d}.{n:03d}"
                if is_fact:
                    result, _ = load_fact(target, source_df, spec, src, AS_OF,
                                          [person_lookup(table("dim_person", DIM_PERSON))],
                                          RUN_TIME, history, staging=run.store)
                else:
                    batch = staged(prepare_batch(source_df, spec, src), run.store, name, version)
                    result = scd.merge(target, batch, MergeRules.for_target(spec, AS_OF, RUN_TIME),
                                       spec.scd_type, history)
                hpath = None if result.history is None else run.store.write_version(
                    result.history, spec.history_table, version)
                path, counts = counted_write(result.rows, run.store, name, version)
                # Both tables move on together, once both are written.
                if hpath:
                    current[spec.history_table] = spark.read.parquet(hpath)
                current[name] = spark.read.parquet(path)
                entries.append(entry_from_counts(name, src.label, counts))
            except Exception as err:
                entries.append(failed_entry(name, src.label, err))

    def run_chain(chain) -> None:
        for step in chain:
            load_target(step)

    entries = []
    if target_type != "FACT":
        entries = [_refresh_snapshot(run, data_dir, *dimension) for dimension in SNAPSHOTS]
    for tier in ("DIM", "FACT") if target_type is None else (target_type,):
        steps = [s for s in plan if s["target_type"] == tier]
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            list(pool.map(run_chain, _chains(steps, specs)))
    entries += [e for pos in sorted(logged) for e in logged[pos]]
    if entries:
        run.log.append(entries, RUN_TIME)
    return run.log.read()
