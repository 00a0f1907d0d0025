"""Jobs of the person-contact fact and its reports.

The contact feed is the largest input and is skewed: one hub person holds a
large share of its rows.  Reports therefore aggregate before they join (one
row per person key reaches the join, not one per contact), and counts of
distinct values shuffle on (person, contact) pairs, never on the person alone.
Row-level lookups join on the natural key and rely on adaptive execution to
split a skewed key, or on a broadcast when the dimension side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.batch import latest_per_key
from martkit.functions.calendar import day_of_week, month_name
from martkit.operators.joins import dimension_join
from martkit.operators.keyed import lookup_id
from martkit.operators.scd import current_rows
from martkit.plans.loads import (Lookup, counted_write, empty_like, entry_from_counts,
                                 failed_entry, load_fact)
from martkit.plans.person import AS_OF, PERSON_ROLES, RUN_TIME, Run
from martkit.sources.schemas import FACT_CONTACT
from martkit.sources.tables import read_table
from martkit.spec import Field, Roles, TargetSpec

CONTACT_FIELDS = ("person_id", "contact_id", "internal_contact", "relationship_score",
                  "last_activity_time", "business_run_date", "platform_id", "data_key",
                  "data_hash", "load_time")
CONTACT_HASH = ("internal_contact", "relationship_score", "last_activity_time", "platform_id")
CONTACT_DEFAULTS = (("viewable_contact", "true"), ("created_at", "run_time"),
                    ("valid_from", "as_of"))


def contact_fact_spec() -> TargetSpec:
    """The contact fact: feed columns plus ``updated_at`` from the source time."""
    fields = [Field("person_contact_id", "autoincrement")]
    fields += [Field(c, "", for_hash=c in CONTACT_HASH) for c in CONTACT_FIELDS]
    return TargetSpec(table="fact_contact", scd_type=1, target_type="FACT",
                      roles=Roles(key=("data_key",), hash="data_hash", time="load_time"),
                      data_fields=tuple(fields), meta_fields=(Field("updated_at", "load_time"),),
                      id_col="person_contact_id", defaults=CONTACT_DEFAULTS)


def latest_contacts(contacts: DataFrame, *columns: str) -> DataFrame:
    """The latest row per contact key (null keys all kept, exact repeats once).

    Returns all columns unless some are named.
    """
    return latest_per_key(contacts, ["data_key"], ["load_time", "data_hash"], columns=columns or None)


def person_lookup(dim: DataFrame) -> Lookup:
    """Resolve a contact's person key to the person's current dimension id."""
    return Lookup("person_key", current_rows(dim, PERSON_ROLES).where(F.col("data_key").isNotNull()),
                  "data_key", "person_id", "person_id")


def load_contacts(spark: SparkSession, run: Run, contacts: DataFrame, dim: DataFrame,
                  fact: DataFrame | None = None, version: str = "v0001"):
    """Hash-gated SCD 1 load of the contact fact; returns (path, counts, unmatched)."""
    fact = fact if fact is not None else empty_like(spark, FACT_CONTACT)
    result, unmatched = load_fact(fact, contacts, contact_fact_spec(), None, AS_OF,
                                  [person_lookup(dim)], RUN_TIME, staging=run.store)
    path, counts = counted_write(result.rows, run.store, "fact_contact", version)
    return path, counts, unmatched


def contact_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contact feed into an empty contact fact, resolving person ids.

    Writes the fact as a new table, a one-row report of the contact rows that
    found no person, and one audit row in the run's load log.
    """
    contacts = read_table(spark, data_dir, "person_contact")
    dim = read_table(spark, data_dir, "dim_person")
    run = Run(spark, data_dir, "contact_fact_load")
    try:
        path, counts, unmatched = load_contacts(spark, run, contacts, dim)
    except Exception as err:
        run.log.append([failed_entry("fact_contact", "person_contact", err)], RUN_TIME)
        raise
    report = unmatched.agg(F.count(F.lit(1)).alias("unmatched_rows")).select(
        F.lit("fact_contact").alias("target"), F.lit("person_contact").alias("source"),
        "unmatched_rows")
    report.write.parquet(f"{run.store.root}/unmatched_report")
    run.log.append([entry_from_counts("fact_contact", "person_contact", counts)], RUN_TIME)
    return spark.read.parquet(path)


def lookup_contact_person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact row's person key resolved to the person's current dimension id."""
    contacts = read_table(spark, data_dir, "person_contact")
    dim = read_table(spark, data_dir, "dim_person")
    lk = person_lookup(dim)
    return lookup_id(contacts.select("data_key", "person_key", "person_id"), lk.dim,
                     ("person_key", "data_key"), "person_id", "dim_person_id")


def contact_person_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest contact resolved to the person version valid on its run date.

    An equi-join on the key with the validity range as an extra condition
    (broadcast or hot-key salted, see :func:`martkit.operators.joins.dimension_join`);
    unmatched contacts keep a null id.
    """
    contacts = latest_contacts(read_table(spark, data_dir, "person_contact"),
                               "data_key", "person_key", "business_run_date")
    dim = read_table(spark, data_dir, "dim_person").where(F.col("data_key").isNotNull()).select(
        F.col("data_key").alias("_k"), "valid_from", "valid_to", "person_id")
    def valid_on_run_date(c, v):
        d = c["business_run_date"]
        return (v["valid_from"] <= d) & (v["valid_to"].isNull() | (d <= v["valid_to"]))

    joined = dimension_join(contacts, dim, "person_key", "_k", "left", also=valid_on_run_date)
    return joined.select("data_key", "person_key", "business_run_date", "person_id")


def contact_star_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest contacts per platform type and month: count, internal count, mean score."""
    contacts = latest_contacts(read_table(spark, data_dir, "person_contact"), "platform_id",
                               "business_run_date", "internal_contact", "relationship_score")
    # The platform list is a fixed, tiny reference table.
    platform = F.broadcast(read_table(spark, data_dir, "platform").select(
        F.col("platform_id").alias("_pid"), "platform_type").dropDuplicates(["_pid"]))
    joined = contacts.join(platform, contacts["platform_id"] == platform["_pid"], "left")
    score = F.col("relationship_score")
    return (joined.groupBy("platform_type",
                           F.trunc("business_run_date", "month").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_if(F.col("internal_contact")).alias("internal"),
                 F.avg(F.when(~F.isnan(score), score)).alias("mean_score")))


def contacts_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest contacts per organization of the contact's person (current rows).

    Contacts are first counted per person key, so the hub person reaches the
    join as one row.
    """
    contacts = latest_contacts(read_table(spark, data_dir, "person_contact"), "person_key")
    per_person = contacts.groupBy("person_key").agg(F.count(F.lit(1)).alias("n"))
    dim = current_rows(read_table(spark, data_dir, "dim_person"), PERSON_ROLES).where(
        F.col("data_key").isNotNull()).select(F.col("data_key").alias("_k"), "organization_id")
    paired = per_person.join(dim, per_person["person_key"] == dim["_k"], "left")
    return paired.groupBy("organization_id").agg(
        F.sum("n").cast("bigint").alias("contacts"),
        F.count_distinct("person_key").alias("persons"))


def organization_relationship_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest contacts between each pair of organizations, from person to contact.

    Contacts are summed per pair of persons before the person dimension is
    joined to either side; names are added to the finished pairs.
    """
    columns = ["person_key", "contact_key", "relationship_score"]
    contacts = latest_per_key(read_table(spark, data_dir, "person_contact"), ["data_key"],
                              ["load_time", "data_hash", *columns], columns=columns)
    score = F.col("relationship_score")
    known = F.when(~F.isnan(score), score)
    pairs = contacts.groupBy("person_key", "contact_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(known).alias("total"), F.count(known).alias("scores"))
    dim = (current_rows(read_table(spark, data_dir, "dim_person"), PERSON_ROLES)
           .where(F.col("data_key").isNotNull()).groupBy("data_key")
           .agg(F.max(F.struct("person_id", "organization_id"))["organization_id"].alias("_org")))
    for side in ("person", "contact"):
        pairs = lookup_id(pairs, dim, (f"{side}_key", "data_key"), "_org", f"{side}_organization_id", "left")
    matrix = pairs.groupBy("person_organization_id", "contact_organization_id").agg(
        F.sum("n").alias("contacts"), F.count_distinct("person_key").alias("persons"),
        F.try_divide(F.sum("total"), F.sum("scores")).alias("mean_score"))
    names = read_table(spark, data_dir, "organization").dropDuplicates(["organization_id"])
    for side in ("person", "contact"):
        matrix = matrix.join(names.select(F.col("organization_id").alias(f"{side}_organization_id"),
                                          F.col("organization_name").alias(f"{side}_organization")),
                             f"{side}_organization_id", "left")
    return matrix.select("person_organization_id", "contact_organization_id", "person_organization",
                         "contact_organization", "contacts", "persons", "mean_score")


def top_connected_persons(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` persons with the most distinct contacts (ties by key bytes)."""
    contacts = read_table(spark, data_dir, "person_contact")
    counts = contacts.groupBy("person_key").agg(F.count_distinct("contact_key").alias("contacts"))
    top = counts.orderBy(F.desc("contacts"), F.asc("person_key")).limit(k)
    w = Window.orderBy(F.desc("contacts"), F.asc("person_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "person_key", "contacts")


def orphan_contact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys named by contacts that neither the feed nor the dimension knows."""
    contacts = read_table(spark, data_dir, "person_contact")
    known = (read_table(spark, data_dir, "person").select("data_key")
             .unionByName(read_table(spark, data_dir, "dim_person").select("data_key"))
             .where(F.col("data_key").isNotNull()).distinct())
    per_key = contacts.groupBy("person_key").agg(F.count(F.lit(1)).alias("contact_rows"))
    return per_key.join(known, per_key["person_key"] == known["data_key"], "left_anti")


def approx_distinct_contacts_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct contact keys per platform (1% error)."""
    contacts = read_table(spark, data_dir, "person_contact")
    return contacts.groupBy("platform_id").agg(
        F.approx_count_distinct("contact_key", rsd=0.01).cast("double").alias("approx_contacts"))


def relationship_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of score per platform (latest contacts)."""
    contacts = latest_contacts(read_table(spark, data_dir, "person_contact"), "platform_id",
                               "relationship_score")
    score = F.col("relationship_score")
    scores = contacts.where(score.isNotNull() & ~F.isnan(score))
    return scores.groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("scores"),
        F.percentile_approx(score, 0.5, 10000).alias("p50"),
        F.percentile_approx(score, 0.9, 10000).alias("p90"))


def contacts_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest contacts per business run date with the date's calendar attributes."""
    contacts = latest_contacts(read_table(spark, data_dir, "person_contact"), "business_run_date")
    per_day = (contacts.where(F.col("business_run_date").isNotNull())
               .groupBy("business_run_date").agg(F.count(F.lit(1)).alias("contacts")))
    d = F.col("business_run_date")
    return per_day.select("business_run_date", F.year(d).alias("year"), F.month(d).alias("month"),
                          month_name(d).alias("month_name"), day_of_week(d).alias("day_of_week"),
                          F.weekofyear(d).alias("week_of_year"), "contacts")


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Size and freshness of each raw source, and its lag behind the run date."""
    def report(name: str, time_col: str, arrival: str | None) -> DataFrame:
        df = read_table(spark, data_dir, name)
        newest_arrival = F.max(arrival) if arrival else F.lit(None).cast("timestamp_ntz")
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.max(time_col).alias("newest_time"),
                      newest_arrival.alias("newest_arrival")).select(
            F.lit(name).alias("source"), "row_count", "newest_time", "newest_arrival",
            F.datediff(F.lit(as_of.isoformat()).cast("date"),
                       F.to_date("newest_time")).cast("int").alias("lag_days"))

    return (report("person", "load_time", "arrived_at")
            .unionByName(report("person_contact", "load_time", "arrived_at"))
            .unionByName(report("member_export", "exported_at", None)))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run of the person load then the contact fact load, and its log rows.

    The fact resolves persons against the dimension this run just wrote.  A
    failed load is logged with its error text and does not stop the next one.
    """
    from martkit.plans.loads import load_target
    from martkit.plans.person import person_spec
    person = read_table(spark, data_dir, "person")
    contacts = read_table(spark, data_dir, "person_contact")
    dim = read_table(spark, data_dir, "dim_person")
    run = Run(spark, data_dir, "load_audit")
    entries = []
    try:
        result = load_target(dim, person, person_spec(1), None, AS_OF, RUN_TIME,
                             staging=run.store)
        path, counts = counted_write(result.rows, run.store, "dim_person", "v0001")
        dim = spark.read.parquet(path)
        entries.append(entry_from_counts("dim_person", "person", counts))
    except Exception as err:
        entries.append(failed_entry("dim_person", "person", err))
    try:
        _, counts, _ = load_contacts(spark, run, contacts, dim)
        entries.append(entry_from_counts("fact_contact", "person_contact", counts))
    except Exception as err:
        entries.append(failed_entry("fact_contact", "person_contact", err))
    return run.log.append(entries, RUN_TIME)
