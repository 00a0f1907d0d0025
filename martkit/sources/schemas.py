"""Declared schemas of the mart's raw sources, targets and control tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(),
    "int": T.IntegerType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with flat column types.

    Built without a Spark session, so schemas can be module constants.
    """
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_struct = struct


PERSON = _struct(
    "full_name string, first_name string, last_name string, title string, photo_url string, "
    "score double, platform_id bigint, organization_id bigint, data_key string, data_hash string, "
    "load_time timestamp_ntz, digest string, arrived_at timestamp_ntz")

PERSON_CONTACT = _struct(
    "person_id bigint, contact_id bigint, person_key string, contact_key string, "
    "internal_contact boolean, relationship_score double, last_activity_time timestamp_ntz, "
    "business_run_date date, platform_id bigint, data_key string, data_hash string, "
    "load_time timestamp_ntz, digest string, arrived_at timestamp_ntz")

MEMBER_EXPORT = _struct(
    "member_ref string, display_name string, given_name string, family_name string, "
    "job_title string, avatar_url string, rating string, platform_ref bigint, org_id bigint, "
    "row_digest string, exported_at timestamp_ntz")

DIM_PERSON = _struct(
    "person_id bigint, full_name string, first_name string, last_name string, title string, "
    "photo_url string, viewable boolean, score double, platform_id bigint, organization_id bigint, "
    "data_key string, data_hash string, load_time timestamp_ntz, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, valid_from date, valid_to date")

FACT_CONTACT = _struct(
    "person_contact_id bigint, person_id bigint, contact_id bigint, internal_contact boolean, "
    "viewable_contact boolean, relationship_score double, last_activity_time timestamp_ntz, "
    "business_run_date date, platform_id bigint, data_key string, data_hash string, "
    "load_time timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "valid_from date, valid_to date")

PLATFORM = _struct("platform_id bigint, platform_name string, platform_type string")

ORGANIZATION = _struct("organization_id bigint, organization_name string, short_name string")

DIM_DATE = _struct(
    "data_date date, year int, month int, month_name string, day_of_mon int, "
    "day_of_week string, week_of_year int, day_of_year int")

CTRL_TARGET = _struct(
    "target_id bigint, target_label string, target_type string, target_data string, "
    "history_data string, process_priority string, scd_type bigint, ctrl_field string, "
    "data_field string, meta_field string")

CTRL_SOURCE = _struct(
    "source_id bigint, target_data string, source_label string, source_data string, "
    "source_enabled boolean, field_map string, transformation string")

CTRL_LOG = _struct(
    "event_id bigint, event_time timestamp_ntz, event_status string, event_message string, "
    "event_query string")

# Rows of one run's load audit, appended to the load log.
LOAD_AUDIT = _struct(
    "event_id bigint, event_time timestamp_ntz, target string, source string, "
    "event_status string, event_message string, inserted bigint, overwritten bigint, "
    "closed bigint")

# Declared schemas by table name, for reading raw sources strictly.
DECLARED = {
    "person": PERSON,
    "person_contact": PERSON_CONTACT,
    "member_export": MEMBER_EXPORT,
    "dim_person": DIM_PERSON,
    "person_history": DIM_PERSON,
    "fact_contact": FACT_CONTACT,
    "platform": PLATFORM,
    "organization": ORGANIZATION,
    "ctrl_target": CTRL_TARGET,
    "ctrl_source": CTRL_SOURCE,
    "ctrl_log": CTRL_LOG,
}
