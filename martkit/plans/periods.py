"""Reports over calendar days and month ends."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.calendar import date_dimension
from martkit.plans.snapshots import refresh
from martkit.sources.tables import read_table


def month_ends(year: int, month: int, count: int) -> list[dt.date]:
    """The last days of ``count`` consecutive months."""
    months = [divmod(year * 12 + month - 1 + n, 12) for n in range(count)]
    return [dt.date(y, m + 1, calendar.monthrange(y, m + 1)[1]) for y, m in months]


def days_without_contacts(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 1, 1),
                          days: int = 366) -> DataFrame:
    """Calendar days on which no contact was recorded, with the last contact day before each.

    Writes the whole calendar as the date dimension.  Contacts are reduced to
    one row per day first, so the ordered pass holds days, never contacts.
    """
    dates = refresh(spark, date_dimension(spark, start, days), "dim_date", "days_without_contacts")
    contact_days = (read_table(spark, data_dir, "person_contact")
                    .where(F.col("business_run_date").isNotNull())
                    .select(F.col("business_run_date").alias("data_date"),
                            F.col("business_run_date").alias("contact_day")).distinct())
    earlier = Window.orderBy("data_date").rowsBetween(Window.unboundedPreceding, -1)
    return (dates.join(contact_days, "data_date", "full_outer")
            .withColumn("last_contact_date", F.max("contact_day").over(earlier))
            .where(F.col("contact_day").isNull())
            .select(*dates.columns, "last_contact_date"))


def contact_monthly_snapshot(spark: SparkSession, data_dir: str,
                             dates: Sequence[dt.date] = tuple(month_ends(2024, 1, 4))) -> DataFrame:
    """Each person's live contacts and their mean score on every snapshot date.

    One aggregate per contact finds its state on all dates at once, so the feed
    is shuffled once however many dates there are.
    """
    feed = read_table(spark, data_dir, "person_contact").where(F.col("data_key").isNotNull())
    deleted = F.coalesce(F.col("digest") == "DELETE", F.lit(False)).alias("deleted")
    state = F.struct("load_time", deleted, "data_hash", "person_key", "relationship_score",
                     "internal_contact")
    on_date = [F.max(F.when(F.to_date("load_time") <= F.lit(d), state)).alias(f"state_{n}")
               for n, d in enumerate(dates)]
    states = F.array(*[F.struct(F.lit(d).alias("snapshot_date"), F.col(f"state_{n}").alias("state"))
                       for n, d in enumerate(dates)])
    live = (feed.groupBy("data_key").agg(*on_date).select(F.inline(states))
            .select("snapshot_date", "state.*").where(~F.col("deleted")))
    score = F.col("relationship_score")
    fact = live.groupBy("snapshot_date", "person_key").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("internal_contact")).alias("internal"),
        F.avg(F.when(~F.isnan(score), score)).alias("mean_score"))
    return refresh(spark, fact, "fact_contact_month", "contact_monthly_snapshot")


def organization_headcount_by_month(spark: SparkSession, data_dir: str,
                                    dates: Sequence[dt.date] = tuple(month_ends(2023, 6, 11))
                                    ) -> DataFrame:
    """Persons per organization at every month end, with those who joined and left.

    The first of ``dates`` only serves as the state before the second.  A
    person's dates in an organization are one bit each, so several versions
    combine in an ordinary aggregate; at most 63 dates fit.
    """
    def valid_on(d: dt.date) -> Column:
        return (F.col("valid_from") <= F.lit(d)) & (
            F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(d)))

    def on(n: int) -> Column:
        return F.col("present").bitwiseAND(F.lit(1 << n).cast("bigint")) != 0

    present = sum((F.when(valid_on(d), F.lit(1 << n)).otherwise(0).cast("bigint")
                   for n, d in enumerate(dates)), F.lit(0).cast("bigint"))
    members = (read_table(spark, data_dir, "dim_person").where(F.col("data_key").isNotNull())
               .groupBy("data_key", "organization_id").agg(F.bit_or(present).alias("present")))
    months = F.array(*[F.struct(F.lit(d).alias("month_end"), on(n).alias("now"), on(n - 1).alias("before"))
                       for n, d in enumerate(dates) if n])
    return (members.select("organization_id", F.inline(months)).where("now or before")
            .groupBy("month_end", "organization_id")
            .agg(F.count_if("now").alias("headcount"),
                 F.count_if(F.expr("now and not before")).alias("joined"),
                 F.count_if(F.expr("before and not now")).alias("left_count")))
