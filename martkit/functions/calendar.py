"""Calendar dimension: a generated date spine and its attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date | str, days: int,
               name: str = "data_date") -> DataFrame:
    """One row per consecutive day from ``start``, generated in parallel."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def month_name(d: Column) -> Column:
    """English three-letter month name, such as 'Jan'."""
    return F.date_format(d, "MMM")


def day_of_week(d: Column) -> Column:
    """Day of week as text, '0' for Sunday to '6' for Saturday."""
    return (F.dayofweek(d) - 1).cast("string")


def calendar_attributes(df: DataFrame, date_col: str = "data_date") -> DataFrame:
    """Add year, month, month name, day of month, day of week, ISO week and day of year."""
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_mon"),
        day_of_week(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofyear(d).alias("day_of_year"),
    )


def date_dimension(spark: SparkSession, start: dt.date | str = "2022-01-01",
                   days: int = 365) -> DataFrame:
    """The calendar dimension: one row per day with its attributes."""
    return calendar_attributes(date_spine(spark, start, days))
