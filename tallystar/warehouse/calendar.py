"""The warehouse's date dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key
from tallystar.session import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, FIRST_DAY, LAST_DAY
from tallystar.warehouse.schema import DATES

# German month and weekday names, in calendar order starting with January and Monday.
MONTH_NAMES = (
    "Januar",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)
DAY_NAMES = (
    "Montag",
    "Dienstag",
    "Mittwoch",
    "Donnerstag",
    "Freitag",
    "Samstag",
    "Sonntag",
)


def get_calendar_range(spark: SparkSession) -> tuple[date, date]:
    """Return the calendar's start and end dates from the session configuration."""
    start_date = spark.conf.get(FIRST_DAY, DEFAULT_FIRST_DAY)
    end_date = spark.conf.get(LAST_DAY, DEFAULT_LAST_DAY)
    return date.fromisoformat(start_date), date.fromisoformat(end_date)


def build_calendar(
    spark: SparkSession,
    date_range: tuple[date, date] | None = None,
    month_names: Sequence[str] = MONTH_NAMES,
    day_names: Sequence[str] = DAY_NAMES,
) -> DataFrame:
    """Build ``dim_date`` with one row per day in `date_range`, inclusive. Monday is day 1 of the week."""
    start_date, end_date = date_range or get_calendar_range(spark)
    dates_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date"),
        F.lit(list(month_names)).alias("month_names"),
        F.lit(list(day_names)).alias("day_names"),
    )
    calendar_df = dates_df.withColumn("date_sk", date_key("full_date")).selectExpr(
        "date_sk",
        "full_date",
        "day(full_date) AS day_num",
        "month(full_date) AS month_num",
        "month_names[month(full_date) - 1] AS month_name",
        "quarter(full_date) AS quarter_num",
        "year(full_date) AS year_num",
        "weekday(full_date) + 1 AS day_of_week",
        "day_names[weekday(full_date)] AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
        "full_date = last_day(full_date) AS is_month_end",
    )
    return DATES.conform(calendar_df)
