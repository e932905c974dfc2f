"""Business reports built from the warehouse tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.labels import label_sort_key
from tallystar.operators.unions import row_counts
from tallystar.plans.inputs import read_star_schema
from tallystar.sources.snapshots import resolve_result_location
from tallystar.warehouse import reports

AS_OF = date(2026, 1, 1)


def book_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's contract count, total value, total commission and average contract value."""
    return reports.book_snapshot(read_star_schema(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract value and commission by product category."""
    return reports.revenue_by_category(read_star_schema(spark, data_dir))


def top_advisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten advisers by total commission."""
    return reports.top_advisers(read_star_schema(spark, data_dir))


def monthly_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly contract value and its year-to-date running total."""
    return reports.monthly_ytd(read_star_schema(spark, data_dir))


def client_age_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate clients and their contracts by age group."""
    return reports.client_age_groups(read_star_schema(spark, data_dir), as_of)


def quarter_over_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter change in contract value."""
    return reports.quarter_over_quarter(read_star_schema(spark, data_dir))


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, cancelled and completed contracts per category."""
    return reports.status_mix(read_star_schema(spark, data_dir))


def weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each category's contract value signed at weekends."""
    return reports.weekend_share(read_star_schema(spark, data_dir))


def advisers_without_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advisers with at least one contract and no cancellations."""
    return reports.advisers_without_cancellations(read_star_schema(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each region."""
    return reports.top_products_per_region(read_star_schema(spark, data_dir))


def warehouse_report_pack(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write all ten reports from a consistent snapshot of the tables and return their stored row counts."""
    report_names = list(reports.get_report_builders(as_of))
    snapshot = reports.write_reports(
        read_star_schema(spark, data_dir),
        as_of,
        resolve_result_location(spark, "reports", output),
    )
    return row_counts({name: snapshot.table(name) for name in report_names}).select(
        label_sort_key("table_name", report_names).cast("int").alias("report_no"),
        F.col("table_name").alias("report"),
        "row_count",
    )
