"""Operational listings of contracts, clients and advisers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import age_in_years, date_key
from tallystar.functions.labels import collation_key, full_name, padded_id, rate_label
from tallystar.functions.numeric import MONEY, MONEY_TOTAL, safe_divide
from tallystar.operators.ordered import with_row_number, top_per_group
from tallystar.plans.inputs import read_star_schema
from tallystar.plans.reports import AS_OF
from tallystar.warehouse.rules import with_category_rules
from tallystar.warehouse.schema import ACTIVE, CANCELLED

LARGE_CONTRACT_EUR = 250_000
PROBATION_DAYS = 180


def contract_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's value net of commission, commission rate, annual premium and term in years."""
    return read_star_schema(spark, data_dir).contracts.select(
        "contract_sk",
        F.expr("contract_value - commission").cast(MONEY_TOTAL).alias("net_value_eur"),
        safe_divide("commission", "contract_value").alias("commission_rate"),
        F.expr("12 * premium_monthly").cast(MONEY_TOTAL).alias("premium_yearly_eur"),
        F.expr("duration_months / 12 AS term_years"),
    )


def large_long_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled contracts worth at least EUR 250,000 with a term of 10 to 30 years."""
    is_large_long_term = (F.col("contract_value") >= LARGE_CONTRACT_EUR) & F.col(
        "duration_months"
    ).between(120, 360)
    contracts = read_star_schema(spark, data_dir).contracts.where(
        is_large_long_term & (F.col("status") != CANCELLED)
    )
    return contracts.select(
        "contract_sk", "contract_id", "contract_value", "duration_months", "status"
    )


def contracts_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each contract to its product attributes."""
    return read_star_schema(spark, data_dir).contracts_with(
        "contract_sk", "product_name", "provider", "risk_level", "contract_value"
    )


def contract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contracts to all four dimensions, producing a denormalized table for downstream tools."""
    return read_star_schema(spark, data_dir).contracts_with(
        "contract_sk",
        "region",
        "city",
        "acquisition_channel",
        "product_category",
        "full_date",
        "day_name",
        "contract_value",
    )


def standard_commissions(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each contract's actual commission and the standard commission for its product category.

    A category without a rule yields a null standard commission, or fails the job if `strict` is set.
    """
    contracts = read_star_schema(spark, data_dir).contracts_with(
        "contract_sk", "product_category", "contract_value", "commission"
    )
    standard_commission = F.round(F.expr("contract_value * rate"), 2).cast(MONEY)
    return with_category_rules(contracts, strict=strict).select(
        "contract_sk",
        "product_category",
        "commission",
        standard_commission.alias("standard_commission"),
    )


def largest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 contracts by value."""
    contracts = read_star_schema(spark, data_dir).contracts.select(
        "contract_sk", "contract_id", "contract_value", "status"
    )
    return contracts.orderBy(F.desc("contract_value"), "contract_sk").limit(100)


def largest_contracts_per_adviser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adviser's top three contracts by value."""
    contracts = read_star_schema(spark, data_dir).contracts.select(
        "adviser_sk", "contract_sk", "contract_value"
    )
    return top_per_group(
        contracts, 3, [F.desc("contract_value"), "contract_sk"], ["adviser_sk"], "place"
    )


def adviser_contract_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each adviser's contracts sequentially by signing date."""
    contracts = read_star_schema(spark, data_dir).contracts.select(
        "adviser_sk", "signing_date_sk", "contract_sk"
    )
    return with_row_number(
        contracts, "career_no", ["signing_date_sk", "contract_sk"], ["adviser_sk"]
    )


def clients_with_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients who have signed at least one contract."""
    star = read_star_schema(spark, data_dir)
    client_keys = star.contracts.select("client_sk").distinct()
    return star.clients.join(client_keys, "client_sk", "left_semi").select(
        "client_sk", "client_id", "city"
    )


def lapsed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients with no active contract, as candidates for a win-back campaign."""
    star = read_star_schema(spark, data_dir)
    active_clients = (
        star.contracts.where(F.col("status") == ACTIVE).select("client_sk").distinct()
    )
    return star.clients.join(active_clients, "client_sk", "left_anti").select(
        "client_sk", "client_id", "acquisition_channel"
    )


def client_ages(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the age each client reaches in the calendar year of `as_of`."""
    return read_star_schema(spark, data_dir).clients.select(
        "client_sk", age_in_years("date_of_birth", as_of).alias("age")
    )


def client_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clients sorted by city and last name in dictionary order, with ties ordered youngest first."""
    sort_keys = [
        collation_key("city"),
        collation_key("last_name"),
        F.desc("date_of_birth"),
        "client_sk",
    ]
    return (
        read_star_schema(spark, data_dir)
        .clients.orderBy(*sort_keys)
        .select("client_id", full_name().alias("name"), "city")
    )


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union advisers and clients into one mailing list. People with the same name are not deduplicated."""
    star = read_star_schema(spark, data_dir)
    advisers = star.advisers.select(
        F.lit("adviser").alias("role"),
        full_name().alias("name"),
        F.col("region").alias("town"),
    )
    clients = star.clients.select(
        F.lit("client").alias("role"),
        full_name().alias("name"),
        F.col("city").alias("town"),
    )
    return advisers.unionByName(clients)


def adviser_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the scorecard fields for each adviser with contracts: badge, name, file name and retention rate."""
    star = read_star_schema(spark, data_dir)
    contract_counts = star.contracts.groupBy("adviser_sk").agg(
        F.count("*").alias("contracts"),
        F.count_if(F.col("status") != CANCELLED).alias("kept"),
    )
    return star.advisers.join(contract_counts, "adviser_sk").select(
        padded_id("ADV-", "adviser_sk", 5).alias("badge"),
        full_name().alias("name"),
        F.replace(full_name(), F.lit(" "), F.lit("_")).alias("file_name"),
        rate_label("kept", "contracts").alias("kept_label"),
    )


def adviser_hiring_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar attributes, the first payday and the probation end date from each adviser's hire date."""
    hire_date = F.col("hire_date")
    return read_star_schema(spark, data_dir).advisers.select(
        "adviser_sk",
        date_key(hire_date).alias("hire_date_sk"),
        F.year(hire_date).alias("year_num"),
        F.quarter(hire_date).alias("quarter_num"),
        (F.weekday(hire_date) + 1).alias("day_of_week"),
        F.last_day(hire_date).alias("first_pay_day"),
        F.date_add(hire_date, PROBATION_DAYS).alias("probation_ends"),
    )
