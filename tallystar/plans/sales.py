"""Sales metrics that supplement the ten standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import key_year
from tallystar.functions.labels import bucket_label, label_sort_key
from tallystar.functions.numeric import MONEY_TOTAL, money_sum, percent, safe_divide
from tallystar.operators.grids import explode_range
from tallystar.operators.ledgers import summarize_cohort_outcomes
from tallystar.operators.ranks import rank_rows
from tallystar.operators.stratified import add_stratum_weights
from tallystar.plans.inputs import read_star_schema
from tallystar.sources.scratch import materialize
from tallystar.warehouse.schema import ACTIVE, CANCELLED, COMPLETED

EXPERIENCE_LEVELS = ("Junior", "Mid", "Senior")

# Contract value thresholds (EUR) at which a new size band starts, and the band labels in ascending order.
SIZE_BOUNDS = (10_000, 100_000, 500_000)
SIZE_BANDS = ("small", "medium", "large", "key account")


def premium_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly premiums of active contracts into a single row."""
    return (
        read_star_schema(spark, data_dir)
        .contracts.where(F.col("status") == ACTIVE)
        .agg(
            F.count("*").alias("active_contracts"),
            money_sum("premium_monthly").alias("premium_monthly_eur"),
            safe_divide(F.sum("premium_monthly"), F.count("premium_monthly")).alias(
                "avg_premium_eur"
            ),
        )
    )


def revenue_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contract count, total and average value, and maximum contract ID by provider and risk level."""
    return (
        read_star_schema(spark, data_dir)
        .contracts_with("provider", "risk_level", "contract_id", "contract_value")
        .groupBy("provider", "risk_level")
        .agg(
            F.count("*").alias("contracts"),
            money_sum("contract_value").alias("total_value_eur"),
            safe_divide(F.sum("contract_value"), F.count("*")).alias("avg_value_eur"),
            F.max("contract_id").alias("last_contract_id"),
        )
    )


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct client count and total monthly premiums by product category."""
    return (
        read_star_schema(spark, data_dir)
        .contracts_with("product_category", "client_sk", "premium_monthly")
        .groupBy("product_category")
        .agg(
            F.count_distinct("client_sk").alias("clients"),
            F.count("premium_monthly").alias("contracts_with_premium"),
            money_sum("premium_monthly").alias("premium_monthly_eur"),
        )
    )


def yearly_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum contract value by signing year, pivoted on current status (active, cancelled or completed)."""
    status_totals = [
        money_sum(F.expr(f"IF(status = '{status}', contract_value, 0)")).alias(
            f"{status.lower()}_eur"
        )
        for status in (ACTIVE, CANCELLED, COMPLETED)
    ]
    return (
        read_star_schema(spark, data_dir)
        .contracts.groupBy(key_year("signing_date_sk").alias("year_num"))
        .agg(*status_totals)
    )


def contract_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contract count and total value by size band."""
    size_band = bucket_label("contract_value", SIZE_BOUNDS, SIZE_BANDS).alias(
        "size_band"
    )
    by_size_band = read_star_schema(spark, data_dir).contracts.groupBy(size_band)
    return by_size_band.agg(
        F.count("*").alias("contracts"),
        money_sum("contract_value").alias("total_value_eur"),
    )


def category_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of yearly contract value and its start offset in a stacked bar chart."""
    yearly_totals = (
        read_star_schema(spark, data_dir)
        .contracts_with("signing_date_sk", "product_category", "contract_value")
        .groupBy(key_year("signing_date_sk").alias("year_num"), "product_category")
        .agg(money_sum("contract_value").alias("total_value_eur"))
    )
    return add_stratum_weights(
        yearly_totals, "total_value_eur", ["year_num"], "product_category"
    )


def category_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contract outcomes by product category.

    Includes the cancellation rate, the mean agreed duration of cancelled contracts, the mean value of
    non-cancelled contracts, and the overall mean and median value.
    """
    contracts = read_star_schema(spark, data_dir).contracts_with(
        "product_category", "status", "duration_months", "contract_value"
    )
    outcomes = summarize_cohort_outcomes(
        contracts,
        ["product_category"],
        F.col("status") == CANCELLED,
        "duration_months",
        "contract_value",
    )
    return outcomes.selectExpr(
        "product_category",
        "members AS contracts",
        "failure_rate AS cancellation_rate",
        "mean_steps_failed AS mean_months_cancelled",
        "mean_final AS mean_value",
        "mean_final_survivors AS mean_value_kept",
        "median_final AS median_value",
    )


def product_commission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's commission as a percentage of its total contract value."""
    by_product = read_star_schema(spark, data_dir).contracts.groupBy("product_sk")
    return by_product.agg(
        percent(F.sum("commission"), F.sum("contract_value")).alias("commission_pct")
    )


def adviser_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contract count and total commission per adviser, including advisers with no contracts."""
    star = read_star_schema(spark, data_dir)
    adviser_totals = star.advisers.join(
        _aggregate_adviser_commissions(star.contracts), "adviser_sk", "left"
    )
    return adviser_totals.select(
        "adviser_sk",
        "is_active",
        F.zeroifnull("contracts").alias("contracts"),
        "commission_eur",
    )


def adviser_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank advisers with contracts by descending commission. Ties share a rank and leave a gap, as in SQL RANK."""
    commissions = materialize(
        _aggregate_adviser_commissions(read_star_schema(spark, data_dir).contracts)
    )
    ranked = rank_rows(
        commissions.withColumn("descending", -F.col("commission_eur")), "descending"
    )
    return ranked.selectExpr(
        "below + 1 AS commission_rank", "adviser_sk", "commission_eur"
    )


def commission_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advisers with contracts and sum their commission by experience level, ordered junior to senior."""
    star = read_star_schema(spark, data_dir)
    return (
        star.advisers.join(_aggregate_adviser_commissions(star.contracts), "adviser_sk")
        .groupBy("experience_level")
        .agg(
            F.count("*").alias("advisers"),
            money_sum("commission_eur").alias("commission_eur"),
        )
        .orderBy(
            label_sort_key("experience_level", EXPERIENCE_LEVELS), "experience_level"
        )
    )


def commission_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each adviser's commission year over year. Commission is null for a year with no contracts."""
    contracts = read_star_schema(spark, data_dir).contracts.withColumn(
        "year_num", key_year("signing_date_sk")
    )
    current_year = contracts.groupBy("adviser_sk", "year_num").agg(
        money_sum("commission").alias("this_year_eur")
    )
    previous_year = current_year.selectExpr(
        "adviser_sk", "year_num + 1 AS year_num", "this_year_eur AS last_year_eur"
    )
    joined = previous_year.join(current_year, ["adviser_sk", "year_num"], "full")
    in_year_range = F.col("year_num") <= contracts.agg(F.max("year_num")).scalar()
    return joined.where(in_year_range).withColumn(
        "change_eur", F.expr("this_year_eur - last_year_eur")
    )


def commission_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate what-if scenarios that scale each adviser's commission from 80% to 120% of the actual amount."""
    scenarios = explode_range(
        _aggregate_adviser_commissions(read_star_schema(spark, data_dir).contracts),
        "level_pct",
        80,
        120,
    )
    scaled_commission = F.expr(
        "round(CAST(commission_eur AS decimal(30,2)) * CAST(level_pct * 0.01 AS decimal(3,2)), 2)"
    )
    return scenarios.select(
        "adviser_sk",
        "level_pct",
        scaled_commission.cast(MONEY_TOTAL).alias("commission_eur"),
    )


def _aggregate_adviser_commissions(contracts: DataFrame) -> DataFrame:
    return contracts.groupBy("adviser_sk").agg(
        F.count("*").alias("contracts"), money_sum("commission").alias("commission_eur")
    )
