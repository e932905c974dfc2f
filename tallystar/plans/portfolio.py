"""Portfolio statistics: contract value and commission distributions, audits and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import key_year
from tallystar.functions.numeric import MONEY_TOTAL
from tallystar.operators import inequality, sampling
from tallystar.operators.bootstrap import bootstrap_mean
from tallystar.operators.histograms import frequency_table, histogram
from tallystar.operators.ordered import with_ntile
from tallystar.operators.percentiles import percentiles
from tallystar.operators.profiles import estimate_distinct_counts
from tallystar.operators.regression import (
    compute_correlation_matrix,
    fit_linear_regression,
)
from tallystar.plans.inputs import read_star_schema
from tallystar.sources.scratch import materialize
from tallystar.warehouse.rules import audit_measures
from tallystar.warehouse.schema import CANCELLED

SEED = 42
PERCENTS = (5, 10, 25, 50, 75, 80, 90, 95, 99)

_CATEGORY = ["product_category"]


def contract_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of contract value per product category."""
    percentiles_df = percentiles(
        _values(spark, data_dir), "contract_value", PERCENTS, _CATEGORY
    )
    return percentiles_df.withColumnRenamed("value", "value_eur")


def contract_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contract value histogram per category, using shared bin edges so categories are comparable."""
    values_df = _values(spark, data_dir)
    bounds_df = values_df.selectExpr(
        "double(min(contract_value)) AS low", "double(max(contract_value)) AS high"
    )
    histogram_df = histogram(values_df, "contract_value", 100, _CATEGORY, bounds_df)
    return histogram_df.withColumnRenamed("count", "contracts")


def contract_value_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Gini coefficient of contract value per category."""
    return inequality.gini(_values(spark, data_dir), "contract_value", _CATEGORY)


def approx_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Gini coefficient of contract value in a single pass, per category and overall."""
    gini_df = inequality.approx_gini(
        _values(spark, data_dir), "contract_value", _CATEGORY
    )
    return gini_df.select(
        *_CATEGORY,
        "n",
        F.col("total").cast(MONEY_TOTAL).alias("total_value_eur"),
        "gini_estimate",
    )


def contract_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each decile's share of total contract value per category."""
    return inequality.ntile_shares(
        _values(spark, data_dir), "contract_value", 10, _CATEGORY
    ).select(
        *_CATEGORY,
        F.col("slice").alias("decile"),
        F.col("members").alias("contracts"),
        F.col("total").cast(MONEY_TOTAL).alias("total_value_eur"),
        "share_pct",
    )


def bootstrap_mean_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each category's mean contract value from 200 bootstrap resamples."""
    contracts_df = read_star_schema(spark, data_dir).contracts_with(
        *_CATEGORY, "contract_sk", "contract_value"
    )
    bootstrap_df = bootstrap_mean(
        contracts_df,
        "contract_value",
        "contract_sk",
        _CATEGORY,
        resamples=200,
        seed=SEED,
    )
    return bootstrap_df.withColumnRenamed("mean", "mean_value")


def commission_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress commission on contract value to estimate the effective commission rate per category and provider."""
    group_cols = [*_CATEGORY, "provider"]
    contracts_df = read_star_schema(spark, data_dir).contracts_with(
        *group_cols, "contract_value", "commission"
    )
    return fit_linear_regression(
        contracts_df, "contract_value", "commission", group_cols
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of contract value, commission and duration per category."""
    measure_cols = ["contract_value", "commission", "duration_months"]
    contracts_df = read_star_schema(spark, data_dir).contracts_with(
        *_CATEGORY, *measure_cols
    )
    return compute_correlation_matrix(contracts_df, measure_cols, _CATEGORY).drop(
        "slope", "intercept"
    )


def commission_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure commission concentration among advisers per region and year."""
    star = read_star_schema(spark, data_dir)
    commission_df = star.contracts.groupBy(
        "adviser_sk", key_year("signing_date_sk").alias("year_num")
    ).agg(F.sum("commission").alias("earned"))
    regional_df = materialize(
        commission_df.join(star.advisers, "adviser_sk").select(
            "region", "year_num", "earned"
        )
    )
    return inequality.inequality_summary(
        regional_df, "earned", ["region", "year_num"]
    ).select(
        "region",
        "year_num",
        F.col("n").alias("advisers"),
        F.col("total").cast(MONEY_TOTAL).alias("total_commission"),
        "gini",
        F.col("top_share_by_rank").alias("top1_share"),
        F.col("median").alias("median_commission"),
    )


def client_inequality_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure client concentration per year as the inequality of total contract value across clients."""
    grouped = read_star_schema(spark, data_dir).contracts.groupBy(
        "client_sk", key_year("signing_date_sk").alias("year_num")
    )
    yearly_totals_df = materialize(
        grouped.agg(F.sum("contract_value").alias("signed")).drop("client_sk")
    )
    return inequality.inequality_summary(
        yearly_totals_df, "signed", ["year_num"]
    ).selectExpr(
        "year_num",
        "n AS clients",
        "gini",
        "mean",
        "median",
        "mean_to_median",
        "top_share_by_threshold AS top1_share",
    )


def client_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clients with contracts to quintiles by total contract value, with tier 1 the lowest."""
    grouped = read_star_schema(spark, data_dir).contracts.groupBy("client_sk")
    totals_df = materialize(
        grouped.agg(F.sum("contract_value").cast(MONEY_TOTAL).alias("total_value_eur"))
    )
    return with_ntile(totals_df, "tier", 5, ["total_value_eur", "client_sk"])


def contracts_per_client_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of contracts per client for each acquisition channel."""
    star = read_star_schema(spark, data_dir)
    counts_df = star.clients.join(
        star.contracts.groupBy("client_sk").count(), "client_sk", "left"
    ).select("acquisition_channel", F.zeroifnull("count").alias("contracts"))
    return frequency_table(
        counts_df, "contracts", ["acquisition_channel"]
    ).withColumnRenamed("count", "clients")


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's distinct client count, per year and across all years."""
    contracts_df = read_star_schema(spark, data_dir).contracts_with(
        "region", "client_sk", "signing_date_sk"
    )
    with_year_df = contracts_df.withColumn("year_num", key_year("signing_date_sk"))
    estimates_df = estimate_distinct_counts(
        with_year_df, "client_sk", ["region"], within="year_num"
    )
    return estimates_df.withColumnsRenamed(
        {"rows": "contracts", "estimate": "clients_estimate"}
    )


def contract_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose value, commission or premium violates their category's business rules."""
    contracts_df = read_star_schema(spark, data_dir).contracts_with(
        "contract_sk",
        *_CATEGORY,
        "contract_value",
        "commission",
        "premium_monthly",
        "duration_months",
    )
    return audit_measures(contracts_df).select("contract_sk", "rule", *_CATEGORY)


def weighted_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign clients to two campaign arms of 48% each, with a 4% holdout."""
    clients_df = read_star_schema(spark, data_dir).clients.select("client_sk")
    return sampling.weighted_assign(
        clients_df, "client_sk", "arm", {"a": 48, "b": 48, None: 4}, SEED
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample for review: 97% of cancelled contracts and 5% of the rest."""
    contracts_df = read_star_schema(spark, data_dir).contracts.select(
        "contract_sk", "status", "contract_value"
    )
    return sampling.stratified_sample(
        contracts_df, "contract_sk", "status", {CANCELLED: 0.97}, 0.05, SEED
    )


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star_schema(spark, data_dir).contracts_with(
        *_CATEGORY, "contract_value"
    )
