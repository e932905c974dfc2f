"""Root-cause analysis of supplier defects and contract cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import key_year
from tallystar.operators.attribution import (
    forecast_source_posteriors,
    observed_source_posteriors,
)
from tallystar.operators.naive_bayes import NaiveBayes
from tallystar.operators.stratified import (
    compute_mix_adjusted_rates,
    decompose_rate_change,
    compute_pooled_rates,
    aggregate_rate_cells,
)
from tallystar.plans.inputs import read_star_schema, read_table
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.snapshots import resolve_result_location, save_result
from tallystar.warehouse.schema import CANCELLED, StarSchema

CANCELLATION_FEATURES = (
    "product_category",
    "provider",
    "experience_level",
    "acquisition_channel",
)
FIRST_SCORED_DAY = 20260101


@scratch_scope()
def root_cause_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save the posterior probability that a returned item came from each supplier."""
    line_items = read_table(spark, data_dir, "lineitem")
    result = observed_source_posteriors(
        line_items, "l_suppkey", F.col("l_returnflag") == "R"
    ).selectExpr(
        "l_suppkey AS supplier_key",
        "items AS supplied",
        "failures AS defective",
        "share",
        "failure_rate AS defect_rate",
        "total_probability AS overall_rate",
        "posterior",
    )
    return save_result("root_cause_study", result, output)


def root_cause_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's observed share of yearly cancellations with the forecast from its historical rate."""
    contracts = _select_labeled_contracts(read_star_schema(spark, data_dir), "provider")
    forecast = forecast_source_posteriors(
        contracts, "provider", "year_num", F.col("cancelled")
    )
    return forecast.select(
        "year_num",
        "provider",
        "share",
        "prior_rate",
        "total_probability",
        "posterior",
        "observed",
    )


def adviser_mix_adjusted_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each adviser's cancellation rate with the expected rate for their product category mix."""
    return compute_mix_adjusted_rates(
        _aggregate_cancellations(spark, data_dir, "adviser_sk"),
        ["adviser_sk"],
        "product_category",
    ).selectExpr(
        "adviser_sk",
        "trials AS contracts",
        "successes AS cancelled",
        "pooled_rate",
        "equal_weight_rate",
        "expected_rate",
        "rate_ratio",
    )


def provider_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's cancellation rate, both pooled and with its categories weighted equally."""
    rates = compute_pooled_rates(
        _aggregate_cancellations(spark, data_dir, "provider"), ["provider"]
    )
    return rates.selectExpr(
        "provider", "strata AS categories", "pooled_rate", "equal_weight_rate"
    )


def cancellation_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each adviser's year-over-year change in cancellation rate into rate and product mix effects."""
    cancellation_counts = _aggregate_cancellations(
        spark, data_dir, "adviser_sk", "year_num"
    )
    return decompose_rate_change(
        cancellation_counts, ["adviser_sk"], "year_num", "product_category"
    ).withColumnRenamed("strata", "categories")


def cancellation_bayes_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a naive Bayes cancellation model on historical contracts, then score current contracts."""
    star = read_star_schema(spark, data_dir)
    in_training_period = F.col("signing_date_sk") < FIRST_SCORED_DAY
    training_df = _select_labeled_contracts(
        star.where(in_training_period), *CANCELLATION_FEATURES
    )
    model = NaiveBayes.train(training_df, CANCELLATION_FEATURES, "cancelled")
    saved_model = model.save(
        resolve_result_location(spark, "cancellation_model", output)
    )
    scoring_df = _select_labeled_contracts(
        star.where(~in_training_period), "contract_sk", *CANCELLATION_FEATURES
    )
    predictions = saved_model.score(
        scoring_df, CANCELLATION_FEATURES, "cancel_probability"
    )
    return predictions.select("contract_sk", "cancel_probability", "cancelled")


def _select_labeled_contracts(star: StarSchema, *columns: str) -> DataFrame:
    """Select the given contract columns and add the signing year and a cancellation label."""
    contracts = star.contracts_with(*columns, "signing_date_sk", "status")
    return contracts.withColumns(
        {
            "year_num": key_year("signing_date_sk"),
            "cancelled": F.col("status") == CANCELLED,
        }
    )


def _aggregate_cancellations(
    spark: SparkSession, data_dir: str, group: str, *periods: str
) -> DataFrame:
    """Count cancellations and contracts by group, optional period columns and product category."""
    contracts = _select_labeled_contracts(
        read_star_schema(spark, data_dir), group, "product_category"
    )
    return aggregate_rate_cells(
        contracts,
        [group, *periods, "product_category"],
        F.col("cancelled").cast("int"),
        F.lit(1),
    )
