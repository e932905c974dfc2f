"""Infection screening jobs: posterior probabilities and observed diagnostic accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.labels import map_lookup
from tallystar.operators import diagnostics, stability
from tallystar.operators.attribution import observed_source_posteriors
from tallystar.operators.histograms import frequency_table
from tallystar.operators.ordered import first_per_group, with_running_sums
from tallystar.plans.inputs import read_table, stream_table
from tallystar.sources.scratch import (
    condensed,
    new_scratch_path,
    materialize,
    scratch_scope,
)
from tallystar.sources.snapshots import save_result
from tallystar.streaming.monitors import live_screening_rates

# Prior probability of infection by risk group, and the manufacturer's stated test accuracy.
PRIORS = {"general": 0.001, "risk": 0.1}
STATED_ACCURACY = diagnostics.DiagnosticAccuracy(
    sensitivity=0.97, false_positive_rate=0.05
)

_TESTS = "screening_tests"


def screening_posterior_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save each person's infection posterior, given their positive results and given all results."""
    tests = read_table(spark, data_dir, _TESTS).where(F.col("risk_group").isin(*PRIORS))
    positives = F.col("positives")
    negatives = F.col("negatives")
    result = (
        tests.select("test_id", "person_id", "risk_group", "test_positive")
        .distinct()
        .groupBy("person_id", "risk_group")
        .agg(
            _risk_group_prior().alias("prior"),
            F.count_if("test_positive").alias("positives"),
            F.expr("count_if(NOT test_positive) AS negatives"),
        )
        .withColumn(
            "posterior_positives", STATED_ACCURACY.posterior("prior", positives)
        )
        .withColumn(
            "posterior_all", STATED_ACCURACY.posterior("prior", positives, negatives)
        )
    )
    return save_result("screening_posterior_study", result, output)


@scratch_scope()
def screening_verification_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare observed first-test accuracy with the Bayesian prediction by risk group, and save the result."""
    matrix = _compute_confusion_matrix(_read_first_tests(spark, data_dir), "risk_group")
    counts = materialize(matrix.select("risk_group", "tp", "fn", "fp", "tn"))
    result = diagnostics.observed_vs_expected(
        counts, _risk_group_prior(), STATED_ACCURACY, ["risk_group"]
    )
    return save_result(
        "screening_verification_study", result, output, confusion_counts=counts
    )


def lab_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected first-test accuracy by lab and risk group to identify underperforming labs."""
    group_cols = ["lab", "risk_group"]
    return diagnostics.observed_vs_expected(
        _compute_confusion_matrix(_read_first_tests(spark, data_dir), *group_cols),
        _risk_group_prior(),
        STATED_ACCURACY,
        group_cols,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics by lab and risk group."""
    matrix = _compute_confusion_matrix(
        _read_confirmed_tests(spark, data_dir, "lab", "risk_group"), "lab", "risk_group"
    )
    return matrix.withColumnRenamed("precision", "positive_predictive_value")


def prior_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lab's infection posterior after one and two positive results for priors from 0.1% to 99.9%."""
    sweep = diagnostics.prior_sweep(
        _compute_confusion_matrix(_read_confirmed_tests(spark, data_dir, "lab"), "lab"),
        0.001,
        0.999,
        1000,
    )
    return sweep.selectExpr(
        "lab",
        "grid_no",
        "prior",
        "sensitivity AS tpr",
        "false_positive_rate AS fpr",
        "posterior_1",
        "posterior_2",
    )


def positive_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each positive test with the posterior probability of infection, using its lab's observed accuracy."""
    positive_tests = read_table(spark, data_dir, _TESTS).where(
        F.col("test_positive") & F.col("risk_group").isin(*PRIORS)
    )
    distinct_tests = positive_tests.select("test_id", "lab", "risk_group").distinct()
    lab_accuracy = _compute_confusion_matrix(
        _read_confirmed_tests(spark, data_dir, "lab"), "lab"
    )
    return diagnostics.posterior_scores(
        distinct_tests, lab_accuracy, ["lab"], _risk_group_prior()
    ).select(*distinct_tests.columns, "posterior")


def false_positive_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posterior probability that a false positive came from each lab."""
    uninfected_tests = _read_confirmed_tests(spark, data_dir, "lab").where(
        "NOT infected"
    )
    return observed_source_posteriors(
        uninfected_tests, "lab", F.col("test_positive")
    ).selectExpr(
        "lab",
        "items AS tests",
        "failures AS false_positives",
        "share",
        "failure_rate AS false_positive_rate",
        "posterior",
    )


def replicate_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variation in first-test precision across two-week rounds and its deviation from the prediction."""
    replicates = _compute_confusion_matrix(
        _read_first_tests(spark, data_dir).dropna(subset="round_no"),
        "risk_group",
        "round_no",
    )
    expected_precision = STATED_ACCURACY.posterior(_risk_group_prior(), positives=1)
    stability_stats = stability.compute_replicate_stability(
        replicates, "precision", expected_precision, ["risk_group"]
    )
    return stability_stats.withColumnsRenamed(
        {"replicates": "rounds", "mean": "mean_precision", "std_dev": "std_precision"}
    )


@condensed
def retest_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed infection rate with the Bayesian prediction when a person's first N tests are positive.

    The prediction assumes that errors are independent across retests, so a widening gap indicates correlated errors.
    """
    tests = _read_confirmed_tests(
        spark, data_dir, "person_id", "risk_group", "tested_at"
    )
    running_sum_exprs = {
        "taken": F.lit(1),
        "positives": F.col("test_positive").cast("int"),
    }
    order_cols = ["undated", "tested_at", "test_id"]
    return (
        with_running_sums(
            materialize(tests).withColumn("undated", F.isnull("tested_at")),
            running_sum_exprs,
            order_cols,
            ["person_id"],
        )
        .where(
            (F.col("positives") == F.col("taken")) & F.col("risk_group").isin(*PRIORS)
        )
        .groupBy("risk_group", "positives")
        .agg(F.count("*").alias("persons"), F.expr("avg(int(infected)) AS observed"))
        .withColumn(
            "expected",
            STATED_ACCURACY.posterior(_risk_group_prior(), F.col("positives")),
        )
    )


def retest_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of the number of tests per person."""
    test_counts = (
        read_table(spark, data_dir, _TESTS)
        .groupBy("person_id")
        .agg(F.count_distinct("test_id").alias("tests"))
    )
    return frequency_table(test_counts, "tests").withColumnRenamed("count", "persons")


def screening_monitor_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the test results into a table of each lab's daily positive and false-positive rates."""
    output_path = output or new_scratch_path(spark, "screening-stream")
    return live_screening_rates(
        stream_table(spark, data_dir, _TESTS), output_path
    ).catch_up()


def _risk_group_prior() -> Column:
    return map_lookup("risk_group", PRIORS)


def _compute_confusion_matrix(tests: DataFrame, *by: str) -> DataFrame:
    return diagnostics.confusion_matrix(tests, "infected", "test_positive", by)


def _read_confirmed_tests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated tests that have both a non-null result and a non-null ground-truth label."""
    required_cols = ["infected", "test_positive"]
    return (
        read_table(spark, data_dir, _TESTS)
        .dropna(subset=required_cols)
        .select("test_id", *required_cols, *columns)
        .distinct()
    )


def _read_first_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each person's earliest confirmed test, keeping only risk groups that have a prior.

    Retests are excluded because they follow positive results and would introduce selection bias.
    """
    confirmed_tests = read_table(spark, data_dir, _TESTS).dropna(
        subset=["infected", "test_positive"]
    )
    first_tests = first_per_group(
        confirmed_tests, [F.asc_nulls_last("tested_at"), "test_id"], ["person_id"]
    )
    return first_tests.where(F.col("risk_group").isin(*PRIORS))
