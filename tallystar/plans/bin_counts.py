"""Jobs that analyse how histogram bin counts vary across repeated experiments on uniform readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.distributions import Binomial
from tallystar.functions.labels import map_lookup
from tallystar.operators import histograms, model_checks
from tallystar.operators.joins import measured
from tallystar.operators.regression import compute_correlation_matrix
from tallystar.plans.inputs import read_table
from tallystar.plans.readings import READINGS_PER_EXPERIMENT
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.snapshots import publish, resolve_result_location

BINS = 5
BIN_COUNT = Binomial(READINGS_PER_EXPERIMENT, 1 / BINS)

_BIN_NUMBERS = {f"bin_{number}": number for number in range(BINS)}

logger = logging.getLogger(__name__)


def count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each experiment's readings in five bins on [0, 1] and flag whether the experiment is complete."""
    uniform_df = read_table(spark, data_dir, "sample_draws").where("series = 'uniform'")
    counts_df = histograms.wide_histogram(
        uniform_df, "x", BINS, (0.0, 1.0), ["experiment_id"]
    )
    return counts_df.withColumn("complete", F.col("total") == READINGS_PER_EXPERIMENT)


@scratch_scope()
def bin_count_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the dispersion of each bin's count and report whether a binomial or a Poisson model fits better.

    Experiments with an unexpected total count are excluded and saved to ``incomplete_experiments``.
    """
    counts_df = measured(count_matrix(spark, data_dir))
    dispersion_df = model_checks.dispersion_check(
        _unpivot_bin_counts(counts_df), "bin_count", BIN_COUNT, ["bin"]
    )
    tables = {
        "bin_count_study": dispersion_df.withColumnRenamed("n", "experiments"),
        "incomplete_experiments": counts_df.where("NOT complete").select(
            "experiment_id", "total"
        ),
    }
    snapshot = publish(
        tables, resolve_result_location(spark, "bin_count_study", output)
    )
    if num_incomplete := snapshot.table("incomplete_experiments").count():
        logger.warning(
            "%d experiments do not have exactly %d counted readings",
            num_incomplete,
            READINGS_PER_EXPERIMENT,
        )
    return snapshot.table("bin_count_study")


def count_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residuals of each bin's count frequencies against the binomial, Poisson and normal models."""
    counts_df = _unpivot_bin_counts(count_matrix(spark, data_dir))
    residuals_df = model_checks.count_model_residuals(
        counts_df, "bin_count", BIN_COUNT, ["bin"]
    )
    return residuals_df.withColumn("bin_count", F.col("bin_count").cast("int"))


def bin_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the counts of every pair of bins. The total is fixed, so different bins should correlate negatively."""
    correlations_df = compute_correlation_matrix(
        count_matrix(spark, data_dir).where("complete"), list(_BIN_NUMBERS)
    )
    expected_r = F.when(F.col("column_a") == F.col("column_b"), 1.0).otherwise(
        -1 / (BINS - 1)
    )
    return correlations_df.select(
        map_lookup("column_a", _BIN_NUMBERS).alias("bin_a"),
        map_lookup("column_b", _BIN_NUMBERS).alias("bin_b"),
        "pearson_r",
        "slope",
        "intercept",
        expected_r.alias("expected_r"),
    )


def _unpivot_bin_counts(counts: DataFrame) -> DataFrame:
    return counts.where("complete").select(
        F.posexplode(F.array(*_BIN_NUMBERS)).alias("bin", "bin_count")
    )
