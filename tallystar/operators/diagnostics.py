"""Confusion matrix metrics and Bayesian posteriors for binary diagnostic tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column, safe_divide
from tallystar.functions.odds import evidence, posterior, total_probability
from tallystar.operators.grids import linspace_point, explode_range
from tallystar.operators.joins import join_group_aggregates, measured

# Confusion matrix metrics as (numerator, denominator) SQL expressions.
_RATIOS = {
    "prevalence": ("tp + fn", "tp + fn + fp + tn"),
    "positive_rate": ("tp + fp", "tp + fn + fp + tn"),
    "sensitivity": ("tp", "tp + fn"),
    "false_positive_rate": ("fp", "fp + tn"),
    "precision": ("tp", "tp + fp"),
}


@dataclass(frozen=True)
class DiagnosticAccuracy:
    """A test's true positive rate (sensitivity) and false positive rate, as constants or columns."""

    sensitivity: Column | float
    false_positive_rate: Column | float

    @classmethod
    def from_columns(cls) -> DiagnosticAccuracy:
        """Read the rates from each row, using the column names produced by `confusion_matrix`."""
        return cls(F.col("sensitivity"), F.col("false_positive_rate"))

    def posterior(
        self, prior: ColumnOrName, positives: Column | int, negatives: Column | int = 0
    ) -> Column:
        """Return the posterior probability of the condition, assuming independent test results."""
        positive_evidence = evidence(
            F.lit(positives), self.sensitivity, self.false_positive_rate
        )
        negative_evidence = evidence(
            F.lit(negatives), 1 - self.sensitivity, 1 - self.false_positive_rate
        )
        return posterior(prior, positive_evidence + negative_evidence)


def confusion_matrix(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fn``, ``fp``, ``tn`` and derived rates per group, ignoring rows where either flag is null."""
    actual = column(actual)
    predicted = column(predicted)
    cells = {
        "tp": actual & predicted,
        "fn": actual & ~predicted,
        "fp": ~actual & predicted,
        "tn": ~actual & ~predicted,
    }
    return (
        df.where(actual.isNotNull() & predicted.isNotNull())
        .groupBy(*by)
        .agg(*[F.count_if(condition).alias(name) for name, condition in cells.items()])
        .withColumns(
            {
                name: safe_divide(F.expr(num), F.expr(denom))
                for name, (num, denom) in _RATIOS.items()
            }
        )
    )


def posterior_scores(
    cases: DataFrame,
    accuracies: DataFrame,
    segment_keys: Sequence[str],
    prior: ColumnOrName,
    positives: Column | int = 1,
) -> DataFrame:
    """Add each case's ``posterior`` given its positive results, using the test accuracy measured for its segment."""
    rates = measured(
        accuracies.select(*segment_keys, "sensitivity", "false_positive_rate")
    )
    with_rates = join_group_aggregates(cases, rates, segment_keys, "left")
    return with_rates.withColumn(
        "posterior", DiagnosticAccuracy.from_columns().posterior(prior, positives)
    )


def prior_sweep(matrix: DataFrame, low: float, high: float, points: int) -> DataFrame:
    """Compute the posterior after one and two positive results over a grid of priors, per `confusion_matrix` row."""
    accuracy = DiagnosticAccuracy.from_columns()
    valid_rows = matrix.dropna(subset=["sensitivity", "false_positive_rate"])
    return (
        explode_range(valid_rows, "grid_no", 0, points - 1)
        .withColumn("prior", linspace_point(F.col("grid_no"), low, high, points))
        .withColumns(
            {
                f"posterior_{positives}": accuracy.posterior("prior", positives)
                for positives in (1, 2)
            }
        )
    )


def observed_vs_expected(
    matrix: DataFrame,
    prior: Column,
    accuracy: DiagnosticAccuracy,
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each `confusion_matrix` row into four ``metric`` rows with ``observed``, ``expected`` and their ``gap``."""
    expected_metrics = {
        "sensitivity": F.lit(accuracy.sensitivity),
        "false_positive_rate": F.lit(accuracy.false_positive_rate),
        "positive_rate": total_probability(
            prior, accuracy.sensitivity, accuracy.false_positive_rate
        ),
        "precision": accuracy.posterior(prior, 1),
    }
    metrics = [
        F.struct(
            F.lit(name).alias("metric"),
            F.expr(_RATIOS[name][0]).alias("numerator"),
            F.expr(_RATIOS[name][1]).alias("denominator"),
            expected.alias("expected"),
        )
        for name, expected in expected_metrics.items()
    ]
    observed = safe_divide("numerator", "denominator")
    return matrix.select(*by, F.inline(F.array(*metrics))).select(
        *by,
        "metric",
        "numerator",
        "denominator",
        observed.alias("observed"),
        "expected",
        F.abs(observed - F.col("expected")).alias("gap"),
    )
