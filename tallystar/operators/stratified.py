"""Success rates for groups whose trials are unevenly distributed over a few strata, such as seasons or categories.

Call `aggregate_rate_cells` first. It leaves one row per group and stratum regardless of the raw row count,
so the window partitions in this module stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, compare_fractions, safe_divide
from tallystar.operators.joins import measured, with_group_aggregates


def aggregate_rate_cells(
    df: DataFrame, keys: Sequence[str], successes: ColumnOrName, trials: ColumnOrName
) -> DataFrame:
    """Sum ``successes`` and ``trials`` by `keys`, dropping groups with no trials."""
    totals_df = df.groupBy(*keys).agg(
        F.sum(successes).alias("successes"), F.sum(trials).alias("trials")
    )
    return totals_df.where("trials > 0")


def compute_pooled_rates(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``pooled_rate`` and ``equal_weight_rate``, the unweighted mean of its stratum rates."""
    return cells_df.groupBy(*group_cols).agg(*_pooled_rate_aggregates())


def add_stratum_weights(
    df: DataFrame, amount: str, group_cols: Sequence[str], stratum: str
) -> DataFrame:
    """Add ``weight``, each stratum's share of its group's total, and ``start_offset``, the sum of preceding weights."""
    window = Window.partitionBy(*group_cols).orderBy(stratum)
    total = F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_total = F.zeroifnull(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return df.withColumns(
        {
            "weight": safe_divide(amount, total),
            "start_offset": safe_divide(preceding_total, total),
        }
    )


def decompose_pooled_rates(
    cells_df: DataFrame, group_cols: Sequence[str], stratum: str
) -> DataFrame:
    """Add each cell's ``rate``, ``weight``, ``start_offset`` and ``contribution`` to the group's pooled rate."""
    weighted_df = add_stratum_weights(
        cells_df.withColumn("rate", safe_divide("successes", "trials")),
        "trials",
        group_cols,
        stratum,
    )
    return weighted_df.withColumn("contribution", F.expr("weight * rate"))


def compute_mix_adjusted_rates(
    cells_df: DataFrame, group_cols: Sequence[str], stratum: str
) -> DataFrame:
    """Extend the output of `compute_pooled_rates` with ``expected_rate`` and the pooled-to-expected ``rate_ratio``.

    The expected rate applies the overall rate of each stratum to the group's own mix of trials.
    """
    benchmarked_df = with_group_aggregates(
        measured(cells_df),
        [stratum],
        _usual=safe_divide(F.sum("successes"), F.sum("trials")),
    )
    expected_rate = F.expr("sum(trials * _usual) / sum(trials) AS expected_rate")
    rates_df = benchmarked_df.groupBy(*group_cols).agg(
        *_pooled_rate_aggregates(), expected_rate
    )
    return rates_df.withColumn(
        "rate_ratio", safe_divide("pooled_rate", "expected_rate")
    )


def decompose_rate_change(
    cells_df: DataFrame, group_cols: Sequence[str], period: str, stratum: str
) -> DataFrame:
    """Decompose each group's period-over-period rate change into a ``rate_effect`` and a ``mix_effect``.

    Only ``strata`` present in both consecutive periods count, and at least two are required. ``reversal`` flags
    Simpson's paradox over time: every stratum's rate moves in one direction and the pooled rate in the other.
    """
    previous_cell = F.lag(F.struct(period, "successes", "trials")).over(
        Window.partitionBy(*group_cols, stratum).orderBy(period)
    )
    paired_df = cells_df.withColumn("_old", previous_cell).where(
        F.col("_old")[period] == F.col(period) - 1
    )
    direction = compare_fractions(
        "successes", "trials", "_old.successes", "_old.trials"
    )
    sums = [
        F.sum(name) for name in ("successes", "trials", "_old.successes", "_old.trials")
    ]
    current_rate = safe_divide(*sums[:2])
    previous_rate = safe_divide(*sums[2:])
    rate_at_previous_mix = F.expr(
        "sum(_old.trials * (successes / trials)) / sum(_old.trials)"
    )
    return (
        paired_df.groupBy(*group_cols, period)
        .agg(
            F.count("*").alias("strata"),
            previous_rate.alias("rate_before"),
            current_rate.alias("rate_now"),
            (rate_at_previous_mix - previous_rate).alias("rate_effect"),
            (current_rate - rate_at_previous_mix).alias("mix_effect"),
            (F.sum(direction) * compare_fractions(*sums) == -F.count("*")).alias(
                "reversal"
            ),
        )
        .where("strata > 1")
    )


def _pooled_rate_aggregates() -> list[Column]:
    return [
        F.count("*").alias("strata"),
        F.sum("successes").alias("successes"),
        F.sum("trials").alias("trials"),
        safe_divide(F.sum("successes"), F.sum("trials")).alias("pooled_rate"),
        F.avg(safe_divide("successes", "trials")).alias("equal_weight_rate"),
    ]
