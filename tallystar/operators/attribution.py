"""Root-cause attribution: the posterior probability that each source produced a given failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import safe_divide
from tallystar.operators.joins import measured, with_group_aggregates


def source_posteriors(
    sources: DataFrame,
    volume: str,
    rate: str,
    by: Sequence[str] = (),
    **extra_shares: str,
) -> DataFrame:
    """Add each source's ``share`` of the volume, the group's ``total_probability`` of failure and the ``posterior``.

    A source with a null rate gets a share but a null posterior. `extra_shares` maps output column names to additional
    input columns to express as a share of the group total.
    """
    expected_failures = F.col(volume) * F.col(rate)
    extra_totals = {f"_{name}": F.sum(amount) for name, amount in extra_shares.items()}
    with_totals = with_group_aggregates(
        sources,
        by,
        _volume=F.sum(volume),
        _expected=F.sum(expected_failures),
        **extra_totals,
    )
    return with_totals.select(
        *sources.columns,
        safe_divide(volume, "_volume").alias("share"),
        safe_divide("_expected", "_volume").alias("total_probability"),
        safe_divide(expected_failures, "_expected").alias("posterior"),
        *[
            safe_divide(amount, f"_{name}").alias(name)
            for name, amount in extra_shares.items()
        ],
    )


def observed_source_posteriors(
    items: DataFrame, source: str, failed: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `source_posteriors` from raw rows, with each source's ``items``, ``failures`` and ``failure_rate``."""
    counts = _count_failures(items, [*by, source], failed).withColumn(
        "failure_rate", safe_divide("failures", "items")
    )
    return source_posteriors(measured(counts), "items", "failure_rate", by)


def forecast_source_posteriors(
    items: DataFrame, source: str, period: str, failed: Column
) -> DataFrame:
    """Compute `source_posteriors` per period from the ``prior_rate`` over all earlier periods.

    The ``observed`` column holds each source's actual share of the period's failures, for comparison.
    """
    history_window = (
        Window.partitionBy(source)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rate = safe_divide(
        F.sum("failures").over(history_window), F.sum("items").over(history_window)
    )
    counts = _count_failures(items, [period, source], failed).withColumn(
        "prior_rate", prior_rate
    )
    return source_posteriors(
        measured(counts), "items", "prior_rate", [period], observed="failures"
    )


def _count_failures(items: DataFrame, keys: Sequence[str], failed: Column) -> DataFrame:
    return items.groupBy(*keys).agg(
        F.count("*").alias("items"), F.count_if(failed).alias("failures")
    )
