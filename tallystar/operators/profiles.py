"""Descriptive statistics for a single column. Null, NaN and infinite values are ignored throughout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import (
    finite_or_null,
    is_finite,
    population_variance,
    safe_divide,
)
from tallystar.operators.groups import null_safe_join
from tallystar.operators.ordered import take_every_nth_row
from tallystar.operators.percentiles import medians

# A theta sketch with 2^14 entries is exact up to that cardinality and has a standard error of 0.8% beyond it.
_SKETCH_BITS = 14


def compute_moments(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``skipped`` row count, mean, population variance and standard deviation, min and max per group."""
    return _aggregate_profile(df, value, by, _moment_aggregates())


def compute_tail_mass(
    df: DataFrame, value: str, low: float, high: float, by: Sequence[str] = ()
) -> DataFrame:
    """Count how many of each group's ``n`` values fall inside and outside the open interval (`low`, `high`)."""
    return _aggregate_profile(df, value, by, _tail_aggregates(low, high))


def compute_heavy_tail_profile(
    df: DataFrame, value: str, low: float, high: float, by: Sequence[str] = ()
) -> DataFrame:
    """Combine `compute_moments`, `compute_tail_mass` and the median to show whether the mean is reliable."""
    profile = _aggregate_profile(
        df, value, by, _moment_aggregates() + _tail_aggregates(low, high)
    )
    return null_safe_join(profile, medians(df, value, by), by)


def compute_ecdf(
    df: DataFrame, value: str, key: str, by: Sequence[str] = (), step: int = 1
) -> DataFrame:
    """Return every `step`-th sorted value with its position ``i`` of ``n``, its ``ecdf`` and the complement ``ccdf``.

    `key` must be unique within a group. It breaks ties so that equal values get different positions.
    """
    points = take_every_nth_row(
        df.where(is_finite(value)).select(*by, value, key), step, [value, key], by
    )
    return points.select(
        *by, "i", "n", value, F.expr("i / n AS ecdf"), F.expr("(n - i) / n AS ccdf")
    )


def estimate_distinct_counts(
    df: DataFrame, value: str, by: Sequence[str], within: str
) -> DataFrame:
    """Return the exact number of ``rows`` and a distinct count ``estimate`` per group and `within` value.

    Each group also gets a subtotal row, with null in `within`, computed by merging the sketches rather than by
    a second scan. A theta sketch keeps the smallest hashes, so the result does not depend on row order.
    """
    sketches = df.groupBy(*by, within).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(value, _SKETCH_BITS).alias("_sketch"),
    )
    return sketches.groupingSets([[*by, within], list(by)], *by, within).agg(
        F.sum("rows").alias("rows"),
        F.theta_sketch_estimate(F.theta_union_agg("_sketch", _SKETCH_BITS)).alias(
            "estimate"
        ),
    )


def _aggregate_profile(
    df: DataFrame, value: str, by: Sequence[str], aggregates: list[Column]
) -> DataFrame:
    values = df.select(*by, finite_or_null(F.col(value).cast("double")).alias("_x"))
    return values.groupBy(*by).agg(F.count("_x").alias("n"), *aggregates).where("n > 0")


def _moment_aggregates() -> list[Column]:
    variance = population_variance("_x")
    return [
        F.count_if(F.isnull("_x")).alias("skipped"),
        F.avg("_x").alias("mean"),
        variance.alias("variance"),
        F.sqrt(variance).alias("std_dev"),
        F.min("_x").alias("minimum"),
        F.max("_x").alias("maximum"),
    ]


def _tail_aggregates(low: float, high: float) -> list[Column]:
    is_inside = (F.col("_x") > low) & (F.col("_x") < high)
    outside_count = F.count_if(~is_inside)
    return [
        F.count_if(is_inside).alias("n_inside"),
        outside_count.alias("n_outside"),
        safe_divide(outside_count, F.count("_x")).alias("outside_share"),
    ]
