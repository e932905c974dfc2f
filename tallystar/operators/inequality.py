"""Inequality metrics: Gini coefficients, Lorenz curves and top shares.

These metrics are defined for finite, non-negative values; other rows are filtered out. Shares are null when the
total is zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import clamp, safe_divide
from tallystar.operators.groups import null_safe_join
from tallystar.operators.ordered import (
    with_running_sums,
    ntile_for_position,
    ntile_start,
)
from tallystar.operators.ranks import MEDIAN, Percentile, rank_values, summarize_ranks


def filter_finite_non_negative(df: DataFrame, value: str) -> DataFrame:
    return df.where((F.col(value) >= 0) & (F.col(value) < math.inf))


def gini(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` and the exact ``gini`` coefficient per group, without small-sample correction."""
    return summarize_ranks(
        rank_values(filter_finite_non_negative(df, value), value, by), by, gini=_gini()
    )


def approx_gini(
    df: DataFrame, value: str, by: Sequence[str] = (), tolerance: float = 0.001
) -> DataFrame:
    """Return ``n``, ``total`` and ``gini_estimate`` per group and per rollup level (with null keys).

    Runs in a single pass without sorting the input. Values are aggregated into narrow logarithmic buckets, which
    loses only within-bucket inequality. For any distribution, the error is at most a quarter of a bucket's
    relative width.
    """
    bucket = F.floor(F.ln(value) / math.log1p(4 * tolerance)).alias("_band")
    buckets = (
        filter_finite_non_negative(df, value)
        .groupBy(*by, bucket)
        .agg(F.count("*").alias("copies"), F.sum(value).alias("total"))
    )
    grouping_sets = [[*by[:depth], "_band"] for depth in range(len(by) + 1)]
    rolled_up = buckets.groupingSets(grouping_sets, *by, "_band").agg(
        F.grouping_id().alias("_level"),
        F.sum("copies").alias("copies"),
        F.sum("total").alias("total"),
    )
    window = Window.partitionBy(*by, "_level").orderBy("_band")
    ranked = rolled_up.withColumns(
        {
            "value": safe_divide("total", "copies"),
            "below": F.sum("copies").over(window) - F.col("copies"),
            "n": F.sum("copies").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    estimates = summarize_ranks(
        ranked, [*by, "_level"], total=F.sum("total"), gini_estimate=_gini()
    )
    return estimates.drop("_level")


def lorenz_curve(
    df: DataFrame, value: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one point per row: its ascending rank ``i`` and cumulative ``population_share`` and ``value_share``.

    `key` identifies rows within a group and breaks ties, so many equal values can still be split across tasks.
    """
    cumulative = with_running_sums(
        filter_finite_non_negative(df, value).select(*by, value, key),
        {"i": F.lit(1), "held": value},
        [value, key],
        by,
        totals={"n": "i", "total": "held"},
    )
    population_share = F.expr("i / n")
    # Floating-point sums depend on summation order, so pin the last point and clamp to keep the curve in bounds.
    cumulative_value = F.when(F.col("i") == F.col("n"), F.col("total")).otherwise(
        F.col("held")
    )
    value_share = clamp(safe_divide(cumulative_value, "total"), high=population_share)
    return cumulative.select(
        *by,
        "i",
        population_share.alias("population_share"),
        value_share.alias("value_share"),
    )


def top_share_by_threshold(
    df: DataFrame, value: str, q: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_share`` of the ``top_n`` values at or above quantile `q`, including ties."""
    percentile = Percentile(q)
    return _with_top_share(
        df,
        value,
        by,
        q,
        F.when(percentile.reached(), F.col("copies")),
        threshold=percentile.value(),
    )


def top_share_by_rank(
    df: DataFrame, value: str, fraction: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_share`` of exactly the ``max(1, floor(fraction * n))`` largest values, down to ``cutoff``."""
    top_count = _copies_in_top(fraction)
    return _with_top_share(
        df,
        value,
        by,
        1 - fraction,
        top_count,
        cutoff=F.min(F.when(top_count > 0, F.col("value"))),
    )


def ntile_shares(
    df: DataFrame, value: str, num_tiles: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``members``, ``total`` and ``share_pct`` for each non-empty ntile (``slice``) of the sorted values."""
    start = F.col("below")
    end = F.expr("below + copies")
    n = F.col("n")
    tile = F.col("slice")
    overlap = F.least(end, ntile_start(tile + 1, n, num_tiles)) - F.greatest(
        start, ntile_start(tile, n, num_tiles)
    )
    return (
        rank_values(filter_finite_non_negative(df, value), value, by)
        .withColumn(
            "slice",
            F.explode(
                F.sequence(
                    ntile_for_position(start, n, num_tiles),
                    ntile_for_position(end - 1, n, num_tiles),
                )
            ),
        )
        .groupBy(*by, "slice")
        .agg(F.sum(overlap).alias("members"), _weighted_total(overlap).alias("total"))
        .withColumn(
            "share_pct",
            100 * safe_divide("total", F.sum("total").over(Window.partitionBy(*by))),
        )
    )


def inequality_summary(
    df: DataFrame, value: str, by: Sequence[str] = (), top_fraction: float = 0.01
) -> DataFrame:
    """Compute the main inequality metrics from a single ranking. Group panel data by period for a time series.

    The share of the `top_fraction` is reported both by threshold and by rank. The two differ on ties: when all
    values are equal, the threshold share is 1 and the rank share is `top_fraction`.
    """
    total = _weighted_total(F.col("copies"))
    mean = safe_divide(total, F.max("n"))
    median = MEDIAN.value()
    return summarize_ranks(
        rank_values(filter_finite_non_negative(df, value), value, by),
        by,
        total=total,
        gini=_gini(),
        mean=mean,
        median=median,
        mean_to_median=safe_divide(mean, median),
        top_share_by_threshold=safe_divide(
            _weighted_total(
                F.when(Percentile(1 - top_fraction).reached(), F.col("copies"))
            ),
            total,
        ),
        top_share_by_rank=safe_divide(
            _weighted_total(_copies_in_top(top_fraction)), total
        ),
    )


def _gini() -> Column:
    # Tied values occupy ranks below + 1 through below + copies, so their rank sum has a closed form.
    weighted_sum = F.expr("sum(double(value) * copies * (2 * below + copies - n))")
    return clamp(
        safe_divide(weighted_sum, F.expr("max(n) * sum(double(value) * copies)")),
        0.0,
        1.0,
    )


def _weighted_total(weight: Column) -> Column:
    return F.sum(F.col("value") * weight)


def _copies_in_top(fraction: float) -> Column:
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10**6).as_integer_ratio()
    )
    return clamp(
        F.expr(f"below + copies - n + greatest(1, n * {numerator} DIV {denominator})"),
        0,
        F.col("copies"),
    )


def _with_top_share(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    min_quantile: float,
    top_count: Column,
    **boundary_aggs: Column,
) -> DataFrame:
    """Compute the top share, ranking only values from `min_quantile` up and summing group totals separately."""
    valid_df = filter_finite_non_negative(df, value)
    ranked = rank_values(valid_df, value, by, near=[(min_quantile, 1)])
    top_stats = summarize_ranks(
        ranked,
        by,
        top_n=F.sum(top_count),
        **boundary_aggs,
        top_total=_weighted_total(top_count),
    )
    totals = valid_df.groupBy(*by).agg(F.sum(value).alias("_total"))
    return (
        null_safe_join(top_stats, totals, by)
        .withColumn("top_share", safe_divide("top_total", "_total"))
        .drop("_total")
    )
