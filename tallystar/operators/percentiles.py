"""Percentiles and percentile-based operators. All functions ignore null, NaN and infinite values."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import clamp, is_finite
from tallystar.operators.grids import logspace_point
from tallystar.operators.joins import join_group_aggregates, measured
from tallystar.operators.ordered import with_row_number
from tallystar.operators.ranges import RANGE_COL, RangePartitioner
from tallystar.operators.ranks import MEDIAN, Percentile, rank_values, summarize_ranks
from tallystar.sources.scratch import condensed, materialize

# Comparing against a percentile is equivalent to comparing against the nearest observed value on the appropriate side.
_COMPARISONS = {
    "<": (operator.lt, Percentile.upper),
    "<=": (operator.le, Percentile.lower),
    ">": (operator.gt, Percentile.lower),
    ">=": (operator.ge, Percentile.upper),
}


def percentiles(
    df: DataFrame, value: str, percents: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact, linearly interpolated percentiles: one row per group and ``percent``, with ``n`` and ``value``."""
    ranked = rank_values(df, value, by, near=[percent / 100 for percent in percents])
    percentile_structs = [
        F.struct(
            F.lit(percent).alias("percent"),
            Percentile(percent / 100).value().alias("value"),
        )
        for percent in percents
    ]
    aggregated = summarize_ranks(ranked, by, _levels=F.array(*percentile_structs))
    return aggregated.select(*by, "n", F.inline("_levels")).select(
        *by, "percent", "n", "value"
    )


def approx_percentiles(
    df: DataFrame,
    value: str,
    percents: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `percentiles` in one pass with a mergeable sketch. Each ``estimate`` is within `rank_error`."""
    # Leave a safety margin: merging many partial sketches can slightly exceed the sketch's error bound.
    accuracy = math.ceil(4 / rank_error)
    estimates = F.percentile_approx(
        F.col(value).cast("double"), [percent / 100 for percent in percents], accuracy
    )
    percentile_structs = F.arrays_zip(
        F.lit(list(percents)).alias("percent"), estimates.alias("estimate")
    )
    aggregated = (
        df.where(is_finite(value))
        .groupBy(*by)
        .agg(F.count("*").alias("n"), percentile_structs.alias("_levels"))
    )
    return aggregated.select(*by, "n", F.inline("_levels")).select(
        *by, "percent", "n", "estimate"
    )


def medians(
    df: DataFrame, value: str, by: Sequence[str] = (), output_col: str = "median"
) -> DataFrame:
    """Return the exact median of each group."""
    return summarize_ranks(
        rank_values(df, value, by, near=[0.5]), by, **{output_col: MEDIAN.value()}
    ).drop("n")


def filter_by_percentile(
    df: DataFrame, value: str, comparison: str, q: float, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose value is ``<``, ``<=``, ``>`` or ``>=`` their group's percentile at level `q`."""
    compare, get_bound = _COMPARISONS[comparison]
    bounds = summarize_ranks(
        rank_values(df, value, by, near=[q]), by, _limit=get_bound(Percentile(q))
    )
    joined = join_group_aggregates(
        df.where(is_finite(value)), measured(bounds.drop("n")), by
    )
    return joined.where(compare(F.col(value), F.col("_limit"))).drop("_limit")


def select_tail_cohorts(
    df: DataFrame,
    value: str,
    tail_fraction: float,
    labels: tuple[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows in the bottom and top `tail_fraction` of each group, with their ``cohort`` and ``threshold``.

    Thresholds are inclusive, so a row can appear in both cohorts.
    """
    low = Percentile(tail_fraction)
    high = Percentile(1 - tail_fraction)
    bounds = summarize_ranks(
        rank_values(df, value, by, near=[tail_fraction, 1 - tail_fraction]),
        by,
        _cohorts=F.array(
            F.struct(
                F.lit(labels[0]).alias("cohort"),
                low.value().alias("threshold"),
                low.lower().alias("_limit"),
            ),
            F.struct(
                F.lit(labels[1]).alias("cohort"),
                high.value().alias("threshold"),
                high.upper().alias("_limit"),
            ),
        ),
    )
    joined = join_group_aggregates(
        df.where(is_finite(value)), measured(bounds.drop("n")), by
    ).select(*df.columns, F.inline("_cohorts"))
    in_cohort = F.when(
        F.col("cohort") == labels[0], F.col(value) <= F.col("_limit")
    ).otherwise(F.col(value) >= F.col("_limit"))
    return joined.where(in_cohort).drop("_limit")


def winsorize(
    df: DataFrame,
    value: str,
    output_col: str,
    low: float,
    high: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the value clipped to its group's percentiles at levels `low` and `high`."""
    ranked = rank_values(df, value, by, near=[low, high])
    bounds = summarize_ranks(
        ranked, by, _low=Percentile(low).value(), _high=Percentile(high).value()
    )
    joined = join_group_aggregates(
        df.where(is_finite(value)), measured(bounds.drop("n")), by
    )
    return joined.select(
        *df.columns, clamp(value, F.col("_low"), F.col("_high")).alias(output_col)
    )


def compute_box_plot_stats(
    df: DataFrame, value: str, by: Sequence[str] = (), reach: float = 0.05
) -> DataFrame:
    """Return the quartiles, whiskers and outlier count of each group.

    A whisker ends at the most extreme value within the percentiles `reach` and ``1 - reach``, but never inside the
    box. No value lies between such a percentile and its whisker, so outliers can be counted by rank.
    """
    low = Percentile(reach)
    high = Percentile(1 - reach)
    q1 = Percentile(0.25).value()
    q3 = Percentile(0.75).value()
    count_below_low = F.min(F.when(low.reached(), F.col("below")))
    count_up_to_high = F.max(F.when(~high.exceeded(), F.col("below") + F.col("copies")))
    return summarize_ranks(
        rank_values(df, value, by, near=[reach, 0.25, 0.5, 0.75, 1 - reach]),
        by,
        whisker_low=F.least(low.upper(), q1),
        q1=q1,
        median=MEDIAN.value(),
        q3=q3,
        whisker_high=F.greatest(high.lower(), q3),
        outliers=count_below_low + F.max("n") - count_up_to_high,
    )


@condensed
def checkpoint_medians(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    points: int = 200,
) -> DataFrame:
    """Return the exact ``median`` of each group's first ``k`` values, for up to `points` log-spaced values of k.

    The prefixes overlap, so sorting each one would process every row many times. Instead, the rows of a large group
    are counted by value range and by the first checkpoint to include them, which locates each median's range.
    Each such range, or an entire small group, is then shuffled and sorted once for all of its checkpoints.
    """
    values_df = materialize(_assign_first_checkpoint(df, value, order, by, points))
    partitioner = replace(
        RangePartitioner.plan(values_df, ["value"], by, fine=True), isolated_cuts=True
    )
    counts = (
        partitioner.cut_groups(values_df)
        .groupBy(*by, "_size", RANGE_COL, "_entry")
        .count()
    )
    median_ranges = materialize(_locate_median_ranges(counts, by, points))

    # A boundary range holds a single, possibly very frequent, value, so its rows do not need to be collected.
    non_boundary_value = F.when(F.col(RANGE_COL) % 2 == 0, F.struct("value", "_entry"))
    sorted_ranges = (
        partitioner.annotate(
            partitioner.label(values_df),
            median_ranges.selectExpr(*by, RANGE_COL, "size(_middles) > 0 AS _wanted"),
        )
        .where("_wanted IS NOT FALSE")
        .groupBy(*by, RANGE_COL, "_size")
        .agg(
            F.sort_array(F.collect_list(non_boundary_value)).alias("_sorted"),
            F.min("value").alias("_least"),
        )
    )

    def build_unsplit_checkpoint(point: Column) -> Column:
        n = logspace_point(point, F.col("_size"), points)
        return F.struct(
            point.alias("_point"),
            n.alias("n"),
            F.lit(0).alias("_before"),
            n.alias("_here"),
        )

    def get_middle_values(checkpoint: Column) -> Column:
        """Return whichever of the checkpoint's one or two middle values fall in this range."""
        first_index = F.greatest(
            F.shiftright(checkpoint["n"] - 1, 1) - checkpoint["_before"], F.lit(0)
        )
        last_index = F.least(
            F.shiftright(checkpoint["n"], 1) - checkpoint["_before"],
            checkpoint["_here"] - 1,
        )
        prefix = F.filter("_sorted", lambda row: row["_entry"] <= checkpoint["_point"])
        middle_slice = F.slice(
            prefix,
            (first_index + 1).cast("int"),
            (last_index - first_index + 1).cast("int"),
        )["value"]
        values = F.when(F.col(RANGE_COL) % 2 == 0, middle_slice).otherwise(
            F.array("_least")
        )
        return F.struct(
            checkpoint["n"].alias("k"), values.cast("array<double>").alias("_values")
        )

    distinct_points = F.filter(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda point: _is_distinct_checkpoint(point, points),
    )
    checkpoints = F.coalesce(
        "_middles", F.transform(distinct_points, build_unsplit_checkpoint)
    )
    lower = F.min(F.array_min("_values"))
    upper = F.max(F.array_max("_values"))
    return (
        join_group_aggregates(sorted_ranges, median_ranges, [*by, RANGE_COL], "left")
        .select(*by, F.inline(F.transform(checkpoints, get_middle_values)))
        .groupBy(*by, "k")
        .agg((lower + (upper - lower) / 2).alias("median"))
    )


def _assign_first_checkpoint(
    df: DataFrame, value: str, order: Sequence[str], by: Sequence[str], points: int
) -> DataFrame:
    """Return each value with its group's ``_size`` and ``_entry``, the index of the first checkpoint to include it."""
    finite_df = df.where(is_finite(value)).select(
        *by, *order, F.col(value).alias("value")
    )
    position = F.col("_position")
    size = F.col("_size")
    # Inverting the log spacing can be off by one due to rounding, so also check the adjacent indices.
    estimate = F.zeroifnull(
        F.ceil(F.try_divide(F.ln(position), F.ln(size)) * (points - 1))
    )
    candidates = [
        F.greatest(F.col("_estimate") + offset, F.lit(0)) for offset in (-1, 0, 1)
    ]
    first_checkpoint = F.coalesce(
        *[
            F.when(logspace_point(index, size, points) >= position, index)
            for index in candidates
        ]
    )
    numbered = with_row_number(
        finite_df, "_position", order, by, size="_size"
    ).withColumn("_estimate", estimate)
    return numbered.select(*by, "value", "_size", first_checkpoint.alias("_entry"))


def _locate_median_ranges(
    counts: DataFrame, by: Sequence[str], points: int
) -> DataFrame:
    """Return one row per range, with ``_middles`` listing the checkpoints whose median falls in that range.

    Each has an index ``_point`` and ``n`` values, with ``_before`` of them in earlier ranges and ``_here`` in this one.
    """
    checkpoint_window = Window.partitionBy(*by, RANGE_COL).orderBy("_entry")
    preceding_window = (
        Window.partitionBy(*by, "_point")
        .orderBy(RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    contains_median = F.expr(
        f"_before <= {MEDIAN.ceiling_sql} AND {MEDIAN.floor_sql} < _before + _here"
    )
    is_required = contains_median & _is_distinct_checkpoint(F.col("_point"), points)
    return (
        counts.withColumns(
            {
                "_here": F.sum("count").over(checkpoint_window),
                "_until": F.lead("_entry", 1, points).over(checkpoint_window) - 1,
            }
        )
        .withColumn("_point", F.explode(F.sequence("_entry", "_until")))
        .withColumn("n", logspace_point(F.col("_point"), F.col("_size"), points))
        .withColumn("_before", F.zeroifnull(F.sum("_here").over(preceding_window)))
        .groupBy(*by, RANGE_COL)
        .agg(
            F.collect_list(
                F.when(is_required, F.struct("_point", "n", "_before", "_here"))
            ).alias("_middles")
        )
    )


def _is_distinct_checkpoint(point: Column, points: int) -> Column:
    """Check that `point` is the first with its prefix length, since early points can truncate to the same length."""
    return (point == 0) | (
        logspace_point(point, F.col("_size"), points)
        > logspace_point(point - 1, F.col("_size"), points)
    )
