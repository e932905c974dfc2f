"""Pareto distribution fitting for the upper tail (values strictly above a percentile), with location fixed at 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import safe_divide
from tallystar.operators.grids import linspace_point
from tallystar.operators.inequality import filter_finite_non_negative
from tallystar.operators.joins import join_group_aggregates, measured
from tallystar.operators.ranges import add_threshold_count
from tallystar.operators.ranks import Percentile, rank_values, summarize_ranks


def fit_pareto_tail(
    df: DataFrame, value: str, q: float = 0.8, by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum-likelihood ``scale`` and ``alpha`` of each group's tail, with its threshold and size.

    The scale is the smallest tail value. Alpha is null unless the tail has at least two distinct values.
    """
    tail_n = F.expr("count_if(_x >= scale)")
    return (
        _with_tail_bounds(df, value, q, by)
        .groupBy(*by, "n", "threshold", "scale")
        .agg(
            tail_n.alias("tail_n"),
            safe_divide(
                tail_n, F.expr("sum(ln(_x / scale)) FILTER (WHERE _x >= scale)")
            ).alias("alpha"),
        )
        .select(
            *by,
            "n",
            "threshold",
            "tail_n",
            safe_divide("tail_n", "n").alias("tail_fraction"),
            "scale",
            "alpha",
        )
    )


def pareto_survival_curve(
    df: DataFrame, value: str, q: float = 0.8, by: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Return the observed and fitted survival functions at `points` levels from the threshold to the maximum.

    ``fitted_survival`` is relative to the tail. ``fitted_overall`` rescales it to the whole group, like
    ``observed_survival``. Groups that `fit_pareto_tail` cannot fit are omitted.
    """
    last_point = points - 1
    tail_df = _with_tail_bounds(df, value, q, by).where(
        "_x >= scale AND scale < largest"
    )
    above_level_sql = f"{{i}} < {last_point} AND _x > threshold + {{i}} * ((largest - threshold) / {last_point})"
    histogram = (
        add_threshold_count(tail_df, "_passed", last_point, above_level_sql)
        .groupBy(*by, "n", "threshold", "scale", "largest", "_passed")
        .agg(F.count("*").alias("_count"), F.expr("sum(ln(_x / scale)) AS _logs"))
    )

    descending_window = Window.partitionBy(*by).orderBy(F.desc("_passed"))
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    highest_point = F.when(
        F.row_number().over(descending_window) == 1, last_point
    ).otherwise(F.col("_passed"))
    curve = histogram.withColumns(
        {
            "_points": F.sequence(
                F.lead("_passed", 1, -1).over(descending_window) + 1, highest_point
            ),
            "_above": F.sum("_count").over(descending_window),
            "_tail_n": F.sum("_count").over(full_window),
            "_alpha": safe_divide(
                F.sum("_count").over(full_window), F.sum("_logs").over(full_window)
            ),
        }
    ).withColumn("point_no", F.explode("_points"))

    level = linspace_point(
        F.col("point_no"), F.col("threshold"), F.col("largest"), points
    )
    fitted = F.when(level <= F.col("scale"), 1.0).otherwise(
        F.pow(F.col("scale") / level, "_alpha")
    )
    return curve.select(
        *by,
        "point_no",
        level.alias("level"),
        F.expr("IF(point_no <= _passed, _above, 0) / n AS observed_survival"),
        fitted.alias("fitted_survival"),
        (fitted * F.expr("_tail_n / n")).alias("fitted_overall"),
    )


def _with_tail_bounds(
    df: DataFrame, value: str, q: float, by: Sequence[str]
) -> DataFrame:
    """Return each value as ``_x``, joined with its group's size, threshold, and minimum and maximum tail values."""
    values = filter_finite_non_negative(df, value).select(
        *by, F.col(value).cast("double").alias("_x")
    )
    tail_percentile = Percentile(q)
    bounds = summarize_ranks(
        rank_values(values, "_x", by, near=[q, 1]),
        by,
        threshold=tail_percentile.value(),
        scale=F.min(F.when(tail_percentile.exceeded(), F.col("value"))),
        largest=F.max("value"),
    )
    return join_group_aggregates(values, measured(bounds), by)
