"""Least-squares regression and Pearson correlation, computed on rows where all input columns are finite."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import (
    clamp,
    is_finite,
    population_variance,
    safe_divide,
)
from tallystar.operators.grids import explode_range


def fit_linear_regression(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress `y` on `x` per group, returning ``n``, ``slope``, ``intercept`` and ``pearson_r``.

    The slope and intercept are null if `x` is constant. The correlation is null if either column is constant.
    """
    fit_columns = _regression_columns(_spread(x), _spread(y), F.covar_pop(x, y))
    return (
        _filter_finite_rows(df, [x, y], by)
        .groupBy(*by)
        .agg(F.count("*").alias("n"), *fit_columns)
        .where("n > 0")
    )


def compute_correlation(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    return fit_linear_regression(df, x, y, by).drop("slope", "intercept")


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Regress ``column_b`` on ``column_a`` for every ordered pair of `columns`, in a single pass.

    Each pair gets the same statistics as in `fit_linear_regression`.
    """
    num_columns = len(columns)
    covariances = {
        (a, b): F.covar_pop(a, b) for a, b in product(columns, columns) if a <= b
    }
    stats_df = (
        _filter_finite_rows(df, columns, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.array(
                *[_spread(name).withField("name", F.lit(name)) for name in columns]
            ).alias("_spreads"),
            F.array(
                *[
                    covariances[min(pair), max(pair)]
                    for pair in product(columns, columns)
                ]
            ).alias("_covariances"),
        )
        .where("n > 0")
    )
    a = F.expr(f"_spreads[int(_cell DIV {num_columns})]")
    b = F.expr(f"_spreads[_cell % {num_columns}]")
    return explode_range(stats_df, "_cell", 0, num_columns * num_columns - 1).select(
        *by,
        a["name"].alias("column_a"),
        b["name"].alias("column_b"),
        "n",
        *_regression_columns(a, b, F.expr("_covariances[_cell]")),
    )


def _filter_finite_rows(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    numeric_df = df.select(
        *by, *[F.col(name).cast("double").alias(name) for name in columns]
    )
    return numeric_df.where(reduce(and_, map(is_finite, columns)))


def _spread(col_name: str) -> Column:
    return F.struct(
        F.avg(col_name).alias("mean"), population_variance(col_name).alias("variance")
    )


def _regression_columns(
    x_stats: Column, y_stats: Column, covariance: Column
) -> list[Column]:
    slope = safe_divide(covariance, x_stats["variance"])
    pearson_r = safe_divide(
        covariance, F.sqrt(x_stats["variance"]) * F.sqrt(y_stats["variance"])
    )
    return [
        slope.alias("slope"),
        (y_stats["mean"] - slope * x_stats["mean"]).alias("intercept"),
        clamp(pearson_r, -1.0, 1.0).alias("pearson_r"),
    ]
