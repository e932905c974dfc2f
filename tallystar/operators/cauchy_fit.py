"""Maximum-likelihood estimation of Cauchy location (peak) and width, for all groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import is_finite
from tallystar.operators.joins import join_group_aggregates
from tallystar.operators.ranks import MEDIAN, Percentile, rank_values, summarize_ranks
from tallystar.sources.scratch import materialize

# Below these thresholds, the gradient and curvature of the mean log-likelihood are floating-point noise.
_MIN_GRADIENT = 1e-14
_MIN_CURVATURE = 1e-13


def fit_cauchy(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    tolerance: float = 1e-5,
    max_iterations: int = 100,
) -> DataFrame:
    """Fit a Cauchy distribution per group, returning ``n``, ``peak``, ``full_width`` and ``mean_log_likelihood``.

    The median and interquartile range initialize the fit and standardize the values. Each iteration runs one
    aggregation, and a group stops iterating once it is within `tolerance` half widths of its maximum.
    If a single value makes up at least half of a group, there is no unique maximum and the three estimates are null.
    """
    values = df.select(*by, F.col(value).cast("double").alias("_x")).where(
        is_finite("_x")
    )
    initial_stats = materialize(
        summarize_ranks(
            rank_values(values, "_x", by, near=[0.25, 0.5, 0.75]),
            by,
            fittable=F.expr("2 * max(copies) < max(n)"),
            origin=MEDIAN.value(),
            unit=Percentile(0.75).upper() - Percentile(0.25).lower(),
        )
    )
    fits = initial_stats.where("NOT fittable").select(*by, "n")
    estimates = initial_stats.where("fittable").selectExpr(
        *by, "n", "origin", "unit", "0D AS centre", "0.5D AS half_width"
    )
    converged = (F.col("distance") <= tolerance) | (F.hypot("u", "v") <= _MIN_GRADIENT)
    for _ in range(max_iterations):
        steps = materialize(
            _compute_newton_steps(join_group_aggregates(values, estimates, by), by)
        )
        fits = fits.unionByName(
            _to_original_units(steps.where(converged), by), allowMissingColumns=True
        )
        estimates = _apply_damped_step(steps.where(~converged), by)
        if estimates.isEmpty():
            return fits
    raise ArithmeticError(
        f"the Cauchy fit did not settle within {max_iterations} iterations"
    )


def _compute_newton_steps(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Newton step from each group's current estimate, in units of half width.

    The log-likelihood is geodesically concave in (centre, half width) on the hyperbolic half-plane. Each value
    contributes a unit vector (u, v); the gradient is their mean, and the Hessian is built from their second moments.
    """
    return (
        df.withColumn("_z", F.expr("((_x - origin) / unit - centre) / half_width"))
        .withColumns(
            {
                "_u": F.expr("2 * _z / (1 + _z * _z)"),
                "_v": F.expr("1 - 2 / (1 + _z * _z)"),
            }
        )
        .groupBy(*by, "n", "origin", "unit", "centre", "half_width")
        .agg(
            F.expr("avg(_u) AS u"),
            F.expr("avg(_v) AS v"),
            F.expr(f"avg(_u * _u) + {_MIN_CURVATURE} AS uu"),
            F.expr(f"avg(_v * _v) + {_MIN_CURVATURE} AS vv"),
            F.expr("avg(_u * _v) AS uv"),
            F.expr("2 * avg(ln(hypot(1, _z))) AS falloff"),
        )
        .withColumns(
            {
                "sideways": F.expr("(uu * u + uv * v) / (uu * vv - uv * uv)"),
                "upward": F.expr("(uv * u + vv * v) / (uu * vv - uv * uv)"),
            }
        )
        .withColumn("distance", F.hypot("sideways", "upward"))
    )


def _apply_damped_step(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Step ``ln(1 + 2 * distance) / 2`` along the geodesic. This damping guarantees that the likelihood increases."""
    return (
        steps.withColumn("length", F.expr("log1p(2 * distance) / 2"))
        .withColumn(
            "stretched",
            F.expr(
                "half_width / (exp(-length) + (1 - upward / distance) * sinh(length))"
            ),
        )
        .selectExpr(
            *by,
            "n",
            "origin",
            "unit",
            "centre + stretched * sideways / distance * sinh(length) AS centre",
            "stretched AS half_width",
        )
    )


def _to_original_units(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    return steps.selectExpr(
        *by,
        "n",
        "origin + centre * unit AS peak",
        "2 * half_width * unit AS full_width",
        "-ln(pi() * half_width) - ln(unit) - falloff AS mean_log_likelihood",
    )
