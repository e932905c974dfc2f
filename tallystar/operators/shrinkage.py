"""Empirical Bayes shrinkage: fit a beta prior to all rows and use it to stabilise rates based on few trials."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from numpy.polynomial import Chebyshev
from numpy.polynomial.chebyshev import chebpts1
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.special import log_gamma_ratio
from tallystar.sources.scratch import materialize

# Interpolation error decays geometrically with the nodes per curve and is close to rounding error at this count.
_NUM_CHEBYSHEV_NODES = 80


def shrink_rates(
    df: DataFrame,
    successes: str,
    trials: str,
    shape_bounds: tuple[float, float] = (0.01, 10_000.0),
) -> DataFrame:
    """Add the fitted ``prior_a`` and ``prior_b``, and each row's posterior mean as ``shrunk_rate``."""
    materialized_df = materialize(df)
    a, b = fit_beta_prior(materialized_df, successes, trials, shape_bounds)
    posterior_mean = (F.col(successes) + a) / (F.col(trials) + (a + b))
    return materialized_df.withColumns(
        {"prior_a": F.lit(a), "prior_b": F.lit(b), "shrunk_rate": posterior_mean}
    )


def fit_beta_prior(
    df: DataFrame, successes: str, trials: str, shape_bounds: tuple[float, float]
) -> tuple[float, float]:
    """Return the shape parameters within `shape_bounds` that maximise the beta-binomial likelihood.

    The mean log-likelihood is S(a) + F(b) - T(a + b), where each term is a smooth function of one parameter,
    aggregated over the success, failure or trial counts. Spark evaluates the three curves at fixed nodes in a
    single pass over `df`. The search then runs on their interpolants, whose size does not depend on the data.
    """
    low, high = shape_bounds
    counts = [F.col(successes), F.col(trials) - F.col(successes), F.col(trials)]
    success_curve, failure_curve, trial_curve = _fit_log_likelihood_curves(
        df.select(F.array(*counts).alias("counts")), low, 2 * high
    )

    def optimize_log_odds(concentration: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def log_likelihood(log_odds: np.ndarray) -> np.ndarray:
            log_a = np.log(concentration) - np.logaddexp(0, -log_odds)
            return success_curve(log_a) + failure_curve(log_a - log_odds)

        min_shape = np.maximum(low, concentration - high)
        max_log_odds = np.log((concentration - min_shape) / min_shape)
        log_odds = _grid_search_argmax(
            log_likelihood, -max_log_odds, max_log_odds, points=9
        )
        return log_odds, log_likelihood(log_odds) - trial_curve(np.log(concentration))

    concentration = np.exp(
        _grid_search_argmax(
            lambda log_conc: optimize_log_odds(np.exp(log_conc))[1],
            np.log(2 * low),
            np.log(2 * high),
            points=129,
        )
    )
    a = float(concentration / (1 + np.exp(-optimize_log_odds(concentration)[0])))
    return min(max(a, low), high), min(max(float(concentration) - a, low), high)


def _fit_log_likelihood_curves(
    df: DataFrame, low: float, high: float
) -> list[Chebyshev]:
    """Interpolate the mean of ``ln(gamma(c + s) / gamma(s))`` over ``ln(s)`` for each of the three ``counts`` c.

    Each curve is defined only up to an additive constant, which does not affect the argmax.
    """
    domain = (math.log(low), math.log(high))
    nodes = np.interp(chebpts1(_NUM_CHEBYSHEV_NODES), (-1, 1), domain)
    shapes = np.exp(nodes).tolist()
    # Sum as decimals so that the fit is deterministic regardless of row order.
    term = F.when(
        F.col("c") > 0, log_gamma_ratio(F.col("c"), F.col("shape")) * F.col("count")
    )
    node_stats_df = (
        df.select(F.posexplode("counts").alias("curve", "c"))
        .groupBy("curve", "c")
        .count()
        .select(
            "*",
            F.posexplode(F.from_json(F.lit(str(shapes)), "array<double>")).alias(
                "node", "shape"
            ),
        )
        .groupBy("curve", "node")
        .agg(
            (
                F.zeroifnull(F.sum(term.cast("decimal(38,12)"))).cast("double")
                / F.sum("count")
            ).alias("mean"),
            F.expr("sum(IF(c > 0, count, 0)) / sum(count) AS positive"),
        )
    )
    node_values = np.zeros((3, _NUM_CHEBYSHEV_NODES))
    for row in node_stats_df.collect():
        node_values[row.curve, row.node] = row.mean - row.positive * math.lgamma(
            shapes[row.node]
        )
    return [
        Chebyshev.fit(nodes, curve, _NUM_CHEBYSHEV_NODES - 1, domain)
        for curve in node_values
    ]


def _grid_search_argmax(
    objective: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
    points: int,
) -> np.ndarray:
    """Find the argmax on many intervals at once by iteratively refining a uniform grid of size `points`."""
    while True:
        grid = np.linspace(low, high, points)
        best = np.take_along_axis(
            grid, np.argmax(objective(grid), axis=0, keepdims=True), axis=0
        )[0]
        step = (high - low) / (points - 1)
        if np.max(step) < 1e-6:
            return best
        low = np.maximum(low, best - step)
        high = np.minimum(high, best + step)
