"""Brute-force reference implementations of the statistics, suitable for small inputs only."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np


def gini(values) -> float:
    x = np.sort(np.array(values, dtype=float))
    n = len(x)
    return 2 * (np.arange(1, n + 1) @ x) / (n * x.sum()) - (n + 1) / n


def cauchy_fit(x: np.ndarray) -> tuple[float, float, float]:
    """Fit a Cauchy distribution by iterative reweighting and return its location, FWHM and mean log-likelihood."""
    location, scale = np.median(x), np.ptp(x)
    while True:
        weights = 2 / (1 + ((x - location) / scale) ** 2)
        shift = np.average(x - location, weights=weights)
        new_scale = math.sqrt(np.average((x - location - shift) ** 2, weights=weights))
        if max(abs(shift), abs(new_scale - scale)) < 1e-11 * scale:
            return (
                location,
                2 * scale,
                np.mean(np.log(scale / (math.pi * (scale**2 + (x - location) ** 2)))),
            )
        location, scale = location + shift, new_scale


def two_class_fit(
    entities: list[tuple],
    priors: dict,
    rate_if_true: Decimal,
    rate_if_false: Decimal,
    iterations: int,
):
    """Run expectation-maximisation over (segment, hits, misses) tuples, using Decimal to avoid underflow."""

    def likelihood(probability: Decimal, hits: int, misses: int) -> Decimal:
        return (probability**hits if hits else 1) * (
            (1 - probability) ** misses if misses else 1
        )

    def estimate_hit_rate(weights: list[Decimal], previous_rate: Decimal) -> Decimal:
        trials = sum(
            w * (hits + misses) for w, (_, hits, misses) in zip(weights, entities)
        )
        return (
            sum(w * hits for w, (_, hits, _) in zip(weights, entities)) / trials
            if trials
            else previous_rate
        )

    for _ in range(iterations):
        weights = []
        for segment, *counts in entities:
            joint_true = priors[segment] * likelihood(rate_if_true, *counts)
            weights.append(
                joint_true
                / (
                    joint_true
                    + (1 - priors[segment]) * likelihood(rate_if_false, *counts)
                )
            )
        weights_by_segment = {
            name: [w for w, entity in zip(weights, entities) if entity[0] == name]
            for name in priors
        }
        priors = {
            name: sum(segment_weights) / len(segment_weights)
            for name, segment_weights in weights_by_segment.items()
        }
        rate_if_true = estimate_hit_rate(weights, rate_if_true)
        rate_if_false = estimate_hit_rate([1 - w for w in weights], rate_if_false)
    return priors, rate_if_true, rate_if_false


def beta_prior_likelihood_gap(
    records: list[tuple[int, int]], a: float, b: float
) -> float:
    """Return the best mean log-likelihood from a global and a local grid search, minus the value at (a, b)."""
    record_counts = Counter(records)

    def log_beta(x: float, y: float) -> float:
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    def mean_log_likelihood(x: float, y: float) -> float:
        total = sum(
            count * log_beta(hits + x, trials - hits + y)
            for (hits, trials), count in record_counts.items()
        )
        return total / len(records) - log_beta(x, y)

    global_grid = [
        (x, y)
        for x in np.geomspace(0.01, 10_000, 40)
        for y in np.geomspace(0.01, 10_000, 40)
    ]
    local_grid = [
        (a * scale * ratio, b * scale)
        for scale in np.geomspace(0.5, 2, 15)
        for ratio in np.geomspace(0.97, 1.03, 9)
    ]
    return max(
        mean_log_likelihood(*np.clip(shapes, 0.01, 10_000))
        for shapes in global_grid + local_grid
    ) - mean_log_likelihood(a, b)
