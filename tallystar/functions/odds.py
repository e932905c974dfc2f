"""Bayesian updates in log-odds space, which avoids underflow when combining many observations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column


def logistic(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))


def log_probability(probability: ColumnOrName | float) -> Column:
    """Return the natural log of a probability. Zero maps to negative infinity, where Spark would return null."""
    if isinstance(probability, (int, float)):
        return F.lit(math.log(probability) if probability else -math.inf)
    probability = column(probability)
    return F.when(probability == 0, -math.inf).otherwise(F.ln(probability))


def evidence(
    count: ColumnOrName,
    p_if_true: ColumnOrName | float,
    p_if_false: ColumnOrName | float,
) -> Column:
    """Return the log-likelihood ratio of `count` occurrences of an event, given its probability per hypothesis."""
    count = column(count)
    return F.when(count == 0, 0.0).otherwise(
        count * (log_probability(p_if_true) - log_probability(p_if_false))
    )


def posterior(prior: ColumnOrName, shift: ColumnOrName) -> Column:
    """Return the posterior probability after adding `shift` to the prior log-odds.

    Returns exactly the prior if `shift` is zero, and null if the evidence rules out both hypotheses.
    """
    prior, shift = column(prior), column(shift)
    updated = logistic(log_probability(prior) - log_probability(1.0 - prior) + shift)
    return F.when(shift == 0, prior).otherwise(F.nanvl(updated, F.lit(None)))


def total_probability(
    prior: ColumnOrName, p_if_true: Column | float, p_if_false: Column | float
) -> Column:
    """Return the marginal probability of an observation over both hypotheses."""
    prior = column(prior)
    return prior * p_if_true + (1.0 - prior) * p_if_false
