"""Bayesian updating of each entity's belief in a hypothesis from a series of outcomes.

Each event has its entity's ``prior`` and an ``outcome``. A null outcome contributes no evidence, so it can be used to
include an entity that has no events yet. The belief (posterior probability) depends only on the outcome counts, so it
is recomputed from exact counts and never accumulates rounding error or gets stuck at 0 or 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column
from tallystar.functions.odds import evidence, posterior, total_probability
from tallystar.operators.grids import explode_range
from tallystar.operators.ordered import with_running_sums


@dataclass(frozen=True)
class Outcome:
    """An outcome type, counted in the column named by `tally`. A `label` of None matches all unlisted outcomes."""

    tally: str
    label: str | None
    if_true: float
    if_false: float


@dataclass(frozen=True)
class BeliefModel:
    outcomes: tuple[Outcome, ...]

    def indicators(self) -> dict[str, Column]:
        """Return a 0/1 indicator expression for each outcome type, keyed by count column name."""
        observed = F.col("outcome")
        labels = [
            outcome.label for outcome in self.outcomes if outcome.label is not None
        ]
        matches = {
            outcome.tally: (
                ~observed.isin(labels)
                if outcome.label is None
                else observed == outcome.label
            )
            for outcome in self.outcomes
        }
        return {
            name: F.when(observed.isNotNull() & match, 1).otherwise(0)
            for name, match in matches.items()
        }

    def tallies(self) -> list[Column]:
        """Return aggregate expressions that count each outcome type."""
        return [
            F.sum(indicator).alias(name)
            for name, indicator in self.indicators().items()
        ]

    def count(self) -> Column:
        """Return the sum of a row's outcome counts."""
        return reduce(add, [F.col(outcome.tally) for outcome in self.outcomes])

    def belief(self, one_more: Column | None = None) -> Column:
        """Return the posterior given a row's prior and outcome counts, adding 1 to the count named by `one_more`."""
        evidence_terms = []
        for outcome in self.outcomes:
            occurrences = F.col(outcome.tally)
            if one_more is not None:
                occurrences += (one_more == outcome.tally).cast("int")
            evidence_terms.append(
                evidence(occurrences, outcome.if_true, outcome.if_false)
            )
        return posterior("prior", reduce(add, evidence_terms))


def final_beliefs(
    events: DataFrame,
    model: BeliefModel,
    entity_keys: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each entity's prior, outcome counts, any `extra_aggs`, ``belief`` and ``belief_drop``.

    This is a single aggregation, so `events` may also be a streaming DataFrame.
    """
    counts = events.groupBy(*entity_keys, "prior").agg(*model.tallies(), *extra_aggs)
    return counts.withColumn("belief", model.belief()).withColumn(
        "belief_drop", F.expr("prior - belief")
    )


def belief_trajectory(
    events: DataFrame,
    model: BeliefModel,
    entity_keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the ``belief`` after each deduplicated outcome, numbered by ``step_no``, with the prior as step 0."""
    outcomes = events.where("outcome IS NOT NULL").select(
        *entity_keys, *order, "prior", "outcome"
    )
    running_counts = with_running_sums(
        outcomes, model.indicators(), order, entity_keys, distinct=True
    )
    steps = running_counts.select(
        *entity_keys,
        model.count().alias("step_no"),
        *order,
        model.belief().alias("belief"),
    )
    priors = events.select(
        *entity_keys, F.lit(0).alias("step_no"), F.col("prior").alias("belief")
    ).distinct()
    return steps.unionByName(priors, allowMissingColumns=True)


def next_outcome_scenarios(beliefs: DataFrame, model: BeliefModel) -> DataFrame:
    """Expand `final_beliefs` to one row per possible ``next_outcome``, with its ``chance`` and ``belief_after``."""
    outcome_structs = [
        F.struct(
            F.lit(outcome.tally).alias("next_outcome"),
            total_probability("belief", outcome.if_true, outcome.if_false).alias(
                "chance"
            ),
        )
        for outcome in model.outcomes
    ]
    scenarios = beliefs.select("*", F.inline(F.array(*outcome_structs)))
    return scenarios.withColumn(
        "belief_after", model.belief(one_more=F.col("next_outcome"))
    )


def attempts_to_target(rate: ColumnOrName, target: float) -> Column:
    """Return the minimum independent attempts for a `target` probability of at least one success; null if `rate` is 0."""
    rate = column(rate)
    return F.when(rate >= 1, 1).when(
        rate > 0, F.ceil(math.log1p(-target) / F.log1p(-rate))
    )


def success_curve(
    df: DataFrame, rate: str, max_attempts: int, target: float
) -> DataFrame:
    """Expand each row over ``attempts`` 1 to `max_attempts`, adding the ``chance`` of any success and ``reaches_target``."""
    return (
        explode_range(df, "attempts", 1, max_attempts)
        .withColumn("chance", 1.0 - F.pow(1.0 - F.col(rate), "attempts"))
        .withColumn("reaches_target", F.col("chance") >= target)
    )
