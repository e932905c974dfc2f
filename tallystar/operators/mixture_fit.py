"""Fit a two-class mixture model to unlabelled outcomes using expectation-maximisation (EM)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallystar.functions.labels import map_lookup
from tallystar.sources.scratch import materialize


class _EventWeights(NamedTuple):
    """Weights for and against an event. Storing both preserves precision when its probability is close to 1."""

    yes: float
    no: float

    @property
    def chance(self) -> float:
        return self.yes / (self.yes + self.no)

    def logs(self) -> list[float]:
        return [
            math.log(weight) - math.log(self.yes + self.no) if weight else -math.inf
            for weight in self
        ]

    def updated(self, yes: float, no: float) -> _EventWeights:
        return _EventWeights(yes, no) if yes + no else self


def fit_two_class_mixture(
    entities: DataFrame,
    segment: str,
    hits: str,
    misses: str,
    *,
    priors: Mapping[str, float],
    hit_if_true: float,
    hit_if_false: float,
    iterations: int,
) -> DataFrame:
    """Estimate each segment's ``prior`` and the two shared hit probabilities, starting from the given values.

    `entities` has one row per entity with its `hits` and `misses` counts. Entities with equal counts are
    interchangeable, so EM runs over the much smaller table of distinct count patterns, and each iteration
    collects one row of sums per segment in `priors`. The result has one row for each of those segments that has
    any ``entities``.
    """
    patterns = materialize(
        entities.where(F.col(segment).isin(*priors) & (F.col(hits) + F.col(misses) > 0))
        .groupBy(segment, F.col(hits).alias("hits"), F.col(misses).alias("misses"))
        .count()
        .withColumn(
            "slot",
            map_lookup(segment, {name: index for index, name in enumerate(priors)}),
        )
    )
    prior_weights = [_EventWeights(prior, 1 - prior) for prior in priors.values()]
    true_weights = _EventWeights(hit_if_true, 1 - hit_if_true)
    false_weights = _EventWeights(hit_if_false, 1 - hit_if_false)
    for _ in range(iterations):
        expected_counts = _compute_expected_counts(
            patterns, prior_weights, true_weights, false_weights
        )
        for row in expected_counts:
            prior_weights[row.slot] = prior_weights[row.slot].updated(
                row.true_entities, row.false_entities
            )
        true_weights = true_weights.updated(
            sum(row.true_hits for row in expected_counts),
            sum(row.true_misses for row in expected_counts),
        )
        false_weights = false_weights.updated(
            sum(row.false_hits for row in expected_counts),
            sum(row.false_misses for row in expected_counts),
        )

    return patterns.groupBy(segment).agg(
        F.sum("count").alias("entities"),
        map_lookup(
            segment,
            {name: weights.chance for name, weights in zip(priors, prior_weights)},
        ).alias("prior"),
        F.lit(true_weights.chance).alias("hit_if_true"),
        F.lit(false_weights.chance).alias("hit_if_false"),
    )


# Parameters are passed as arrays rather than scalar literals so every iteration reuses the same generated code.
_EXPECTED_COUNTS_SQL = """
SELECT slot,
       sum(if_true) AS true_entities, sum(if_true * hits) AS true_hits, sum(if_true * misses) AS true_misses,
       sum(if_false) AS false_entities, sum(if_false * hits) AS false_hits, sum(if_false * misses) AS false_misses
FROM (
    SELECT slot, hits, misses,
           {prior_odds}[slot] + hits * {hit_odds}[int(hits > 0)] + misses * {miss_odds}[int(misses > 0)] AS odds,
           count / (1 + exp(-odds)) AS if_true,
           count / (1 + exp(odds)) AS if_false
    FROM {{patterns}}
)
GROUP BY slot
"""


def _compute_expected_counts(
    patterns: DataFrame,
    prior_weights: list[_EventWeights],
    true_weights: _EventWeights,
    false_weights: _EventWeights,
) -> list[Row]:
    """Run the E-step: return each class's expected entity, hit and miss counts per segment."""

    def to_sql_array(*values: float) -> str:
        return f"array({', '.join(f'double({str(value)!r})' for value in values)})"

    hit_log_ratio, miss_log_ratio = (
        a - b for a, b in zip(true_weights.logs(), false_weights.logs())
    )
    query = _EXPECTED_COUNTS_SQL.format(
        prior_odds=to_sql_array(
            *[weights.logs()[0] - weights.logs()[1] for weights in prior_weights]
        ),
        hit_odds=to_sql_array(0.0, hit_log_ratio),
        miss_odds=to_sql_array(0.0, miss_log_ratio),
    )
    return patterns.sparkSession.sql(query, patterns=patterns).collect()
