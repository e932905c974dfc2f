"""Deterministic sampling and random assignment. Each row's random draw depends only on the seed and its key."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.labels import bucket_label, map_lookup
from tallystar.functions.randomness import keyed_uniform


def weighted_assign(
    df: DataFrame,
    key: str,
    output_col: str,
    weights: Mapping[str | None, float],
    seed: int,
) -> DataFrame:
    """Add `output_col` with a category drawn by relative weight. The category None leaves rows unassigned."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    bounds = [
        cumulative_weight / total_weight
        for cumulative_weight in accumulate(weights.values())
    ]
    return df.withColumn(
        output_col,
        bucket_label(
            keyed_uniform(seed, f"assign {output_col}", key), bounds[:-1], list(weights)
        ),
    )


def stratified_sample(
    df: DataFrame,
    key: str,
    stratum: str,
    rates: Mapping[str, float],
    default_rate: float,
    seed: int,
) -> DataFrame:
    """Sample rows at their stratum's ``rate``. Increasing a rate never removes rows from the sample."""
    with_rate_df = df.withColumn(
        "rate",
        F.coalesce(map_lookup(stratum, rates), F.lit(default_rate)).cast("double"),
    )
    return with_rate_df.where(keyed_uniform(seed, "sample", key) < F.col("rate"))
