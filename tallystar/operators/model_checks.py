"""Goodness-of-fit checks that compare observed values with theoretical distributions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.distributions import (
    Binomial,
    ContinuousModel,
    InvertibleModel,
    Normal,
    Poisson,
)
from tallystar.functions.numeric import optimizer_barrier, is_finite, safe_divide
from tallystar.operators.histograms import frequency_table, histogram
from tallystar.operators.ranks import rank_rows, rank_values, summarize_ranks


def pit_calibration(
    df: DataFrame,
    value: str,
    group: str,
    models: Mapping[str, ContinuousModel],
    bins: int,
) -> DataFrame:
    """Return the histogram of each group's values after applying that group's model CDF.

    By the probability integral transform, a correct model gives density 1 in every bin. Groups without a model
    are excluded.
    """
    return histogram(
        _apply_model_cdf(df, value, group, models),
        "_level",
        bins,
        [group],
        (0, 1),
        fractional_edges=True,
    )


def kolmogorov_distance(
    df: DataFrame, value: str, group: str, models: Mapping[str, ContinuousModel]
) -> DataFrame:
    """Return ``n`` and the exact maximum ``distance`` between the empirical and model CDFs per modelled group."""
    ranked = rank_values(_apply_model_cdf(df, value, group, models), "_level", [group])
    distance = F.expr("max(greatest(value - below / n, (below + copies) / n - value))")
    return summarize_ranks(ranked, [group], distance=distance)


def quantile_map(
    df: DataFrame,
    value: str,
    targets: Mapping[str, InvertibleModel],
    by: Sequence[str] = (),
) -> DataFrame:
    """Map each group's finite values onto the target distributions, preserving rank order.

    Adds ``u``, the value's mid-rank as a fraction of its group, and one column per target with its quantile at ``u``.
    """
    ranked = rank_rows(df.where(is_finite(value)), value, by)
    mid_ranks = ranked.select(*df.columns, F.expr("(below + copies / 2) / n AS u"))
    return mid_ranks.withColumns(
        {name: model.quantile(F.col("u")) for name, model in targets.items()}
    )


def compare_continuous_model(
    df: DataFrame,
    value: str,
    model: ContinuousModel,
    bins: int,
    bounds: tuple[float, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare the histogram of the values strictly within `bounds` with the model's density and CDF.

    The model is truncated to the bounds and renormalized so the two are comparable. Gaps are observed minus model.
    """
    low, high = bounds
    observed = histogram(
        df.where((F.col(value) > low) & (F.col(value) < high)), value, bins, by, bounds
    )
    cdf_low = model.cdf(F.lit(float(low)))
    mass = model.cdf(F.lit(float(high))) - cdf_low
    return observed.withColumns(
        {
            "model_density": safe_divide(
                model.pdf(F.expr("(lower_edge + upper_edge) / 2")), mass
            ),
            "model_cumulative": safe_divide(
                model.cdf(F.col("upper_edge")) - cdf_low, mass
            ),
        }
    ).selectExpr(
        "*",
        "density - model_density AS density_gap",
        "cumulative - model_cumulative AS cumulative_gap",
    )


def count_model_residuals(
    df: DataFrame, value: str, model: Binomial, by: Sequence[str] = ()
) -> DataFrame:
    """Return each count's frequency residuals against the binomial and its Poisson and normal approximations.

    The normal approximation uses the density at the count, without continuity correction.
    """
    count = F.col(value).cast("double")
    frequency = F.col("frequency")
    return frequency_table(df, value, by).select(
        *by,
        value,
        frequency,
        (frequency - model.pmf(count)).alias("binomial_residual"),
        (frequency - Poisson(model.mean).pmf(count)).alias("poisson_residual"),
        (frequency - Normal(model.mean, math.sqrt(model.variance)).pdf(count)).alias(
            "normal_residual"
        ),
    )


def dispersion_check(
    df: DataFrame, value: str, model: Binomial, by: Sequence[str] = ()
) -> DataFrame:
    """Return the moments of an integer count, and whether its variance is closer to the binomial or Poisson model.

    Sums use exact decimal arithmetic, so a variance exactly halfway between the two reliably resolves to binomial.
    """
    count = F.col(value).cast("decimal(18,0)")
    sums = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.sum(count).alias("_sum"),
        F.sum(count * count).alias("_squares"),
        F.min(value).alias("min_count"),
        F.max(value).alias("max_count"),
    )
    variance = F.expr("double(n * _squares - _sum * _sum) / (double(n) * n)")
    closer_model = F.when(
        variance <= (model.variance + model.mean) / 2, "binomial"
    ).otherwise("poisson")
    return sums.where("n > 0").select(
        *by,
        "n",
        safe_divide("_sum", "n").alias("mean"),
        variance.alias("variance"),
        F.sqrt(variance).alias("std_dev"),
        "min_count",
        "max_count",
        closer_model.alias("closer_model"),
    )


def _apply_model_cdf(
    df: DataFrame, value: str, group: str, models: Mapping[str, ContinuousModel]
) -> DataFrame:
    """Evaluate each group's model CDF at its finite values and return the result as ``_level``."""
    group_key, x = F.col(group), F.col(value)
    cdf_value = F.coalesce(
        *[F.when(group_key == name, model.cdf(x)) for name, model in models.items()]
    )
    return df.where(group_key.isin(*models) & is_finite(x)).select(
        group, optimizer_barrier(cdf_value).alias("_level")
    )
