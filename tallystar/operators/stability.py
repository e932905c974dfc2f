"""Stability diagnostics for estimates: convergence, and variation across replicates and samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import (
    clamp,
    is_finite,
    population_variance,
    safe_divide,
)
from tallystar.operators.ordered import with_row_number, with_running_sums


def compute_proportion_convergence(
    df: DataFrame,
    is_hit: Column,
    order: Sequence[str],
    target: float,
    scale: float = 1.0,
    by: Sequence[str] = (),
    *,
    distinct: bool = False,
) -> DataFrame:
    """Compute the running ``estimate`` (`scale` * hits / k) after ``k`` rows, and its error against `target`.

    ``band`` is 1 / sqrt(k), a reference for the rate of convergence and not a confidence interval. If `distinct`
    is set, duplicate rows count once.
    """
    flags_df = df.select(*by, *order, is_hit.cast("int").alias("_hit"))
    estimate = scale * F.col("hits") / F.col("k")
    abs_error = F.abs(estimate - target)
    return with_running_sums(
        flags_df, {"k": F.lit(1), "hits": "_hit"}, order, by, distinct=distinct
    ).select(
        *by,
        *order,
        "k",
        "hits",
        estimate.alias("estimate"),
        abs_error.alias("abs_error"),
        safe_divide(abs_error, F.lit(abs(target))).alias("rel_error"),
        (1.0 / F.sqrt("k")).alias("band"),
    )


def compute_replicate_stability(
    replicates_df: DataFrame, metric: str, target: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the metric's mean, population standard deviation and maximum absolute deviation from `target`.

    The input must have one row per replicate. `target` is returned as ``expected``.
    """
    return (
        replicates_df.where(is_finite(metric))
        .groupBy(*by, target.alias("expected"))
        .agg(
            F.count("*").alias("replicates"),
            F.avg(metric).alias("mean"),
            F.sqrt(population_variance(metric)).alias("std_dev"),
            F.max(F.abs(F.col(metric) - target)).alias("max_gap"),
        )
        .select(*by, "replicates", "mean", "std_dev", "expected", "max_gap")
    )


def compute_error_scaling(
    df: DataFrame,
    value_col: str,
    order: Sequence[str],
    sample_sizes: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare the standard deviation of block means at each ``sample_size`` with 1 / sqrt(n) scaling.

    Blocks consist of consecutive rows, and incomplete blocks are dropped. The theoretical curve is anchored at
    the smallest size, and a size needs at least two blocks to be reported. For random instead of consecutive
    blocks, order by a `keyed_uniform` column.
    """
    unit_size = math.gcd(*sample_sizes)
    finite_df = df.where(is_finite(value_col)).select(
        *by, *order, F.col(value_col).cast("double").alias("_x")
    )
    # Pre-aggregate into units that divide every block size, so rows are summed once rather than once per size.
    units_df = (
        with_row_number(finite_df, "_k", order, by)
        .groupBy(*by, F.expr(f"(_k - 1) DIV {unit_size} AS _unit"))
        .agg(
            *[
                F.expr(e)
                for e in (
                    "count(*) AS _rows",
                    "sum(_x) AS _sum",
                    "min(_x) AS _min",
                    "max(_x) AS _max",
                )
            ]
        )
    )
    # Clamp to the block's min and max so that the mean of identical values is exact.
    block_mean = clamp(
        safe_divide(F.sum("_sum"), "sample_size"), F.min("_min"), F.max("_max")
    )
    std_by_size_df = (
        units_df.withColumn("sample_size", F.explode(F.lit(sorted(set(sample_sizes)))))
        .groupBy(
            *by, "sample_size", F.expr(f"_unit * {unit_size} DIV sample_size AS _block")
        )
        .agg(F.sum("_rows").alias("_rows"), block_mean.alias("_mean"))
        .where("_rows = sample_size")
        .groupBy(*by, "sample_size")
        .agg(
            F.count("*").alias("blocks"),
            F.sqrt(population_variance("_mean")).alias("observed_std"),
        )
        .where("blocks > 1")
    )
    baseline_std = F.first("observed_std").over(
        Window.partitionBy(*by).orderBy("sample_size")
    )
    return std_by_size_df.withColumn(
        "theory_std", baseline_std * F.sqrt(min(sample_sizes) / F.col("sample_size"))
    )
