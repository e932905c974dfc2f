"""Histogram operators. Rows are pre-aggregated within each partition, so only bin counts are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column, is_finite, safe_divide
from tallystar.operators.grids import explode_large_range
from tallystar.operators.groups import null_safe_join
from tallystar.operators.joins import join_group_aggregates, measured
from tallystar.operators.ranges import add_threshold_count
from tallystar.operators.ranks import Percentile, rank_values, summarize_ranks


def histogram(
    df: DataFrame,
    value: ColumnOrName,
    bins: int,
    by: Sequence[str] = (),
    bounds: tuple[float, float] | DataFrame | None = None,
    *,
    fractional_edges: bool = False,
) -> DataFrame:
    """Return equal-width bins per group: ``bin``, its edges, ``count``, ``density`` and ``cumulative`` share.

    `bounds` is a fixed range and defaults to each group's min and max. It can also be a DataFrame with ``low``
    and ``high`` columns, keyed by a subset of `by` so that groups share edges, with an optional ``bins`` column
    to lower the bin count. A zero-width range is widened by 0.5 on each side. Bins include their lower edge, and
    the last bin also includes its upper edge. Out-of-bounds values are excluded and empty bins are kept.

    Edge i is ``low + i * width``, or ``low + (high - low) * (i / bins)`` with `fractional_edges`. The two can
    differ in the last digit due to floating-point rounding.
    """
    values = df.select(*by, column(value).cast("double").alias("_x")).where(
        is_finite("_x")
    )
    if bounds is None:
        bounds = values.groupBy(*by).agg(
            F.min("_x").alias("low"), F.max("_x").alias("high")
        )
    if isinstance(bounds, DataFrame):
        bounded = join_group_aggregates(
            values, measured(bounds), [key for key in by if key in bounds.columns]
        )
    else:
        bounded = values.withColumns(
            {"low": F.lit(float(bounds[0])), "high": F.lit(float(bounds[1]))}
        )

    bounded = bounded.where("_x BETWEEN low AND high").select(
        *by,
        "_x",
        F.expr("IF(low = high, low - 0.5D, low) AS _low"),
        F.expr("IF(low = high, high + 0.5D, high) AS _high"),
        (F.col("bins") if "bins" in bounded.columns else F.lit(bins)).alias("_bins"),
    )
    bounded = bounded.withColumn("_width", F.expr("(_high - _low) / _bins"))
    # Compare against the edges directly: dividing by the width could round a value into an adjacent bin.
    edge_sql = (
        "_low + (_high - _low) * ({i} / _bins)"
        if fractional_edges
        else "_low + {i} * _width"
    )
    binned = add_threshold_count(
        bounded, "_bin", bins - 1, "{i} < _bins AND _x >= " + edge_sql
    )
    return _fill_empty_bins(
        binned.groupBy(*by, "_low", "_high", "_width", "_bins", "_bin").count(),
        by,
        edge_sql,
    )


def _fill_empty_bins(
    bin_counts: DataFrame, by: Sequence[str], edge_sql: str
) -> DataFrame:
    """Add zero-count bins by exploding each non-empty bin up to the next. The first also covers leading bins."""
    window = Window.partitionBy(*by).orderBy("_bin")
    first_bin = F.when(F.row_number().over(window) == 1, 0).otherwise(F.col("_bin"))
    last_bin = F.coalesce(F.lead("_bin").over(window), "_bins") - 1
    return (
        bin_counts.withColumns(
            {
                "_covers": F.sequence(first_bin, last_bin),
                "_so_far": F.sum("count").over(window),
                "_n": F.sum("count").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .withColumn("bin", F.explode("_covers"))
        .withColumn("count", F.expr("IF(bin = _bin, count, 0)"))
        .select(
            *by,
            "bin",
            F.expr(f"{edge_sql.format(i='bin')} AS lower_edge"),
            F.expr(
                f"IF(bin = _bins - 1, _high, {edge_sql.format(i='(bin + 1)')}) AS upper_edge"
            ),
            "count",
            F.expr("try_divide(count, _n * _width) AS density"),
            F.expr("IF(bin < _bin, 0, _so_far) / _n AS cumulative"),
        )
    )


def log_histogram(
    df: DataFrame, value: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `histogram` of the base-10 logarithms of the positive values."""
    return histogram(df.where(F.col(value) > 0), F.log10(value), bins, by)


def trimmed_histogram(
    df: DataFrame,
    value: str,
    q: float,
    bins: int,
    untrimmed_bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `histogram` of the values strictly below quantile `q`.

    A group with no such values falls back to an untrimmed histogram with `untrimmed_bins` bins.
    """
    trimmed_max = F.max(F.when(~Percentile(q).reached(), F.col("value")))
    bounds = summarize_ranks(
        rank_values(df, F.col(value).cast("double"), by, near=[0, q, 1]),
        by,
        low=F.min("value"),
        high=F.coalesce(trimmed_max, F.max("value")),
        bins=F.when(trimmed_max.isNull(), untrimmed_bins).otherwise(bins),
    )
    return histogram(df, value, max(bins, untrimmed_bins), by, bounds)


def wide_histogram(
    df: DataFrame, value: str, bins: int, bounds: tuple[float, float], by: Sequence[str]
) -> DataFrame:
    """Return a fixed-range histogram with one row per group: ``bin_0``, ``bin_1``, ... and their ``total``.

    A group whose values are all out of bounds gets a row of zeros.
    """
    low, high = bounds
    edges = [low + i * ((high - low) / bins) for i in range(bins)]
    x = F.col(value)
    upper_checks = [x < edge for edge in edges[1:]] + [x <= high]
    counts = [
        F.count_if((x >= edge) & check).alias(f"bin_{i}")
        for i, (edge, check) in enumerate(zip(edges, upper_checks))
    ]
    return df.groupBy(*by).agg(*counts, F.count_if(x.between(low, high)).alias("total"))


def frequency_table(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` and relative ``frequency`` of every integer from each group's min to its max."""
    integers = df.select(*by, F.col(value).cast("long").alias(value)).dropna(
        subset=value
    )
    counts = measured(integers.groupBy(*by, value).count())
    value_ranges = counts.groupBy(*by).agg(
        F.min(value).alias("_first"),
        F.max(value).alias("_last"),
        F.sum("count").alias("_n"),
    )
    dense = null_safe_join(
        explode_large_range(value_ranges, value, "_first", "_last"),
        counts,
        [*by, value],
        "left",
    )
    count = F.zeroifnull("count")
    return dense.select(
        *by, value, count.alias("count"), safe_divide(count, "_n").alias("frequency")
    )
