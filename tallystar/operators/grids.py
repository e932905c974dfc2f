"""Expand rows over a grid of points. Grids are generated per row, so no join is needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import is_finite

_INTEGERS_PER_CHUNK = 2**16


def explode_range(
    df: DataFrame, output_column: str, first: int, last: int
) -> DataFrame:
    """Repeat each row for every integer from `first` to `last` inclusive, stored in `output_column`."""
    return df.withColumn(
        output_column, F.explode(F.sequence(F.lit(first), F.lit(last)))
    )


def linspace_point(
    index: Column, low: Column | float, high: Column | float, points: int
) -> Column:
    """Return the point at zero-based `index` of an evenly spaced grid from `low` to exactly `high`."""
    return F.when(index == points - 1, high).otherwise(
        low + index * ((high - low) / max(points - 1, 1))
    )


def logspace_point(index: Column, size: Column, points: int) -> Column:
    """Return the point at zero-based `index` of a log-spaced grid from 1 to `size`, truncated to an integer."""
    return F.when(index >= points - 1, size).otherwise(
        F.floor(F.pow(size, index / max(points - 1, 1)))
    )


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    An explicit partition count prevents adaptive query execution (AQE) from coalescing the small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_large_range(
    df: DataFrame, output_column: str, first: str, last: str
) -> DataFrame:
    """Like `explode_range`, but with bounds read from columns. Long ranges are generated in chunks across tasks."""
    chunk_starts = F.sequence(
        F.col(first).cast("long"), F.col(last).cast("long"), F.lit(_INTEGERS_PER_CHUNK)
    )
    chunks = repartition_for_explode(
        df.withColumn("_start", F.explode(chunk_starts)), *df.columns, "_start"
    )
    chunk_end = F.least(last, F.col("_start") + (_INTEGERS_PER_CHUNK - 1))
    return chunks.withColumn(
        output_column, F.explode(F.sequence("_start", chunk_end))
    ).drop("_start")


def build_group_grids(
    df: DataFrame, value: str, points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build chart axes for each group, indexed by ``point_no``.

    ``level`` is evenly spaced over the range of the group's finite values, and ``position`` is log-spaced from 1 to
    their count.
    """
    group_ranges = (
        df.select(*by, F.col(value).cast("double").alias("_value"))
        .where(is_finite("_value"))
        .groupBy(*by)
        .agg(
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
            F.count("*").alias("_size"),
        )
        .where("_size > 0")
    )
    index = F.col("point_no")
    return explode_range(group_ranges, "point_no", 0, points - 1).select(
        *by,
        index,
        linspace_point(index, F.col("_low"), F.col("_high"), points).alias("level"),
        logspace_point(index, F.col("_size"), points).alias("position"),
    )
