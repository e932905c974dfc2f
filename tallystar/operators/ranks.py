"""Exact value ranks, the basis of all percentile and inequality measures.

`rank_values` returns one row per distinct value. Aggregating those rows by group with `Percentile` expressions
yields any number of order statistics from a single ranking.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, column, is_finite
from tallystar.operators.ranges import RANGE_COL, RangePartitioner


class Percentile:
    """Builds expressions over `rank_values` output for the percentile at the 0-based position ``(n - 1) * q``.

    The position is an exact fraction, and values are compared with the percentile by rank, so rounding errors
    cannot put a value on the wrong side of it.
    """

    def __init__(self, q: float) -> None:
        if not 0 <= q <= 1:
            raise ValueError(f"a percentile's level lies between 0 and 1, not at {q}")
        numerator, denominator = Fraction(q).limit_denominator(10**6).as_integer_ratio()
        self.floor_sql = f"((n - 1) * {numerator} DIV {denominator})"
        self.ceiling_sql = (
            f"(((n - 1) * {numerator} + {denominator - 1}) DIV {denominator})"
        )
        self._fraction_sql = (
            f"((max(n) - 1) * {numerator} % {denominator} / {denominator})"
        )

    def lower(self) -> Column:
        """Return an aggregate expression for the largest value at or below the percentile."""
        return F.expr(_value_at_position_sql(self.floor_sql))

    def upper(self) -> Column:
        """Return an aggregate expression for the smallest value at or above the percentile."""
        return F.expr(_value_at_position_sql(self.ceiling_sql))

    def value(self) -> Column:
        """Return an aggregate expression for the percentile, linearly interpolated between `lower` and `upper`."""
        lower = _value_at_position_sql(self.floor_sql)
        upper = _value_at_position_sql(self.ceiling_sql)
        return F.expr(
            f"double({lower}) + (double({upper}) - double({lower})) * {self._fraction_sql}"
        )

    def exceeded(self) -> Column:
        """Return a predicate for whether the row's value is strictly above the percentile."""
        return F.expr(f"below > {self.floor_sql}")

    def reached(self) -> Column:
        """Return a predicate for whether the row's value is at or above the percentile."""
        return F.expr(f"below + copies > {self.ceiling_sql}")


MEDIAN = Percentile(0.5)


def _value_at_position_sql(position: str) -> str:
    return f"max(value) FILTER (WHERE below <= {position})"


def rank_values(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    *,
    near: Sequence[float | tuple[float, float]] = ((0, 1),),
) -> DataFrame:
    """Return each group's distinct finite values with their frequency ``copies``, count ``below`` and group size ``n``.

    `near` lists the percentile levels, or intervals of levels, that the caller needs. The values at those levels
    and the adjacent distinct values are guaranteed to be returned. Other ranges of a large group are counted
    but never shuffled or sorted, so a median costs little more than a scan.

    A value frequent enough to cause skew is almost certainly a range boundary, whose row comes from the range
    summary. The input is therefore scanned three times (sample, summary and ranking) and shuffled once.
    """
    values = df.select(*by, column(value).alias("value"))
    is_floating_point = values.dtypes[-1][1] in ("float", "double")
    values = values.where(
        is_finite("value") if is_floating_point else F.isnotnull("value")
    )
    intervals = [
        level if isinstance(level, tuple) else (level, level) for level in near
    ]
    partitioner = replace(
        RangePartitioner.plan(values, ["value"], by, fine=(0, 1) not in intervals),
        isolated_cuts=True,
    )

    is_required_sql = " OR ".join(
        f"(_from <= {Percentile(high).ceiling_sql} AND {Percentile(low).floor_sql} < _to)"
        for low, high in intervals
    )
    group_window = Window.partitionBy(*by).orderBy(RANGE_COL)
    range_stats = (
        partitioner.summary(values, {"_rows": F.lit(1)}, F.min("value").alias("_least"))
        .withColumns(
            {
                "n": F.col("_rows_overall"),
                "_from": F.lag("_rows_before", 1, 0).over(group_window),
                "_to": F.coalesce(
                    F.lead("_rows_before", 2).over(group_window), "_rows_overall"
                ),
            }
        )
        .selectExpr(
            *by,
            RANGE_COL,
            "_least",
            "_rows_here",
            "_rows_before",
            "_rows_overall",
            f"{is_required_sql} AS _wanted",
        )
    )
    if partitioner.cuts is not None:
        # Collect the summary to the driver: it is used twice and has at most two rows per boundary.
        range_stats = df.sparkSession.createDataFrame(
            range_stats.toArrow(), range_stats.schema
        )

    is_boundary = F.col(RANGE_COL) % 2 == 1
    value_counts = (
        partitioner.annotate(partitioner.label(values), range_stats)
        .where(F.expr("_wanted IS NOT FALSE") & ~is_boundary)
        .repartition(*by, RANGE_COL)
        .groupBy(*by, RANGE_COL, "_rows_before", "_rows_overall", "value")
        .agg(F.count("*").alias("copies"))
    )
    preceding_count = F.sum("copies").over(
        partitioner.window.rowsBetween(Window.unboundedPreceding, -1)
    )
    range_total = F.sum("copies").over(
        partitioner.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    non_boundary_ranks = value_counts.select(
        *by,
        "value",
        "copies",
        (F.zeroifnull("_rows_before") + F.zeroifnull(preceding_count)).alias("below"),
        F.coalesce("_rows_overall", range_total).alias("n"),
    )
    boundary_stats = range_stats.where(F.col("_wanted") & is_boundary)
    return non_boundary_ranks.unionAll(
        boundary_stats.select(
            *by, "_least", "_rows_here", "_rows_before", "_rows_overall"
        )
    )


def rank_rows(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the count of rows ``below`` each row's value, that value's frequency ``copies`` and the group size ``n``.

    SQL's RANK is ``below + 1``. A value frequent enough to cause skew is almost certainly a range boundary. Its rows
    get their counts from the range summary, so they need not be colocated and are salted by input partition ID.
    """
    partitioner = replace(RangePartitioner.plan(df, [value], by), isolated_cuts=True)
    is_boundary = F.col(RANGE_COL) % 2 == 1
    salted_df = partitioner.label(df).withColumn(
        "_spread", F.when(is_boundary, F.spark_partition_id())
    )

    window = Window.partitionBy(*by, RANGE_COL, "_spread").orderBy(value)
    local_ranks = salted_df.withColumns(
        {
            "below": F.rank().over(window) - 1,
            "_through": F.count("*").over(window),
            "n": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return partitioner.annotate(
        local_ranks, partitioner.summary(df, {"_rows": F.lit(1)})
    ).select(
        *df.columns,
        (F.col("below") + F.zeroifnull("_rows_before")).alias("below"),
        F.when(is_boundary, F.col("_rows_here"))
        .otherwise(F.col("_through") - F.col("below"))
        .alias("copies"),
        F.coalesce("_rows_overall", "n").alias("n"),
    )


def summarize_ranks(
    ranked: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate the output of `rank_values` to one row per non-empty group, including the group size ``n``."""
    aliased_aggregates = [
        aggregate.alias(name) for name, aggregate in aggregates.items()
    ]
    return (
        ranked.groupBy(*by)
        .agg(F.max("n").alias("n"), *aliased_aggregates)
        .where("n > 0")
    )
