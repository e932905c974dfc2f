"""Running sums, row numbers and related window operations for groups of any size, up to a whole table.

`order` lists the ascending sort columns, which must uniquely identify each row within a group. `RangePartitioner`
splits large groups into ranges, each offset by the total of the preceding ranges. The rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.labels import padded_id
from tallystar.functions.numeric import ColumnOrName, is_finite, safe_divide
from tallystar.operators.ranges import RANGE_COL, RangePartitioner


def with_running_sums(
    df: DataFrame,
    amounts: Mapping[str, ColumnOrName],
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    totals: Mapping[str, str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add a per-group running sum of each entry in `amounts`, including the current row. Nulls count as 0.

    `totals` maps additional output columns to the amount whose group total they hold. With `distinct`,
    duplicate rows are dropped, which is cheaper than deduplicating in a separate step.
    """
    totals = totals or {}
    partitioner = RangePartitioner.plan(df, order, by)
    running_window = partitioner.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partitioner.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = partitioner.label(df, distinct=distinct).withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
        | {
            total: F.sum(amounts[name]).over(full_window)
            for total, name in totals.items()
        }
    )
    range_stats = partitioner.summary(
        df, {f"_{name}": amount for name, amount in amounts.items()}, distinct=distinct
    )

    sums = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_{name}_before") for name in amounts
    }
    sums |= {
        total: F.coalesce(f"_{name}_overall", F.zeroifnull(total))
        for total, name in totals.items()
    }
    dtypes = dict(local_sums.dtypes)
    return partitioner.annotate(local_sums, range_stats).select(
        *df.columns,
        *[value.cast(dtypes[name]).alias(name) for name, value in sums.items()],
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    size: str | None = None,
) -> DataFrame:
    """Add `output_col` with the 1-based row number per group, and optionally the group size in column `size`."""
    return with_running_sums(
        df,
        {output_col: F.lit(1)},
        order,
        by,
        totals={size: output_col} if size else None,
    )


def with_lag(
    df: DataFrame,
    lag_cols: Mapping[str, str],
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add the previous row's values, or null in a group's first row. `lag_cols` maps output to source columns."""
    partitioner = RangePartitioner.plan(df, order, by)
    lag_struct = F.struct(
        *[F.col(source_col).alias(name) for name, source_col in lag_cols.items()]
    )
    previous_range_last = (
        partitioner.cut_groups(df, distinct=distinct)
        .groupBy(*by, RANGE_COL)
        .agg(F.max_by(lag_struct, F.struct(*order)).alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*by).orderBy(RANGE_COL))
        )
    )
    local_lags = partitioner.label(df, distinct=distinct).withColumn(
        "_previous", F.lag(lag_struct).over(partitioner.window)
    )
    joined = partitioner.annotate(local_lags, previous_range_last).withColumn(
        "_previous", F.coalesce("_previous", "_last")
    )
    return joined.select(*df.columns, "_previous.*")


def running_mean(
    df: DataFrame, value: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the position ``k`` of each finite value and the ``running_mean`` of the first k values."""
    finite_df = df.where(is_finite(value)).select(*order, *by, value)
    running_sums = with_running_sums(
        finite_df, {"k": F.lit(1), "sum": value}, order, by
    )
    return running_sums.select(
        *order, *by, "k", safe_divide("sum", "k").alias("running_mean")
    )


def take_every_nth_row(
    df: DataFrame, step: int, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return every `step`-th row per group, starting at the first, with row number ``i`` and group size ``n``."""
    return with_row_number(df, "i", order, by, size="n").where(
        (F.col("i") - 1) % step == 0
    )


def ntile_for_position(position: Column, size: Column, num_buckets: int) -> Column:
    """Return the 1-based bucket of a 0-based position. The first ``size % num_buckets`` buckets get an extra row."""
    base_size = F.call_function("div", size, F.lit(num_buckets))
    remainder = size % num_buckets
    bucket_if_large = F.call_function("div", position, base_size + 1)
    bucket_if_small = F.call_function(
        "div", position - remainder, F.greatest(base_size, F.lit(1))
    )
    return (
        F.when(bucket_if_large < remainder, bucket_if_large).otherwise(bucket_if_small)
        + 1
    ).cast("int")


def ntile_start(bucket: Column, size: Column, num_buckets: int) -> Column:
    """Return the 0-based start position of a bucket assigned by `ntile_for_position`."""
    return (bucket - 1) * F.call_function("div", size, F.lit(num_buckets)) + F.least(
        bucket - 1, size % num_buckets
    )


def with_ntile(
    df: DataFrame,
    output_col: str,
    num_buckets: int,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the row's bucket out of `num_buckets` near-equal ordered buckets, like SQL's NTILE."""
    numbered = with_row_number(df, "_position", order, by, size="_size")
    return numbered.select(
        *df.columns,
        ntile_for_position(F.col("_position") - 1, F.col("_size"), num_buckets).alias(
            output_col
        ),
    )


def with_surrogate_keys(
    df: DataFrame,
    order: Sequence[str],
    key_col: str,
    business_id_col: str,
    prefix: str,
    width: int,
) -> DataFrame:
    """Add consecutive surrogate keys from 1 in the given order, and derived business IDs such as ``C-0000042``."""
    return with_row_number(df, key_col, order).withColumn(
        business_id_col, padded_id(prefix, key_col, width)
    )


def top_per_group(
    df: DataFrame,
    limit: int,
    order: Sequence[ColumnOrName],
    by: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered in `rank_col`.

    Spark applies limits of up to 1,000 within each input partition before the shuffle, so large groups cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        df.withColumn(rank_col, row_number)
        .where(F.col(rank_col) <= limit)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def first_per_group(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    return top_per_group(df, 1, order, by, "_rank").drop("_rank")
