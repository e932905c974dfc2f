"""Skew-resistant joins of large tables to lookup tables, using broadcasting or key salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.groups import null_safe_join
from tallystar.operators.ranges import find_skewed_keys
from tallystar.session import BROADCAST_BYTES_KEY, DEFAULT_BROADCAST_BYTES
from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import estimate_size_bytes

# Conservative estimate of the ratio of in-memory size to compressed on-disk size.
_SIZE_EXPANSION_FACTOR = 64
_ROW_OVERHEAD_BYTES = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast threshold, counting rows only if its stored size is inconclusive."""
    threshold = _get_broadcast_threshold(df)
    stored_bytes = estimate_size_bytes(df)
    if stored_bytes * _SIZE_EXPANSION_FACTOR <= threshold:
        return True
    return (
        stored_bytes <= threshold
        and df.count() * (df._jdf.schema().defaultSize() + _ROW_OVERHEAD_BYTES)
        <= threshold
    )


def measured(df: DataFrame) -> DataFrame:
    """Materialize `df` if it derives from a large input, so its actual size determines the join strategy."""
    return (
        df
        if estimate_size_bytes(df) * _SIZE_EXPANSION_FACTOR
        <= _get_broadcast_threshold(df)
        else materialize(df)
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup_df` with few rows per key. `how` is inner, left, left_semi or left_anti.

    The lookup table is broadcast if it fits the threshold. Otherwise both sides are shuffled, and the hot keys
    of `rows` are salted to spread them across tasks.
    """
    rows, lookup_df, join_keys = _salt_hot_keys(
        rows, lookup_df, [on] if isinstance(on, str) else on, rows
    )
    return rows.join(lookup_df, join_keys, how).drop("_salt")


def join_star(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join each dimension on its key column, like `lookup_join`. Hot keys are detected on the unjoined facts."""
    joined = facts
    for key, dimension in dimensions.items():
        joined, dimension, join_keys = _salt_hot_keys(joined, dimension, [key], facts)
        joined = joined.join(dimension, join_keys, how).drop("_salt")
    return joined


def join_group_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, like `lookup_join` but with `null_safe_join` semantics."""
    if by:
        rows, aggregates_df, by = _salt_hot_keys(rows, aggregates_df, by, rows)
    return null_safe_join(rows, aggregates_df, by, how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, without shuffling a whole group to one task as a window would."""
    aggregates_df = rows.groupBy(*by).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return join_group_aggregates(
        rows, measured(aggregates_df) if by else aggregates_df, by, "left"
    )


def _salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_source: DataFrame,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the keys of an equivalent join that avoids skew by broadcasting or salting."""
    if fits_broadcast(lookup_df):
        return rows, F.broadcast(lookup_df), list(join_keys)
    hot_keys = find_skewed_keys(key_source, join_keys)
    if hot_keys is None:
        return rows, lookup_df, list(join_keys)
    # Salting by input partition ID spreads even identical rows and is deterministic across task retries.
    num_salts = F.coalesce("_parts", F.lit(1))
    rows = null_safe_join(rows, hot_keys, join_keys, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    lookup_df = null_safe_join(lookup_df, hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return rows.drop("_parts"), lookup_df.drop("_parts"), [*join_keys, "_salt"]


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
