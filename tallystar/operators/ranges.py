"""Range partitioning of large groups to avoid data skew.

A window over a group, like a join on its key, sends all of the group's rows to one task. This module uses a small
sample to detect oversized groups and splits each into ranges of its sort order. The sample only affects load
balancing: results are exact regardless of where the range boundaries fall.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName, optimizer_barrier
from tallystar.operators.groups import null_safe_join
from tallystar.session import ROWS_PER_RANGE_KEY
from tallystar.sources.sizes import estimate_row_count

RANGE_COL = "_range"

# Approximate cap on range boundaries for a table of any size. This bounds all data that is collected or broadcast.
MAX_BOUNDARIES = 2**16
_SAMPLES_PER_RANGE = 16


def add_threshold_count(
    df: DataFrame, output_col: str, max_thresholds: int, condition_sql: str
) -> DataFrame:
    """Add `output_col` with the number of ascending thresholds the row reaches, out of at most `max_thresholds`.

    `condition_sql` is a SQL predicate with ``{i}`` as a placeholder for the 1-based threshold index; it must not be
    true past the last threshold. The binary search is unrolled into projections so that it runs in generated code.
    """
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_thresholds.bit_length())):
        probe = f"({output_col} + {1 << bit})"
        df = df.withColumn(
            output_col,
            F.expr(f"IF({condition_sql.format(i=probe)}, {probe}, {output_col})"),
        )
    return df.withColumn(output_col, optimizer_barrier(output_col))


def _compute_range_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the target row counts for a normal range and a fine range of `df`.

    Using 32 * sqrt(rows) keeps both range size and range count moderate: a trillion rows yield about 31,000 ranges
    of 32 million. Fine ranges are an eighth of that size. Because of the square root, a rough row count is enough.
    """
    row_count = estimate_row_count(df)
    configured_rows = df.sparkSession.conf.get(ROWS_PER_RANGE_KEY, None)
    min_rows = max(math.ceil(row_count / MAX_BOUNDARIES), 1)
    normal_rows, fine_rows = (
        max(int(configured_rows or scale * math.isqrt(row_count)), min_rows)
        for scale in (32, 4)
    )
    return normal_rows, fine_rows


def _sample_rows(df: DataFrame, rows_per_range: int) -> tuple[DataFrame, int]:
    """Return a sample of `df`, capped at about a million rows, and the number of sampled rows per range."""
    stride = min(_SAMPLES_PER_RANGE, rows_per_range)
    # The limit only takes effect if the table is far larger than estimated, and then enlarges all ranges uniformly.
    return (
        df.sample(stride / rows_per_range, seed=0)
        .orderBy(F.rand(1))
        .limit(stride * MAX_BOUNDARIES),
        stride,
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more rows than fit in one range, each with the number of ``_parts`` to split it into."""
    rows_per_range, _ = _compute_range_sizes(df)
    sample, stride = _sample_rows(df.select(*keys), rows_per_range)
    skewed_df = (
        sample.groupBy(*keys)
        .agg((F.count("*") / stride).cast("int").alias("_parts"))
        .where("_parts > 1")
    )
    arrow_table = skewed_df.toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(arrow_table, skewed_df.schema))
        if arrow_table.num_rows
        else None
    )


@dataclass(frozen=True)
class RangePartitioner:
    """Splits a table's large groups into ranges. `cuts` holds the boundaries, or None if no group needs splitting.

    The boundaries are fixed values, so every scan of the table and every task retry assigns a row the same range.
    `crowded` indicates that a single sort key has enough rows to fill a range by itself. With `isolated_cuts`,
    rows equal to a boundary get their own range; these boundary ranges have odd IDs and all others have even IDs.
    """

    by: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    crowded: bool = False
    isolated_cuts: bool = False

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        *,
        fine: bool = False,
    ) -> RangePartitioner:
        """Choose range boundaries from a single scan of the grouping and sort columns of `df`.

        Use `fine` ranges when most will be pruned. A group that fits in a normal range is not split in either mode.
        """
        normal_rows, fine_rows = _compute_range_sizes(df)
        rows_per_range = fine_rows if fine else normal_rows
        sample, stride = _sample_rows(
            df.select(*by, _sort_key(order).alias("_key")), rows_per_range
        )
        candidates_sql = f"filter(sort_array(collect_list(_key)), (key, i) -> i > 0 AND i % {stride} = 0)"
        # Deduplicate the sorted candidates by comparing neighbours; array_distinct is quadratic on composite keys.
        deduplicate_sql = (
            "filter(_picks, (key, i) -> i = 0 OR NOT key <=> _picks[i - 1])"
        )
        boundaries_df = (
            sample.groupBy(*by)
            .agg(F.expr(candidates_sql).alias("_picks"))
            .where(F.size("_picks") >= normal_rows // rows_per_range)
            .selectExpr(
                "*",
                f"{deduplicate_sql} AS _cuts",
                "size(_cuts) < size(_picks) AS _crowded",
            )
            .drop("_picks")
        )
        arrow_table = boundaries_df.toArrow()
        if not arrow_table.num_rows:
            return cls(by, order)
        boundaries = df.sparkSession.createDataFrame(
            arrow_table, boundaries_df.schema
        ).drop("_crowded")
        max_boundary_count = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
        return cls(
            by,
            order,
            boundaries,
            max_boundary_count,
            pc.any(arrow_table["_crowded"]).as_py(),
        )

    @property
    def window(self) -> WindowSpec:
        """Window partitioned by group and range, and ordered by the sort columns."""
        return Window.partitionBy(*self.by, RANGE_COL).orderBy(*self.order)

    def label(self, df: DataFrame, *, distinct: bool = False) -> DataFrame:
        """Add `RANGE_COL`, a range ID that ascends with each group's sort order. With `distinct`, also deduplicate.

        Deduplication reuses the shuffle for `window`. It only runs as a separate, earlier step when one row has
        enough duplicates to cause skew.
        """
        if not distinct:
            return self._labelled(df, "left").drop("_cut")
        return self._distinct(df).drop("_cut")

    def cut_groups(self, df: DataFrame, *, distinct: bool = False) -> DataFrame:
        """Like `label`, but return only the rows of split groups, for aggregation by range.

        With `distinct`, this reuses the shuffle from `label`, so the filter must not be pushed below that shuffle.
        """
        if not distinct or self.cuts is None:
            return self._labelled(df, "inner").drop("_cut")
        return (
            self._distinct(df)
            .withColumn("_cut", optimizer_barrier("_cut"))
            .where("_cut")
            .drop("_cut")
        )

    def summary(
        self,
        df: DataFrame,
        amounts: Mapping[str, ColumnOrName],
        *extra_aggregates: Column,
        distinct: bool = False,
    ) -> DataFrame:
        """Return one row per non-empty range of the split groups, including any `extra_aggregates`.

        For each named amount, ``<name>_here`` is its sum in the range, ``<name>_before`` its sum in the group's
        preceding ranges and ``<name>_overall`` its sum in the whole group.
        """
        group_window = Window.partitionBy(*self.by).orderBy(RANGE_COL)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            self.cut_groups(df, distinct=distinct)
            .groupBy(*self.by, RANGE_COL)
            .agg(
                *[
                    F.sum(amount).alias(f"{name}_here")
                    for name, amount in amounts.items()
                ],
                *extra_aggregates,
            )
            .withColumns(
                {
                    f"{name}_before": F.zeroifnull(
                        F.sum(f"{name}_here").over(preceding_window)
                    )
                    for name in amounts
                }
                | {
                    f"{name}_overall": F.sum(f"{name}_here").over(full_window)
                    for name in amounts
                }
            )
        )

    def annotate(self, labelled_df: DataFrame, range_stats: DataFrame) -> DataFrame:
        """Broadcast join `range_stats`, with one row per range and at most two per boundary. Unsplit groups get nulls."""
        return null_safe_join(
            labelled_df, F.broadcast(range_stats), [*self.by, RANGE_COL], "left"
        )

    def _distinct(self, df: DataFrame) -> DataFrame:
        if self.crowded:
            return self._labelled(df.distinct(), "left")
        labelled_df = self._labelled(df, "left")
        if self.cuts is not None:
            return labelled_df.repartition(*self.by, RANGE_COL).distinct()
        # Spark would constant-fold the range ID and add two more shuffles, so sort to make duplicates adjacent instead.
        other_cols = [
            name for name in df.columns if name not in (*self.by, *self.order)
        ]
        dedup_window = self.window.orderBy(*self.order, *other_cols)
        return (
            labelled_df.withColumn(
                "_new", F.row_number().over(dedup_window) == F.rank().over(dedup_window)
            )
            .where("_new")
            .drop("_new")
        )

    def _labelled(self, df: DataFrame, how: str) -> DataFrame:
        if self.cuts is None:
            return df.withColumns({RANGE_COL: F.lit(0), "_cut": F.lit(False)}).where(
                F.lit(how == "left")
            )
        boundaries = F.broadcast(self.cuts) if self.by else self.cuts
        joined = null_safe_join(
            df.withColumn("_key", _sort_key(self.order)), boundaries, self.by, how
        )
        joined = add_threshold_count(
            joined, RANGE_COL, self.most_cuts, "_key >= get(_cuts, {i} - 1)"
        )
        if self.isolated_cuts:
            joined = joined.withColumn(
                RANGE_COL,
                F.expr(
                    f"2 * {RANGE_COL} - IF(_key = get(_cuts, {RANGE_COL} - 1), 1, 0)"
                ),
            )
        return joined.withColumn("_cut", F.isnotnull("_cuts")).drop("_key", "_cuts")


def _sort_key(order: Sequence[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)
