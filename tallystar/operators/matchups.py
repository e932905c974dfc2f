"""Stratified pairwise comparison of pool members, and detection of Simpson's paradox.

A matchup is a row with ``member_a``, ``member_b`` and each member's record: a map from stratum to successes and
trials. Strata have low cardinality, so records stay small regardless of the number of input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import (
    compare_fractions,
    optimizer_barrier,
    safe_divide,
)
from tallystar.operators.grids import repartition_for_explode
from tallystar.operators.joins import lookup_join, with_group_aggregates
from tallystar.sources.scratch import materialize

_MEMBERS_PER_TILE = 256


def build_member_records(
    cells: DataFrame, pool: str, member: str, stratum: str
) -> DataFrame:
    """Build one ``record`` per pool and ``member`` from `aggregate_rate_cells` output.

    The result is materialized because both sides of a matchup read it.
    """
    entry = F.struct(stratum, F.struct("successes", "trials"))
    grouped = cells.groupBy(pool, F.col(member).alias("member"))
    return materialize(
        grouped.agg(F.map_from_entries(F.collect_list(entry)).alias("record"))
    )


def build_matchups_for_pairs(
    records: DataFrame, pairs: DataFrame, pool: str
) -> DataFrame:
    """Build matchups for the given pairs. Prefer this to the all-pairs form, as its cost scales only with `pairs`."""
    for side in "ab":
        pairs = lookup_join(
            pairs, _add_side_suffix(records, side), [pool, f"member_{side}"]
        )
    return pairs


def build_all_pairs_matchups(
    records: DataFrame, pool: str, members_per_tile: int = _MEMBERS_PER_TILE
) -> DataFrame:
    """Build matchups for every pair of members in a pool, with ``member_a < member_b``.

    The output is inherently quadratic in pool size. To avoid skew, members are hashed into tiles, and each pair
    of tiles is joined as a separate, bounded unit of work.
    """
    num_tiles = F.ceil(F.count("*") / members_per_tile)
    with_tile_counts = with_group_aggregates(records, [pool], _tiles=num_tiles)
    join_keys = [pool, "_tile_a", "_tile_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        tiled = with_tile_counts.withColumn(
            f"_tile_{side}", F.pmod(F.xxhash64("member"), "_tiles")
        )
        replicated = tiled.withColumn(
            f"_tile_{other_side}", F.expr("explode(sequence(0L, _tiles - 1))")
        )
        return repartition_for_explode(
            _add_side_suffix(replicated, side).drop("_tiles"), *join_keys
        )

    # Force a sort-merge join because Spark's size estimate ignores the rows added by the explode.
    paired = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return paired.where("member_a < member_b").drop("_tile_a", "_tile_b")


def stratum_winners(matchups: DataFrame, *keys: str) -> DataFrame:
    """Return both members' trials and rates, and the ``winner``, for every ``stratum`` in either record.

    Member a wins only with a strictly higher rate; a tie or a missing rate goes to member b.
    """
    a_wins = compare_fractions("a.successes", "a.trials", "b.successes", "b.trials") > 0
    strata = matchups.withColumn(
        "stratum",
        F.expr("explode(array_union(map_keys(record_a), map_keys(record_b)))"),
    )
    return strata.withColumns(
        {side: F.expr(f"try_element_at(record_{side}, stratum)") for side in "ab"}
    ).select(
        *keys,
        "member_a",
        "member_b",
        "stratum",
        F.col("a.trials").alias("trials_a"),
        safe_divide("a.successes", "a.trials").alias("rate_a"),
        F.col("b.trials").alias("trials_b"),
        safe_divide("b.successes", "b.trials").alias("rate_b"),
        F.when(a_wins, F.col("member_a")).otherwise(F.col("member_b")).alias("winner"),
    )


def detect_simpson_reversals(matchups: DataFrame, *keys: str) -> DataFrame:
    """Return wins and pooled rates over the ``shared`` strata, for matchups that share at least two.

    ``reversal`` is true if one member wins every shared stratum but has a strictly lower pooled rate. Each
    matchup row contains both records, so no shuffle is needed.
    """
    count_cols = [
        f"{count}_{side}" for side in "ab" for count in ("successes", "trials")
    ]
    fields = ["shared", "wins_a", "wins_b", *count_cols]

    def add_stratum(acc: Column, stratum: Column) -> Column:
        stratum_counts = [
            F.col(f"record_{side}")[stratum][count]
            for side in "ab"
            for count in ("successes", "trials")
        ]
        comparison = compare_fractions(*stratum_counts)
        increments = [F.lit(1), comparison > 0, comparison < 0, *stratum_counts]
        return F.struct(
            *[
                (acc[name] + increment.cast("long")).alias(name)
                for name, increment in zip(fields, increments)
            ]
        )

    initial_totals = F.struct(*[F.lit(0).cast("long").alias(name) for name in fields])
    totals = F.aggregate(
        F.expr("array_intersect(map_keys(record_a), map_keys(record_b))"),
        initial_totals,
        add_stratum,
    )
    totals_df = matchups.withColumn("_totals", optimizer_barrier(totals)).select(
        *keys, "member_a", "member_b", "_totals.*"
    )
    metrics = {
        "pooled_a": safe_divide(*count_cols[:2]),
        "pooled_b": safe_divide(*count_cols[2:]),
        "reversal": F.expr("wins_b - wins_a") * compare_fractions(*count_cols)
        == F.col("shared"),
    }
    return totals_df.where("shared > 1").withColumns(metrics).drop(*count_cols)


def _add_side_suffix(records: DataFrame, side: str) -> DataFrame:
    return records.withColumnsRenamed(
        {"member": f"member_{side}", "record": f"record_{side}"}
    )
