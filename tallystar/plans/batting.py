"""Batting averages and Simpson's paradox: with uneven at-bats, a player can lead every season but trail overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.labels import rate_label
from tallystar.operators import matchups, stratified
from tallystar.operators.joins import lookup_join, measured
from tallystar.operators.ordered import first_per_group
from tallystar.operators.shrinkage import shrink_rates
from tallystar.plans.inputs import read_table
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.snapshots import save_result

_LEAGUE = "league_id"
_PLAYER = [_LEAGUE, "player_id"]
_BASEBALL_TERMS = {
    "successes": "hits",
    "trials": "at_bats",
    "trials_a": "at_bats_a",
    "trials_b": "at_bats_b",
    "member_a": "player_a",
    "member_b": "player_b",
    "stratum": "season",
    "strata": "seasons",
    "shared": "shared_seasons",
}


@scratch_scope()
def simpson_paradox_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare all player pairs in a league that share at least two seasons, flagging Simpson reversals."""
    result_df = matchups.detect_simpson_reversals(
        matchups.build_all_pairs_matchups(
            _read_player_records(spark, data_dir), _LEAGUE
        ),
        _LEAGUE,
    )
    return save_result(
        "simpson_paradox_study", result_df.withColumnsRenamed(_BASEBALL_TERMS), output
    )


def reversals_against_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each league's at-bats leader with its other players, flagging Simpson reversals."""
    records_df = _read_player_records(spark, data_dir)
    at_bats = F.expr(
        "aggregate(map_values(record), 0L, (total, season) -> total + season.trials)"
    )
    at_bat_leaders_df = first_per_group(
        records_df.withColumn("at_bats", at_bats),
        [F.desc("at_bats"), "member"],
        [_LEAGUE],
    )
    leader_ids_df = measured(
        at_bat_leaders_df.selectExpr(_LEAGUE, "member AS member_a")
    )
    pairs_df = lookup_join(
        records_df.selectExpr(_LEAGUE, "member AS member_b"), leader_ids_df, _LEAGUE
    )
    matchups_df = matchups.build_matchups_for_pairs(
        records_df, pairs_df.where("member_a != member_b"), _LEAGUE
    )
    return matchups.detect_simpson_reversals(matchups_df, _LEAGUE).withColumnsRenamed(
        _BASEBALL_TERMS
    )


def stratum_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all player pairs in a league by season and report who had the higher average."""
    matchups_df = matchups.build_all_pairs_matchups(
        _read_player_records(spark, data_dir), _LEAGUE
    )
    return matchups.stratum_winners(matchups_df, _LEAGUE).withColumnsRenamed(
        _BASEBALL_TERMS
    )


def named_pair_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Simpson reversals for each requested pair that shares at least two seasons in its league."""
    reversals_df = matchups.detect_simpson_reversals(
        _read_requested_matchups(spark, data_dir), "pair_id", _LEAGUE
    )
    return reversals_df.withColumnsRenamed(_BASEBALL_TERMS)


def named_pair_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested pair in every season that either played in its league, and report the winner."""
    winners_df = matchups.stratum_winners(
        _read_requested_matchups(spark, data_dir), "pair_id", _LEAGUE
    )
    return winners_df.withColumnsRenamed(_BASEBALL_TERMS)


def pooled_and_equal_weight_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's overall batting average and the unweighted mean of their season averages."""
    rates_df = stratified.compute_pooled_rates(
        _read_season_totals(spark, data_dir, _PLAYER), _PLAYER
    )
    return rates_df.withColumn(
        "pooled_label", rate_label("successes", "trials")
    ).withColumnsRenamed(_BASEBALL_TERMS)


def league_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's overall batting average."""
    rates_df = stratified.compute_pooled_rates(
        _read_season_totals(spark, data_dir, [_LEAGUE]), [_LEAGUE]
    )
    return rates_df.drop("equal_weight_rate").withColumnsRenamed(_BASEBALL_TERMS)


def mix_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's weight in, and contribution to, a player's overall average."""
    contributions_df = stratified.decompose_pooled_rates(
        _read_season_totals(spark, data_dir, _PLAYER), _PLAYER, "season"
    )
    return contributions_df.drop("successes").withColumnsRenamed(_BASEBALL_TERMS)


def batting_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink career averages towards a prior fitted to all players. Players with fewer at-bats are shrunk more."""
    career_totals_df = stratified.aggregate_rate_cells(
        _read_valid_batting_lines(spark, data_dir), ["player_id"], "hits", "at_bats"
    )
    return shrink_rates(
        career_totals_df.withColumnsRenamed(_BASEBALL_TERMS), "hits", "at_bats"
    )


def _read_valid_batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batting lines, dropping duplicates and rows with invalid hit or at-bat counts."""
    return (
        read_table(spark, data_dir, "batting_lines")
        .where("at_bats > 0 AND hits BETWEEN 0 AND at_bats")
        .distinct()
    )


def _read_season_totals(
    spark: SparkSession, data_dir: str, group: list[str]
) -> DataFrame:
    return stratified.aggregate_rate_cells(
        _read_valid_batting_lines(spark, data_dir),
        [*group, "season"],
        "hits",
        "at_bats",
    )


def _read_requested_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build matchups for requested pairs of two different players in the given league, preserving player order."""
    requests_df = read_table(spark, data_dir, "player_pairs").where(
        "player_a != player_b"
    )
    pairs_df = requests_df.withColumnsRenamed(
        {"player_a": "member_a", "player_b": "member_b"}
    )
    return matchups.build_matchups_for_pairs(
        _read_player_records(spark, data_dir), pairs_df, _LEAGUE
    )


def _read_player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return matchups.build_member_records(
        _read_season_totals(spark, data_dir, _PLAYER), _LEAGUE, "player_id", "season"
    )
