"""Test the statistical operators against hand-computed results and edge cases."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallystar.operators import (
    beliefs,
    diagnostics,
    inequality,
    ledgers,
    matchups,
    sampling,
    stratified,
)
from tallystar.operators.attribution import source_posteriors
from tallystar.operators.bootstrap import bootstrap_mean
from tallystar.operators.cauchy_fit import fit_cauchy
from tallystar.operators.histograms import histogram
from tallystar.operators.mixture_fit import fit_two_class_mixture
from tallystar.operators.naive_bayes import NaiveBayes
from tallystar.operators.pareto import fit_pareto_tail
from tallystar.operators.profiles import estimate_distinct_counts
from tallystar.operators.regression import fit_linear_regression
from tallystar.operators.shrinkage import fit_beta_prior
from tallystar.plans.job_search import MODEL
from tallystar.plans.screening import STATED_ACCURACY
from tests.support import brute_force
from tests.support.results import collect_sorted, values


@pytest.fixture
def numbers(table):
    return lambda xs: table(enumerate(map(float, xs)), "key int, x double")


def close(expected):
    return approx(expected, abs=1e-6)


def test_second_positive_result_increases_posterior(numbers):
    posteriors_df = numbers([0.001, 0.1]).select(
        STATED_ACCURACY.posterior("x", 1), STATED_ACCURACY.posterior("x", 2)
    )
    assert collect_sorted(posteriors_df) == [
        close((0.019049, 0.273645)),
        close((0.683099, 0.976645)),
    ]


def test_observed_equals_expected_when_population_matches_model(spark):
    population_df = spark.range(100_000).selectExpr(
        "id < 100 AS ill", "id BETWEEN 3 AND 5094 AS positive"
    )
    matrix_df = diagnostics.confusion_matrix(population_df, "ill", "positive")
    assert collect_sorted(matrix_df, "tp", "fn", "fp", "tn") == [(97, 3, 4_995, 94_905)]
    assert values(
        diagnostics.observed_vs_expected(matrix_df, F.lit(0.001), STATED_ACCURACY),
        "gap",
    ) == approx([0] * 4)


def test_belief_after_two_rejections_and_an_interview(table):
    outcomes = ["rejection", "rejection", None, "any other text"]
    events_df = table(
        [(1, step, 0.2, outcome) for step, outcome in enumerate(outcomes)],
        "id int, at int, prior double, outcome string",
    )
    trajectory = values(
        beliefs.belief_trajectory(events_df, MODEL, ["id"], ["at"]), "belief", "step_no"
    )
    assert trajectory == close([0.2, 0.130024, 0.082021, 0.334482])
    assert (
        values(beliefs.final_beliefs(events_df, MODEL, ["id"]), "belief")
        == trajectory[-1:]
    )
    assert values(
        beliefs.final_beliefs(events_df.where("outcome IS NULL"), MODEL, ["id"]),
        "belief_drop",
    ) == [0]


def test_attempts_needed_to_reach_target_probability(numbers):
    attempts_df = numbers([0.154, 0.117, 0.1096, 0, 1]).withColumn(
        "n", beliefs.attempts_to_target("x", 0.8)
    )
    assert values(attempts_df, "n", "key") == [10, 13, 14, None, 1]


def test_largest_supplier_has_highest_posterior_despite_lower_rate(table):
    suppliers_df = table(
        [(25, 0.10), (35, 0.06), (40, 0.07)], "volume int, rate double"
    )
    posteriors_df = source_posteriors(suppliers_df, "volume", "rate")
    assert values(posteriors_df, "posterior", "volume") == close(
        [0.337838, 0.283784, 0.378378]
    )
    assert values(posteriors_df, "total_probability") == approx([0.074] * 3)


def test_detects_simpsons_paradox_across_seasons(table):
    player_stats = {
        1: [(12, 48), (183, 582), (190, 654)],
        2: [(104, 411), (45, 140), (163, 495)],
    }
    stats_df = table(
        [
            (0, player, season, *stats)
            for player, seasons in player_stats.items()
            for season, stats in enumerate(seasons)
        ],
        "league int, player int, season int, successes int, trials int",
    )
    rates = collect_sorted(
        stratified.compute_pooled_rates(stats_df, ["player"]),
        "player",
        "pooled_rate",
        "equal_weight_rate",
    )
    assert rates == [close((1, 0.299844, 0.284984)), close((2, 0.298279, 0.301254))]

    records_df = matchups.build_member_records(stats_df, "league", "player", "season")
    matchup_df = matchups.build_matchups_for_pairs(
        records_df,
        table([(0, 1, 2)], "league int, member_a int, member_b int"),
        "league",
    )
    assert values(matchups.stratum_winners(matchup_df, "league"), "winner") == [2, 2, 2]
    assert collect_sorted(
        matchups.detect_simpson_reversals(matchup_df, "league"),
        "wins_a",
        "wins_b",
        "reversal",
    ) == [(0, 3, True)]


def test_histogram_matches_numpy_on_bin_edges(numbers):
    assert values(
        histogram(numbers([0, 0.6, 1]), "x", 5, bounds=(0, 1)), "count", "bin"
    ) == [1, 0, 1, 0, 1]
    tenths = np.round(np.arange(-30, 41) / 10, 1)
    assert (
        values(histogram(numbers(tenths), "x", 70), "count", "bin")
        == np.histogram(tenths, 70)[0].tolist()
    )


def test_histogram_of_constant_column_widens_range_and_keeps_empty_bins(numbers):
    bins = collect_sorted(
        histogram(numbers([3, 3]), "x", 4), "lower_edge", "count", "cumulative"
    )
    assert bins == [(2.5, 0, 0), (2.75, 0, 0), (3.0, 2, 1), (3.25, 0, 1)]


def test_constant_column_has_null_correlation_across_partitions(spark):
    points_df = spark.range(0, 37, numPartitions=5).selectExpr("id", "0.1D AS flat")
    assert collect_sorted(fit_linear_regression(points_df, "flat", "id")) == [
        (37, None, None, None)
    ]
    assert collect_sorted(fit_linear_regression(points_df, "id", "flat")) == [
        (37, approx(0), approx(0.1), None)
    ]


def test_gini_and_lorenz_curve_ignore_negative_and_nan_values(numbers):
    df = numbers([3, 1, 4, 2, -1, math.nan])
    assert collect_sorted(inequality.gini(df, "x")) == [(4, 0.25)]
    assert values(inequality.lorenz_curve(df, "x", "key"), "value_share", "i") == [
        0.1,
        0.3,
        0.6,
        1,
    ]


def test_top_share_by_threshold_and_by_rank_differ_when_all_values_tie(numbers):
    summary_df = inequality.inequality_summary(numbers([10] * 100), "x")
    assert collect_sorted(
        summary_df, "gini", "top_share_by_threshold", "top_share_by_rank"
    ) == [(0, 1, 0.01)]


def test_pareto_tail_fit_on_geometric_sequence(numbers):
    fit_df = fit_pareto_tail(numbers([0.5] * 16 + [1, 2, 4, 8]), "x")
    assert collect_sorted(fit_df, "threshold", "tail_n", "scale", "alpha") == [
        close((0.6, 4, 1, 0.961797))
    ]


def test_martingale_hits_shortfall_after_thirteen_losses(table):
    stakes = [Decimal("0.10") * 2**step for step in range(14)]
    bets_df = table(
        [(1, step, x, -x) for step, x in enumerate(stakes)],
        "id int, step int, stake decimal(18,2), won decimal(18,2)",
    )
    ledger_spec = ledgers.LedgerSpec(["id"], "step", "stake", "won", Decimal(1000))
    outcome_cols = ("ruined", "steps_completed", "final_balance")
    assert collect_sorted(
        ledgers.find_first_shortfall(bets_df, ledger_spec), *outcome_cols
    ) == [(True, 13, Decimal("180.90"))]

    affordable_df = bets_df.where("step < 13")
    assert collect_sorted(
        ledgers.find_first_shortfall(affordable_df, ledger_spec), *outcome_cols
    ) == [(False, 13, Decimal("180.90"))]
    streaks_df = ledgers.find_loss_streaks(
        affordable_df, ["id"], "step", "won", Decimal(1000)
    )
    assert collect_sorted(streaks_df, "exposure", "next_stake", "over_budget") == [
        (approx(819.1), approx(819.2), True)
    ]


def test_higher_sampling_rate_yields_superset_regardless_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("id", "string(id % 2) AS kind")
    small_sample_df = sampling.stratified_sample(
        df, "id", "kind", {"0": 0.1}, 0.0, seed=1
    )
    large_sample_df = sampling.stratified_sample(
        df.repartition(3), "id", "kind", {"0": 0.2}, 1.0, seed=1
    )
    assert set(values(small_sample_df, "id")) | set(range(1, 5_000, 2)) < set(
        values(large_sample_df, "id")
    )
    assert set(values(small_sample_df, "kind")) == {"0"}


def test_zero_weight_category_is_never_assigned(spark):
    assigned_df = sampling.weighted_assign(
        spark.range(2_000), "id", "arm", {"never": 0, "a": 3, None: 1, "nor": 0}, seed=1
    )
    assert set(values(assigned_df, "arm")) == {"a", None}


def test_bootstrap_mean_is_independent_of_partitioning(spark):
    df = spark.range(3_000).withColumn("x", F.sqrt("id"))
    single_partition, multi_partition = (
        bootstrap_mean(df.repartition(n), "x", "id", resamples=50).first()
        for n in (1, 5)
    )
    assert tuple(single_partition) == approx(tuple(multi_partition), rel=1e-9)
    assert (
        bootstrap_mean(df.withColumn("x", F.lit(1e15 / 3)), "x", "id").first().std_error
        == 0
    )


def test_distinct_estimates_beyond_sketch_size_are_independent_of_partitioning(spark):
    df = spark.range(200_000).selectExpr(
        "'all' AS region", "id % 2 AS year", "id DIV 2 AS client"
    )
    single_partition, multi_partition = (
        collect_sorted(
            estimate_distinct_counts(df.repartition(n), "client", ["region"], "year")
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert [row[-1] for row in single_partition] == approx([100_000] * 3, rel=0.04)


def test_cauchy_fit_handles_flat_likelihoods_and_extreme_scales(table):
    rng = np.random.default_rng(3)
    samples = {
        "three points": np.array([0.0, 1.0, 1000.0]),
        "two clusters": np.concatenate([rng.normal(-10, 1, 20), rng.normal(10, 1, 20)]),
        "almost half tied": np.concatenate([np.zeros(49), rng.normal(5, 1, 51)]),
        "tiny": 1e-20 * rng.standard_cauchy(50),
        "vast": 1e30 * (7 + rng.standard_cauchy(50)),
    }
    rows = [(name, x) for name, sample in samples.items() for x in sample.tolist()]
    for fit in fit_cauchy(
        table(rows, "name string, x double"), "x", ["name"]
    ).collect():
        peak, full_width, _ = brute_force.cauchy_fit(samples.pop(fit.name))
        assert (fit.peak, fit.full_width) == approx(
            (peak, full_width), rel=0, abs=1e-4 * full_width
        )
    assert not samples


def test_cauchy_fit_terminates_at_double_precision_limit(table):
    rows = [("adjacent", 3.25 + n * math.ulp(3.25)) for n in (0, 1, 4)]
    rows += [("ridge", x) for x in (0.0, 1e-9, 5.0, 5.0 + 3e-9)]
    fits = {
        fit.name: fit
        for fit in fit_cauchy(
            table(rows, "name string, x double"), "x", ["name"]
        ).collect()
    }
    assert fits["adjacent"].full_width / math.ulp(3.25) == approx(
        brute_force.cauchy_fit(np.array([0, 1, 4]))[1], 1e-4
    )
    assert fits["ridge"].mean_log_likelihood == approx(-math.log(5 * math.pi))


def test_two_class_mixture_handles_probabilities_of_one(table):
    entities = [("a", 3, 0), ("a", 5_000, 0), ("b", 1, 0)]
    fit_kwargs = {
        "priors": {"a": 0.25, "b": 0.5},
        "hit_if_true": 0.5,
        "hit_if_false": 0.75,
        "iterations": 3,
    }
    fit_df = fit_two_class_mixture(
        table(entities, "kind string, yes int, no int"),
        "kind",
        "yes",
        "no",
        **fit_kwargs,
    )
    priors, *_ = brute_force.two_class_fit(
        entities,
        {"a": Decimal(0.25), "b": Decimal(0.5)},
        Decimal(0.5),
        Decimal(0.75),
        3,
    )
    assert collect_sorted(fit_df) == [
        ("a", 2, approx(float(priors["a"])), 1, 1),
        ("b", 1, approx(float(priors["b"])), 1, 1),
    ]


@pytest.mark.parametrize(
    "records",
    [
        [(0, 10), (0, 500)],
        [(0, 40), (40, 40), (7, 7)],
        [(300, 1_000)] * 5,
        [(1, 1)],
        [(10**8, 10**9), (10**8 + 10**6, 10**9), (3, 10)],
    ],
    ids=["no successes", "all or nothing", "no spread", "one trial", "huge counts"],
)
def test_beta_prior_maximizes_likelihood_including_at_bounds(table, records):
    a, b = fit_beta_prior(
        table(records, "hits bigint, trials bigint"), "hits", "trials", (0.01, 10_000)
    )
    assert 0.01 <= min(a, b) and max(a, b) <= 10_000
    assert brute_force.beta_prior_likelihood_gap(records, a, b) < 1e-4


def test_reloaded_naive_bayes_model_scores_seen_and_unseen_values(
    spark, table, tmp_path
):
    training_df = table(
        [("red", True), ("red", True), ("red", False), ("blue", False), (None, False)],
        "colour string, hit boolean",
    )
    NaiveBayes.train(training_df, ["colour"], "hit").save(str(tmp_path))
    model = NaiveBayes.load(spark, str(tmp_path))
    scored_df = model.score(
        table([("green",), ("red",)], "colour string"), ["colour"], "p"
    )
    odds = [3 / 4 * (1 / 6) / (1 / 7), 3 / 4 * (3 / 6) / (2 / 7)]
    assert values(scored_df, "p", "colour") == approx([x / (1 + x) for x in odds])
