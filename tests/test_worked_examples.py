"""Test operators against hand-computed results on small DataFrames, focusing on boundary values."""

import math
from decimal import Decimal
from fractions import Fraction
from random import Random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallystar.functions.distributions import Binomial, Cauchy, Exponential
from tallystar.operators import (
    attribution,
    diagnostics,
    histograms,
    ledgers,
    model_checks,
    panels,
    pareto,
    percentiles,
    stability,
    stratified,
)
from tallystar.plans import betting
from tallystar.warehouse import rules
from tests.support.results import collect_sorted, values

PANEL_SCHEMA = "member int, period int, x double"
CELLS_SCHEMA = "g string, stratum string, successes bigint, trials bigint"
LEDGER = ledgers.LedgerSpec(["g", "who"], "step", "stake", "change", Decimal(10))


@pytest.fixture(scope="module")
def numbers(table):
    return lambda *xs, dtype="double": table([(x,) for x in xs], f"x {dtype}")


def close(rows):
    return [approx(row, abs=1e-12) for row in rows]


def test_shocks_counts_losses_at_threshold_and_flags_crash_on_majority(table):
    histories = [
        (100, 80, 64),
        (10, 8, 8),
        (6.25, 5, None),
        (100.1, 80.08, math.nan),
        (100, 80.01),
        (0, -5),
    ]
    rows = [
        (member, period, x)
        for member, history in enumerate(histories)
        for period, x in enumerate(history)
    ]
    rows += [(8, 0, 9), (8, 2, 1), (9, 6, 1e300), (9, 7, 1e-300)]
    result_df = panels.shocks(
        table(rows, PANEL_SCHEMA), "member", "period", "x", Fraction(1, 5)
    )
    assert collect_sorted(result_df) == close(
        [(1, 5, 4, -0.2, True), (2, 2, 1, -0.1, False), (7, 1, 1, -1, True)]
    )


def test_tier_transitions_assigns_ties_to_same_tier_and_skips_gaps(table):
    histories = [(5, 1, -0.0), (5, 2, 0.0), (5, 3, 9), (5, 4, None), (5, None, 7)]
    rows = [
        (member, period, x)
        for member, history in enumerate(histories)
        for period, x in enumerate(history)
    ]
    transitions_df = panels.tier_transitions(
        table(rows, PANEL_SCHEMA), "member", "period", "x", tiers=2
    )
    assert collect_sorted(transitions_df) == [
        (1, 1, 1, 2, 0.5),
        (1, 1, 2, 2, 0.5),
        (2, 1, 1, 2, 1.0),
        (2, 2, 2, 1, 1.0),
    ]


def test_pit_calibration_bins_include_lower_edge(numbers):
    readings_df = numbers(
        0.0, 2.407945608651872, 3.429596856183853, 5.626821433520071, 1e9
    ).withColumn("g", F.lit("e"))
    binned_df = model_checks.pit_calibration(
        readings_df, "x", "g", {"e": Exponential(2.0)}, bins=50
    )
    assert collect_sorted(binned_df.where("count > 0"), "bin", "lower_edge") == [
        (n, n / 50) for n in (0, 35, 41, 47, 49)
    ]


def test_box_plot_whiskers_end_at_observed_values_or_clamp_to_quartiles(numbers):
    assert collect_sorted(
        percentiles.compute_box_plot_stats(numbers(*range(20), 1000), "x")
    ) == [(21, 1, 5, 10, 15, 19, 2)]
    assert collect_sorted(percentiles.compute_box_plot_stats(numbers(0, 100), "x")) == [
        (2, 25, 25, 50, 75, 75, 2)
    ]


def test_trimmed_histogram_excludes_cutoff_unless_result_would_be_empty(numbers):
    trimmed_df = histograms.trimmed_histogram(
        numbers(0, 1, 2, 50, 90), "x", 0.75, bins=2, untrimmed_bins=1
    )
    assert collect_sorted(trimmed_df, "lower_edge", "upper_edge", "count") == [
        (0, 1, 1),
        (1, 2, 2),
    ]
    constant_df = histograms.trimmed_histogram(
        numbers(7, 7), "x", 0.75, bins=2, untrimmed_bins=1
    )
    assert collect_sorted(constant_df, "lower_edge", "upper_edge", "count") == [
        (6.5, 7.5, 2)
    ]


def test_winsorize_clips_to_interpolated_percentiles(numbers):
    clipped_df = percentiles.winsorize(
        numbers(0, 10, 20, 30, 1030, math.nan), "x", "y", 0.125, 0.875
    )
    assert values(clipped_df, "y", "x") == [5, 10, 20, 30, 530]


def test_tail_cohorts_include_values_equal_to_threshold(numbers):
    cohorts_df = percentiles.select_tail_cohorts(
        numbers(1, 2, 2, 2, 9), "x", 0.25, ("low", "high")
    )
    assert collect_sorted(
        cohorts_df.groupBy("cohort", "threshold").agg(F.sum("x"))
    ) == [("high", 2, 15), ("low", 2, 7)]


def test_pareto_survival_curve_with_two_tail_values(numbers):
    alpha = 2 / math.log(10 / 4)
    curve_df = pareto.pareto_survival_curve(
        numbers(1, 1, 2, 4, 10), "x", 0.5, [], points=5
    )
    fitted = [1, 1, (4 / 6) ** alpha, (4 / 8) ** alpha, math.exp(-2)]
    expected = zip(
        range(5),
        [2, 4, 6, 8, 10],
        [0.4, 0.2, 0.2, 0.2, 0],
        fitted,
        [0.4 * prob for prob in fitted],
    )
    assert collect_sorted(curve_df) == close(expected)


def test_continuous_model_is_renormalized_to_open_interval(numbers):
    fit_df = model_checks.compare_continuous_model(
        numbers(-1, -0.5, 0, 0.5, 0.9, 1), "x", Cauchy(0.0, 2.0), 2, (-1, 1)
    )
    density = 1 / (math.pi * 1.25) / 0.5
    expected = [(0, 0.25, density, -0.25), (1, 0.75, density, 0)]
    assert collect_sorted(
        fit_df, "bin", "density", "model_density", "cumulative_gap"
    ) == close(expected)


def test_count_model_residuals_include_unobserved_counts(numbers):
    normal_pdf = NormalDist(1, math.sqrt(0.5)).pdf
    assert collect_sorted(
        model_checks.count_model_residuals(
            numbers(0, 2, 2, 2, dtype="int"), "x", Binomial(2, 0.5)
        )
    ) == close(
        [
            (0, 0.25, 0, 0.25 - 1 / math.e, 0.25 - normal_pdf(0)),
            (1, 0, -0.5, -1 / math.e, -normal_pdf(1)),
            (2, 0.75, 0.5, 0.75 - 0.5 / math.e, 0.75 - normal_pdf(2)),
        ]
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [((0, 2, 3, 3), (1.5, "binomial")), ((0, 2, 2, 4), (2, "poisson"))],
)
def test_dispersion_check_picks_closer_model_and_breaks_ties_toward_binomial(
    numbers, counts, expected
):
    result_df = model_checks.dispersion_check(
        numbers(*counts, dtype="int"), "x", Binomial(4, 0.5)
    )
    assert collect_sorted(result_df, "variance", "closer_model") == [expected]


def test_error_scaling_drops_partial_blocks_and_requires_at_least_two_blocks(table):
    readings_df = table(enumerate([0, 2, 2, 4, 4, 6, 6, 8, 1000]), "step int, x int")
    result_df = stability.compute_error_scaling(readings_df, "x", ["step"], [2, 4, 8])
    assert collect_sorted(result_df) == close(
        [(2, 4, math.sqrt(5), math.sqrt(5)), (4, 2, 2, math.sqrt(2.5))]
    )


def test_replicate_stability_ignores_null_and_nan(numbers):
    result_df = stability.compute_replicate_stability(
        numbers(0.2, 0.6, None, math.nan), "x", F.lit(0.5)
    )
    assert collect_sorted(result_df) == close([(2, 0.4, 0.2, 0.5, 0.3)])


def test_prior_sweep_from_zero_to_one(table):
    rates_df = table(
        [(0.9, 0.1), (None, 0.1)], "sensitivity double, false_positive_rate double"
    )
    sweep_df = diagnostics.prior_sweep(rates_df, 0.0, 1.0, points=3)
    assert collect_sorted(sweep_df, "prior", "posterior_1", "posterior_2") == close(
        [(0, 0, 0), (0.5, 0.9, 81 / 82), (1, 1, 1)]
    )


def test_stratum_contributions_sum_to_pooled_rate(table):
    result_df = stratified.decompose_pooled_rates(
        table([("a", "x", 5, 10), ("a", "y", 3, 30)], CELLS_SCHEMA), ["g"], "stratum"
    )
    assert collect_sorted(result_df, "weight", "start_offset", "contribution") == close(
        [(0.25, 0, 0.125), (0.75, 0.25, 0.075)]
    )


def test_mix_adjusted_rate_ratio_is_one_when_only_stratum_mix_differs(table):
    cells = [
        ("a", "hard", 45, 90),
        ("a", "easy", 1, 10),
        ("b", "hard", 5, 10),
        ("b", "easy", 9, 90),
    ]
    rates_df = stratified.compute_mix_adjusted_rates(
        table(cells, CELLS_SCHEMA), ["g"], "stratum"
    )
    assert collect_sorted(
        rates_df, "pooled_rate", "expected_rate", "rate_ratio"
    ) == close([(0.14, 0.14, 1), (0.46, 0.46, 1)])


def test_rate_change_decomposition_detects_simpsons_paradox(table):
    cells = [
        ("a", "hard", 5, 10, 1),
        ("a", "easy", 18, 90, 1),
        ("a", "hard", 36, 90, 2),
        ("a", "easy", 1, 10, 2),
    ]
    cells += [("a", "new", 1, 1, 2), ("a", "hard", 1, 2, 4), ("a", "easy", 1, 2, 4)]
    result_df = stratified.decompose_rate_change(
        table(cells, f"{CELLS_SCHEMA}, year int"), ["g"], "year", "stratum"
    )
    assert collect_sorted(result_df.drop("g")) == close(
        [(2, 2, 0.23, 0.37, -0.1, 0.24, True)]
    )


def test_posterior_forecast_uses_only_earlier_periods(table):
    items = [
        ("a", 1, True),
        ("a", 1, False),
        ("b", 1, True),
        *[("a", 2, False)] * 3,
        ("b", 2, True),
        ("c", 2, True),
    ]
    items = table(items, "source string, year int, bad boolean")
    result_df = attribution.forecast_source_posteriors(
        items, "source", "year", F.col("bad")
    )
    assert collect_sorted(
        result_df.where("year = 2"), "source", "prior_rate", "posterior", "observed"
    ) == close([("a", 0.5, 0.6, 0), ("b", 1, 0.4, 0.5), ("c", None, None, 0.5)])


def test_cohort_outcome_mean_is_zero_for_empty_subgroup(table):
    members = [
        ("a", True, 2, 1.0),
        ("a", True, 4, 2.0),
        ("a", False, 9, 12.0),
        ("b", None, 5, 3.0),
    ]
    result_df = ledgers.summarize_cohort_outcomes(
        table(members, "g string, lost boolean, n int, x double"),
        ["g"],
        "lost",
        "n",
        "x",
    )
    assert collect_sorted(result_df) == close(
        [("a", 3, 2, 1, 2 / 3, 3, 5, 12, 2), ("b", 1, 0, 1, 0, 0, 3, 3, 3)]
    )


@pytest.fixture(scope="module")
def sessions(table):
    bets_by_player = {
        1: [(10, -4), (7, 7), (1, 1)],
        2: [(10, 5), (15, -15)],
        3: [(1, 1)],
        4: [(11, 11)],
    }
    rows = [
        ("g", player_id, 10 * step, *bet)
        for player_id, bets in bets_by_player.items()
        for step, bet in enumerate(bets)
    ]
    return table(rows, "g string, who int, step int, stake int, change int")


def test_sampled_histories_span_opening_balance_to_last_completed_step(sessions):
    histories_df = ledgers.sample_balance_histories(
        sessions, LEDGER, ["g"], survivors=1, ruined=2
    )
    expected = [(1, 0, 10), (1, 1, 6), (2, 0, 10), (2, 1, 15), (2, 2, 0), (4, 0, 10)]
    assert collect_sorted(histories_df, "who", "steps_done", "balance") == expected


def test_survival_curve_counts_sessions_as_at_risk_until_censored(sessions):
    curve_df = ledgers.survival_curve(
        ledgers.find_first_shortfall(sessions, LEDGER), ["g"]
    )
    assert collect_sorted(curve_df) == [
        ("g", 1, 4, 1, 1, 0.75),
        ("g", 2, 2, 1, 1, 0.375),
    ]


def test_martingale_backtest_matches_sequential_simulation(large_table):
    def simulate_martingale(outcomes):
        balance = peak = Decimal("0.65")
        stake, wins = Decimal("0.10"), 0
        for bets_played, won in enumerate(outcomes):
            if stake > balance:
                return True, bets_played, wins, balance, peak
            balance, stake = (
                (balance + stake, Decimal("0.10"))
                if won
                else (balance - stake, 2 * stake)
            )
            wins, peak = wins + won, max(peak, balance)
        return False, len(outcomes), wins, balance, peak

    rng = Random(0)
    games = [
        [rng.random() < 0.6 for _ in range(rng.randrange(1, 30))] for _ in range(80)
    ]
    rows = [
        (player_id, step, won)
        for player_id, outcomes in enumerate(games)
        for step, won in enumerate(outcomes)
    ]
    bets_df = large_table(rows, "who int, step int, won boolean")
    result_df = ledgers.backtest_martingale(
        bets_df, ["who"], "step", "won", Decimal("0.65"), Decimal("0.10")
    )
    assert collect_sorted(result_df) == [
        (player_id, *simulate_martingale(outcomes))
        for player_id, outcomes in enumerate(games)
    ]


@pytest.mark.parametrize("tables", ["table", "large_table"])
def test_martingale_backtest_handles_null_keys_null_outcomes_and_streaks_across_partitions(
    request, tables
):
    games = {None: "WL?W?", 1: "??", 2: "W?L?", 3: "W" * 30 + "L" * 30 + "W"}
    games |= {4: "LLL" + "?" * 30 + "W??", 5: "?" * 30 + "W"}
    outcome_by_code = {"W": True, "L": False, "?": None}
    rows = [
        (player_id, step, outcome_by_code[code])
        for player_id, codes in games.items()
        for step, code in enumerate(codes)
    ]
    bets_df = request.getfixturevalue(tables)(rows, "who int, step int, won boolean")
    assert collect_sorted(
        ledgers.backtest_martingale(
            bets_df, ["who"], "step", "won", Decimal(7), Decimal(1)
        )
    ) == [
        (None, False, 3, 2, 9, 9),
        (1, None, None, None, None, None),
        (2, False, 3, 1, 7, 8),
        (3, True, 35, 30, 6, 37),
        (4, True, 3, 0, 0, 7),
        (5, False, 31, 1, 8, 8),
    ]


def test_both_martingale_strategies_skip_duplicate_and_invalid_flips(
    large_spark, large_table, tmp_path
):
    games = {None: ["tails"] * 14, 1: [None, "Heads", *["heads"] * 40], 2: ["edge", ""]}
    rows = [
        (bettor_id, step, landed)
        for bettor_id, flips in games.items()
        for step, landed in enumerate(flips)
    ]
    ledger_df = large_table(rows * 2, "bettor_id bigint, step_no bigint, landed string")
    ledger_df.write.parquet(str(tmp_path / "bet_ledger.parquet"))
    assert collect_sorted(
        betting.martingale_backtest(large_spark, str(tmp_path), str(tmp_path / "out"))
    ) == [
        ("classic", None, True, 13, 0, Decimal("180.90"), 1000),
        ("classic", 1, False, 40, 40, 1004, 1004),
        ("modified", None, True, 13, 0, Decimal("180.90"), 1000),
        ("modified", 1, True, 14, 1, 181, Decimal("1000.10")),
    ]


def test_derived_measures_round_half_away_from_zero(table):
    products_df = table(
        [(1, "Pension"), (2, "Investment"), (3, "Leasing")],
        "product_sk int, product_category string",
    )
    messages = [(1, "0.10", None, 4), (1, "-0.10", None, 4), (1, "9.00", "1.250", 0)]
    messages += [(2, "0.25", None, 5), (3, "1", None, 1)]
    typed_df = table(
        messages,
        "product_sk int, contract_value string, commission_factor string, duration_months int",
    )
    typed_df = typed_df.withColumns(
        {name: F.col(name).cast("decimal(18,3)") for name in typed_df.columns[1:3]}
    )
    derived_df = rules.derive_measures(typed_df, products_df).selectExpr(
        "string(commission)", "string(premium_monthly)"
    )
    assert collect_sorted(derived_df) == [
        (None, None),
        ("-0.01", "-0.03"),
        ("0.01", None),
        ("0.01", "0.03"),
        ("0.56", None),
    ]


def test_audit_accepts_boundary_values_and_flags_out_of_range_values(table):
    amounts = [
        ("20000.00", "1200.01", "2000.01"),
        ("400000.00", "15999.99", "39999.99"),
        ("19999.99", "1000.00", "2000.00"),
        ("20000.00", "1200.02", "2000.02"),
    ]
    schema = "key int, contract_value decimal(18,2), commission decimal(18,2), premium_monthly decimal(18,2)"
    contracts_df = table(
        [(key, *map(Decimal, row)) for key, row in enumerate(amounts)], schema
    )
    violations_df = rules.audit_measures(
        contracts_df.selectExpr(
            "*", "'Pension' AS product_category", "10 AS duration_months"
        )
    )
    assert collect_sorted(violations_df, "key", "rule") == [
        (2, "value"),
        (3, "commission"),
        (3, "premium"),
    ]
