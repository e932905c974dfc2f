"""Check randomised, approximate and iterative jobs against their error bounds or a brute-force implementation."""

import math
from collections import defaultdict
from decimal import Decimal
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import Row, SparkSession
from pytest import approx

from tallystar.plans import batting, job_search, portfolio, readings, wealth
from tallystar.plans.common_sql import CONTRACT_PRODUCT_JOIN, SIGNING_YEAR
from tests.support import brute_force
from tests.support.results import table_to_rows, run_sql
from tests.support.sessions import SCENARIOS


class ScenarioTables(NamedTuple):
    spark: SparkSession
    folder: str

    def run(self, job) -> list[Row]:
        return job(self.spark, self.folder).collect()

    def query(self, sql: str) -> list[tuple]:
        return table_to_rows(run_sql(self.folder, sql))

    def groups(self, sql: str) -> dict:
        """Run a query that returns (key, value) rows and map each key to its sorted values."""
        values_by_key = defaultdict(list)
        for key, value in self.query(sql):
            values_by_key[key].append(value)
        return {key: sorted(values) for key, values in values_by_key.items()}


@pytest.fixture(params=SCENARIOS)
def tables(request):
    return ScenarioTables(*map(request.getfixturevalue, SCENARIOS[request.param]))


def is_within_binomial_tolerance(count: int, trials: int, probability: float) -> bool:
    return (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 2
    )


def test_campaign_arm_assignment_matches_weights_in_every_channel(tables):
    arm_by_client = dict(tables.run(portfolio.weighted_assign))
    clients_by_channel = tables.groups(
        "SELECT acquisition_channel, client_sk FROM dim_client"
    )
    assert sorted(arm_by_client) == sorted(
        client for clients in clients_by_channel.values() for client in clients
    )
    for clients in [
        *clients_by_channel.values(),
        list(arm_by_client),
        sorted(arm_by_client)[: len(arm_by_client) // 2],
    ]:
        for arm, probability in {"a": 0.48, "b": 0.48, None: 0.04}.items():
            assert is_within_binomial_tolerance(
                sum(arm_by_client[client] == arm for client in clients),
                len(clients),
                probability,
            )


def test_stratified_sample_matches_sampling_rate_per_stratum(tables):
    sample = [tuple(row) for row in tables.run(portfolio.stratified_sample)]
    contracts = tables.query(
        "SELECT contract_sk, status, contract_value, IF(status = 'Cancelled', 0.97, 0.05)::DOUBLE FROM fact_contracts"
    )
    assert len(set(sample) & set(contracts)) == len(sample)
    for rate in (0.97, 0.05):
        assert is_within_binomial_tolerance(
            sum(row[3] == rate for row in sample),
            sum(row[3] == rate for row in contracts),
            rate,
        )


def test_approximate_percentiles_are_within_rank_error(tables):
    wealth_by_period = tables.groups(
        "SELECT period_no, wealth FROM wealth_panel WHERE isfinite(wealth)"
    )
    rows = tables.run(wealth.approx_wealth_quantiles)
    assert sorted(row[:2] for row in rows) == [
        (period, p) for period in sorted(wealth_by_period) for p in wealth.PERCENTS
    ]
    for period, percent, n, estimate in rows:
        assert n == len(wealth_by_period[period])
        assert (
            np.searchsorted(wealth_by_period[period], estimate, "left")
            <= (percent / 100 + 0.001) * n + 1
        )
        assert (
            np.searchsorted(wealth_by_period[period], estimate, "right")
            >= (percent / 100 - 0.001) * n - 1
        )


def test_approximate_gini_is_within_tolerance(tables):
    amounts_by_category = tables.groups(
        f"SELECT unnest([product_category, NULL]), contract_value FROM {CONTRACT_PRODUCT_JOIN} WHERE contract_value >= 0"
    )
    assert {row[0]: row[1:] for row in tables.run(portfolio.approx_gini)} == {
        category: (
            len(values),
            sum(values),
            approx(brute_force.gini(values), abs=0.001),
        )
        for category, values in amounts_by_category.items()
    }


def test_approximate_distinct_client_counts_are_within_tolerance(tables):
    exact_counts = tables.query(
        f"""SELECT region, year_num, count(*), count(DISTINCT client_sk)
            FROM (SELECT *, {SIGNING_YEAR} AS year_num FROM fact_contracts JOIN dim_adviser USING (adviser_sk))
            GROUP BY region, ROLLUP (year_num)"""
    )
    assert {
        row[:3]: row[3] for row in tables.run(portfolio.approx_distinct_clients)
    } == {row[:3]: approx(row[3], rel=0.05) for row in exact_counts}


def test_bootstrap_error_matches_analytic_standard_error(tables):
    amounts_by_category = tables.groups(
        f"SELECT product_category, contract_value::DOUBLE FROM {CONTRACT_PRODUCT_JOIN}"
    )
    rows = tables.run(portfolio.bootstrap_mean_error)
    assert {row.product_category: row.n for row in rows} == {
        key: len(values) for key, values in amounts_by_category.items()
    }
    for row in rows:
        values = amounts_by_category[row.product_category]
        expected_std_error = np.std(values) / math.sqrt(row.n)
        assert row.mean_value == approx(np.mean(values))
        if row.n < 30:
            assert (row.std_error, row.band_low, row.band_high) == (None, None, None)
        else:
            assert row.std_error == approx(expected_std_error, rel=0.3)
            assert (row.band_low + row.band_high) / 2 == approx(
                row.mean_value, abs=expected_std_error / 2
            )
            assert row.band_high - row.band_low == approx(2 * row.std_error)


def test_quantile_map_applies_each_inverse_cdf_to_mid_ranks(tables):
    from_clause = "FROM sample_draws WHERE isfinite(x)"
    values_by_series = {
        key: np.array(values)
        for key, values in tables.groups(f"SELECT series, x {from_clause}").items()
    }
    draws = dict(tables.query(f"SELECT draw_id, x {from_clause}"))
    rows = tables.run(readings.quantile_map)
    assert sorted(row.draw_id for row in rows) == sorted(draws)
    for row in rows:
        values, x = values_by_series[row.series], draws[row.draw_id]
        u = (
            (values.searchsorted(x, "left") + values.searchsorted(x, "right"))
            / 2
            / len(values)
        )
        expected = (
            u,
            math.tan(math.pi * (u - 0.5)),
            -2 * math.log(1 - u),
            NormalDist().inv_cdf(u),
        )
        assert row[2:] == approx(expected, rel=1e-10, abs=0)


def test_model_distance_matches_kolmogorov_smirnov_statistic(tables):
    model_cdfs = {
        "uniform": lambda x: np.clip(x, 0, 1),
        "resonance": lambda x: 0.5 + np.arctan(x) / math.pi,
        "normal": np.vectorize(NormalDist().cdf),
        "exponential": lambda x: 1 - np.exp(-np.maximum(x, 0) / 2),
        "beta": lambda x: 1 - (1 - np.clip(x, 0, 1)) ** 5 * (1 + 5 * np.clip(x, 0, 1)),
    }
    expected = {}
    for series, values in tables.groups(
        "SELECT series, x FROM sample_draws WHERE isfinite(x)"
    ).items():
        if series in model_cdfs:
            cdf_values = model_cdfs[series](np.array(values))
            ecdf_steps = np.linspace(0, 1, len(values) + 1)
            distance = max(
                np.max(cdf_values - ecdf_steps[:-1]),
                np.max(ecdf_steps[1:] - cdf_values),
            )
            expected[series] = (
                len(values),
                approx(distance),
                distance * math.sqrt(len(values)) > 1.3581,
            )
    assert {row[0]: row[1:] for row in tables.run(readings.model_distances)} == expected


def test_cauchy_fit_converges_to_maximum_likelihood(tables):
    values_by_series = tables.groups(
        "SELECT series, x FROM sample_draws WHERE isfinite(x)"
    )
    rows = tables.run(readings.resonance_peak_fit)
    assert {row.series: row.n for row in rows} == {
        key: len(values) for key, values in values_by_series.items()
    }
    for row in rows:
        values = np.array(values_by_series[row.series])
        if 2 * np.unique_counts(values).counts.max() >= len(values):
            assert row[2:] == (None, None, None)
        else:
            peak, full_width, mean_log_likelihood = brute_force.cauchy_fit(values)
            assert (row.peak, row.full_width) == approx(
                (peak, full_width), abs=1e-4 * full_width
            )
            assert row.mean_log_likelihood == approx(mean_log_likelihood, abs=1e-8)


def test_fitted_likelihoods_match_high_precision_reference(tables):
    searches = tables.query(
        """SELECT role_type, count(*) FILTER (outcome = 'rejection'), count(*) FILTER (outcome <> 'rejection')
           FROM (SELECT DISTINCT * FROM application_outcomes)
           WHERE role_type IN ('A', 'B', 'C') AND outcome IS NOT NULL GROUP BY role_type, applicant_id"""
    )
    priors = {role: Decimal(str(job_search.PRIORS[role])) for role, _, _ in searches}
    priors, likelihood_if_fit, likelihood_if_unfit = brute_force.two_class_fit(
        searches, priors, Decimal("0.55"), Decimal("0.92"), 20
    )
    assert {
        row[0]: row[1:] for row in tables.run(job_search.outcome_likelihood_fit)
    } == {
        role: approx(
            (
                sum(search[0] == role for search in searches),
                *map(float, (prior, likelihood_if_fit, likelihood_if_unfit)),
            ),
            rel=1e-9,
        )
        for role, prior in priors.items()
    }


def test_shrinkage_uses_maximum_likelihood_prior(tables):
    career_totals = tables.query(
        """SELECT player_id, sum(hits)::BIGINT, sum(at_bats)::BIGINT FROM (SELECT DISTINCT * FROM batting_lines)
           WHERE at_bats > 0 AND hits BETWEEN 0 AND at_bats GROUP BY player_id"""
    )
    rows = tables.run(batting.batting_rate_shrinkage)
    assert sorted(row[:3] for row in rows) == sorted(career_totals)
    assert len({row[3:5] for row in rows}) <= 1
    for _, hits, at_bats, a, b, shrunk_rate in rows:
        assert shrunk_rate == approx((hits + a) / (at_bats + a + b))
    for row in rows[:1]:
        assert (
            brute_force.beta_prior_likelihood_gap(
                [career[1:] for career in career_totals], row.prior_a, row.prior_b
            )
            < 1e-4
        )
