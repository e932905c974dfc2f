import math
from datetime import date
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pytest import approx

from tallystar.functions import dates, labels, numeric, odds, special
from tallystar.functions.distributions import (
    Beta,
    Binomial,
    Cauchy,
    Exponential,
    Normal,
    Poisson,
)
from tallystar.functions.randomness import keyed_uniform


@pytest.fixture
def apply(table):
    """Return a helper that evaluates a column function on inputs of one data type and collects the results in order."""

    def evaluate(function, inputs, data_type="double"):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        column_names = [f"c{index}" for index in range(len(rows[0]))]
        df = table(rows, ", ".join(f"{name} {data_type}" for name in column_names))
        return [
            row[0] for row in df.select(function(*map(F.col, column_names))).collect()
        ]

    return evaluate


def test_is_finite_is_false_for_nan_and_infinity(apply):
    inputs = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply(numeric.is_finite, inputs) == [True, True, False, False, False, None]


def test_percent_rounds_half_away_from_zero_without_double_rounding(apply):
    cases = {
        ("1", "800"): "0.13",
        ("-1", "800"): "-0.13",
        ("1", "-800"): "-0.13",
        ("4999999999.99", "100000000000000"): "0.00",
        ("999994", "100000"): "999.99",
        ("999995", "100000"): None,
        ("1e27", "0.01"): None,
        ("1", "0"): None,
    }
    results = apply(
        numeric.percent, [tuple(map(Decimal, case)) for case in cases], "decimal(38,2)"
    )
    assert results == [expected and Decimal(expected) for expected in cases.values()]


def test_compare_fractions_is_exact_beyond_double_precision(apply):
    big = 2**62
    cases = [
        (big - 1, big, big - 2, big - 1),
        (big - 2, big - 1, big - 1, big),
        (1, 3, 2, 6),
    ]
    assert apply(numeric.compare_fractions, cases, "bigint") == [1, -1, 0]


def test_clamp_preserves_null(apply):
    assert apply(lambda x: numeric.clamp(x, 0.0, 1.0), [-1.0, 0.5, 2.0, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]


def test_padded_id_does_not_truncate_long_ids(apply):
    assert apply(lambda n: labels.padded_id("C-", n, 7), [42, 12345678], "bigint") == [
        "C-0000042",
        "C-12345678",
    ]


def test_rate_labels_are_truncated(apply):
    assert apply(labels.rate_label, [(2, 3), (0, 5), (5, 5), (29, 100)], "bigint") == [
        ".666",
        ".000",
        ".1000",
        ".290",
    ]


def test_bucket_lower_bound_is_inclusive(apply):
    buckets = apply(
        lambda age: labels.bucket_label(age, [30, 45], ["young", "middle", "old"]),
        [-1, 29, 30, 44, 45],
        "int",
    )
    assert buckets == ["young", "young", "middle", "middle", "old"]


def test_map_lookup_unknown_key_returns_null_or_raises_when_strict(apply):
    assert apply(
        lambda key: labels.map_lookup(key, {"a": 1}), ["a", "A", None], "string"
    ) == [1, None, None]
    with pytest.raises(SparkRuntimeException, match="unknown key: A"):
        apply(
            lambda key: labels.map_lookup(key, {"a": 1}, strict=True),
            ["a", "A"],
            "string",
        )


def test_age_is_calendar_year_difference(apply):
    birth_dates = [date(1996, 12, 31), date(1997, 1, 1)]
    assert apply(
        lambda birth_date: dates.age_in_years(birth_date, date(2026, 1, 1)),
        birth_dates,
        "date",
    ) == [30, 29]


def test_posterior_preserves_degenerate_priors_and_is_null_when_undefined(apply):
    cases = [
        (0.0, 5.0),
        (1.0, -5.0),
        (0.2, 0.0),
        (0.2, math.inf),
        (0.2, -1e6),
        (0.0, math.inf),
        (0.5, math.log(3)),
    ]
    assert apply(odds.posterior, cases) == [0.0, 1.0, 0.2, 1.0, 0.0, None, approx(0.75)]


def test_keyed_uniform_is_uniform_and_uncorrelated_across_seeds_and_streams(spark):
    streams = [
        keyed_uniform(1, "a", "id"),
        keyed_uniform(2, "a", "id"),
        keyed_uniform(1, "b", "id"),
    ]
    draws = np.array(spark.range(20_000).select(streams).collect())
    assert np.sort(draws[:, 0]) == approx(np.linspace(0, 1, len(draws)), abs=0.02)
    assert np.corrcoef(draws.T) == approx(np.eye(3), abs=0.03)


def test_normal_cdf_has_double_precision(apply):
    points = [*np.linspace(-9, 9, 181).tolist(), -1e300, 1e300]
    assert apply(special.normal_cdf, points) == approx(
        [NormalDist().cdf(z) for z in points], abs=5e-15
    )


def test_normal_quantile_has_double_precision(apply):
    probabilities = [
        *np.linspace(0.001, 0.999, 99).tolist(),
        0.5,
        1e-9,
        1e-13,
        1 - 1e-13,
    ]
    assert apply(special.normal_quantile, probabilities) == approx(
        [NormalDist().inv_cdf(u) for u in probabilities], rel=1e-14, abs=0
    )


def test_log_gamma_ratio_is_accurate_for_small_and_large_arguments(apply):
    cases = [
        (x, step) for x in (1.0, 2.0, 37.0) for step in (0.0, 0.01, 1.0, 99.0, 20_000.0)
    ]
    expected = [math.lgamma(x + step) - math.lgamma(x) for x, step in cases]
    assert apply(special.log_gamma_ratio, cases) == approx(
        expected, rel=1e-13, abs=1e-13
    )
    assert apply(special.log_gamma_ratio, [(1e15, 1.0)]) == approx(
        [math.log(1e15)], rel=1e-14
    )


@pytest.mark.parametrize("model", [Normal(1, 2), Exponential(2), Cauchy(-1, 3)])
def test_quantile_is_inverse_of_cdf(apply, model):
    probabilities = [0.001, 0.25, 0.5, 0.9]
    assert apply(model.cdf, apply(model.quantile, probabilities)) == approx(
        probabilities, abs=1e-14
    )


@pytest.mark.parametrize(
    "model", [Normal(1, 2), Exponential(2), Cauchy(-1, 3), Beta(2, 5), Beta(4, 1)]
)
def test_pdf_is_derivative_of_cdf(apply, model):
    points = np.array([-0.5, 0.1, 0.7, 1.5])
    cdf_delta = np.subtract(
        apply(model.cdf, (points + 1e-6).tolist()),
        apply(model.cdf, (points - 1e-6).tolist()),
    )
    assert apply(model.pdf, points.tolist()) == approx(cdf_delta / 2e-6, abs=1e-7)


def test_distributions_match_known_values(apply):
    assert apply(Beta(2, 5).cdf, [0.5]) == [0.890625]
    assert apply(Cauchy(0, 2).quantile, [0.25, 0.5, 0.75]) == approx([-1, 0, 1])
    assert apply(Poisson(20).pmf, [20.0, -1.0]) == approx([0.088835, 0], abs=1e-6)
    expected_pmf = [math.comb(100, k) * 0.2**k * 0.8 ** (100 - k) for k in range(102)]
    assert apply(Binomial(100, 0.2).pmf, [float(k) for k in range(102)]) == approx(
        expected_pmf, abs=1e-13
    )
