"""DuckDB SQL queries for the screening jobs."""

_TESTS = """(
    SELECT DISTINCT *, CASE risk_group WHEN 'general' THEN 0.001 WHEN 'risk' THEN 0.1 END::DOUBLE AS prior
    FROM screening_tests
)"""

_CONFIRMED_TESTS = (
    f"(FROM {_TESTS} WHERE infected IS NOT NULL AND test_positive IS NOT NULL)"
)

_FIRST_TESTS = f"""(
    SELECT *, 0.97 * prior + 0.05 * (1 - prior) AS positive_chance FROM {_CONFIRMED_TESTS}
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY tested_at NULLS LAST, test_id) = 1
        AND prior IS NOT NULL
)"""

_LAB_RATES = f"""(
    SELECT lab, avg(test_positive::INT) FILTER (infected) AS tpr, avg(test_positive::INT) FILTER (NOT infected) AS fpr
    FROM {_CONFIRMED_TESTS} GROUP BY lab
)"""

SCREENING_POSTERIOR_STUDY = f"""
SELECT person_id, risk_group, prior, count(*) FILTER (test_positive) AS positives,
       count(*) FILTER (NOT test_positive) AS negatives,
       1 / (1 + (1 - prior) / prior * pow(0.05 / 0.97, positives)) AS posterior_positives,
       1 / (1 + (1 - prior) / prior * exp(positives * ln(0.05 / 0.97) + negatives * ln(0.95 / 0.03))) AS posterior_all
FROM {_TESTS} WHERE prior IS NOT NULL GROUP BY person_id, risk_group, prior
"""


def _build_verification_query(group_keys: str) -> str:
    metrics = (
        ("sensitivity", "test_positive", "infected", "0.97"),
        ("false_positive_rate", "test_positive", "NOT infected", "0.05"),
        ("positive_rate", "test_positive", "true", "positive_chance"),
        ("precision", "infected", "test_positive", "0.97 * prior / positive_chance"),
    )
    return "UNION ALL".join(f"""
SELECT {group_keys}, '{metric}' AS metric, count(*) FILTER ({numerator_filter} AND {denominator_filter}) AS numerator,
       count(*) FILTER ({denominator_filter}) AS denominator, numerator / nullif(denominator, 0) AS observed,
       max({expected})::DOUBLE AS expected, abs(observed - expected) AS gap
FROM {_FIRST_TESTS} GROUP BY {group_keys}
""" for metric, numerator_filter, denominator_filter, expected in metrics)


SCREENING_VERIFICATION_STUDY = _build_verification_query("risk_group")

LAB_VERIFICATION = _build_verification_query("lab, risk_group")

CONFUSION_MATRIX = f"""
SELECT lab, risk_group,
       count(*) FILTER (infected AND test_positive) AS tp, count(*) FILTER (infected AND NOT test_positive) AS fn,
       count(*) FILTER (NOT infected AND test_positive) AS fp, count(*) - tp - fn - fp AS tn,
       avg(infected::INT) AS prevalence, avg(test_positive::INT) AS positive_rate,
       tp / nullif(tp + fn, 0) AS sensitivity, fp / nullif(fp + tn, 0) AS false_positive_rate,
       tp / nullif(tp + fp, 0) AS positive_predictive_value
FROM {_CONFIRMED_TESTS} GROUP BY lab, risk_group
"""

PRIOR_SWEEP = f"""
SELECT lab, step::INT AS grid_no, 0.001 + step * 0.998 / 999 AS prior, tpr, fpr,
       prior * tpr / nullif(prior * tpr + (1 - prior) * fpr, 0) AS posterior_1,
       prior * tpr * tpr / nullif(prior * tpr * tpr + (1 - prior) * fpr * fpr, 0) AS posterior_2
FROM (SELECT *, unnest(range(1000)) AS step FROM {_LAB_RATES} WHERE tpr IS NOT NULL AND fpr IS NOT NULL)
"""

POSITIVE_TEST_SCORES = f"""
SELECT test_id, t.lab, risk_group, prior * tpr / nullif(prior * tpr + (1 - prior) * fpr, 0) AS posterior
FROM {_TESTS} AS t LEFT JOIN {_LAB_RATES} AS r ON t.lab IS NOT DISTINCT FROM r.lab
WHERE test_positive AND prior IS NOT NULL
"""

FALSE_POSITIVE_SOURCES = f"""
SELECT lab, count(*) AS tests, count(*) FILTER (test_positive) AS false_positives, tests / sum(tests) OVER () AS share,
       false_positives / tests AS false_positive_rate,
       false_positives / nullif(sum(false_positives) OVER (), 0) AS posterior
FROM {_CONFIRMED_TESTS} WHERE NOT infected GROUP BY lab
"""

REPLICATE_STABILITY = f"""
WITH fortnights AS (
    SELECT risk_group, round_no, 0.97 * prior / positive_chance AS expected, avg(infected::INT) AS found
    FROM {_FIRST_TESTS} WHERE test_positive AND round_no IS NOT NULL GROUP BY ALL
)
SELECT risk_group, count(*) AS rounds, avg(found) AS mean_precision, stddev_pop(found) AS std_precision, expected,
       max(abs(found - expected)) AS max_gap
FROM fortnights GROUP BY ALL
"""

RETEST_CONFIRMATION = f"""
WITH runs AS (
    SELECT *, row_number() OVER history AS positives FROM {_CONFIRMED_TESTS}
    WINDOW history AS (PARTITION BY person_id ORDER BY tested_at NULLS LAST, test_id)
    QUALIFY count(*) FILTER (test_positive) OVER history = positives
)
SELECT risk_group, positives, count(*) AS persons, avg(infected::INT) AS observed,
       1 / (1 + (1 - prior) / prior * pow(0.05 / 0.97, positives)) AS expected
FROM runs WHERE prior IS NOT NULL GROUP BY risk_group, prior, positives
"""

RETEST_FREQUENCY = f"""
WITH taken AS (SELECT person_id, count(*) AS tests FROM {_TESTS} GROUP BY ALL)
SELECT tests, count(person_id) AS persons, count(person_id) / max(n) AS frequency
FROM (SELECT count(*) AS n, unnest(generate_series(min(tests), max(tests))) AS tests FROM taken)
LEFT JOIN taken USING (tests) GROUP BY ALL
"""

SCREENING_MONITOR_STREAM = f"""
SELECT tested_at::DATE AS test_day, lab, count(*) AS tests, count(*) FILTER (test_positive) AS positives,
       count(*) FILTER (NOT infected) AS uninfected,
       count(*) FILTER (NOT infected AND test_positive) AS false_positives,
       positives / tests AS positive_rate, false_positives / nullif(uninfected, 0) AS false_positive_rate
FROM {_TESTS} WHERE tested_at IS NOT NULL AND test_positive IS NOT NULL GROUP BY test_day, lab
"""
