"""DuckDB SQL implementations of the wealth jobs."""

from tallystar.plans.common_sql import PERCENTILE_LEVELS, gini, histogram, percentile

_FINITE_WEALTH = "(FROM wealth_panel WHERE isfinite(wealth))"
_NON_NEGATIVE_WEALTH = f"(FROM {_FINITE_WEALTH} WHERE wealth >= 0)"
_FINITE_WEALTH_AND_BIAS = f"(FROM {_FINITE_WEALTH} WHERE isfinite(spending_bias))"


def _sorted(source: str, *percents: int, column: str = "wealth") -> str:
    """Build a subquery with one row per period: sorted values ``v``, count ``n`` and percentiles such as ``p50``."""
    percentile_columns = "".join(
        f", {percentile('v', percent)} AS p{percent}" for percent in percents
    )
    return f"""(
    SELECT *, len(v) AS n{percentile_columns} FROM (SELECT period_no, list_sort(list({column})) AS v FROM {source} GROUP BY ALL)
)"""


_PARETO_TAIL_FITS = f"""(
    SELECT *, len(tail) AS m, tail[1] AS scale,
           len(tail) / nullif(list_sum([ln(x / tail[1]) FOR x IN tail]), 0) AS alpha
    FROM (SELECT *, [x FOR x IN v IF x > p80] AS tail FROM {_sorted(_NON_NEGATIVE_WEALTH, 80)})
)"""

WEALTH_INEQUALITY_STUDY = f"""
SELECT period_no, n, (SELECT count(*) FROM wealth_panel WHERE period_no = p.period_no) - n AS rejected,
       {gini("v")} AS gini, list_avg(v) AS mean, p50 AS median, mean / nullif(p50, 0) AS mean_to_median,
       list_sum([x FOR x IN v IF x >= p99]) / nullif(list_sum(v), 0) AS top1_share
FROM {_sorted(_NON_NEGATIVE_WEALTH, 50, 99)} AS p
"""

LORENZ_CURVE = f"""
SELECT period_no, count(*) OVER so_far AS i, i / count(*) OVER period AS population_share,
       sum(wealth) OVER so_far / nullif(sum(wealth) OVER period, 0) AS wealth_share
FROM {_NON_NEGATIVE_WEALTH}
WINDOW period AS (PARTITION BY period_no), so_far AS (PARTITION BY period_no ORDER BY wealth, household_id)
"""

TOP_SHARE_BY_RANK = f"""
SELECT period_no, n, greatest(1, n // 100) AS top_n, v[-top_n] AS cutoff, list_sum(v[-top_n:]) AS top_wealth,
       100 * top_wealth / nullif(list_sum(v), 0) AS top_share_pct
FROM {_sorted(_NON_NEGATIVE_WEALTH)}
"""

TOP_DECILE_SHARE = f"""
SELECT period_no, n, len(top) AS top_n, p90 AS threshold, list_sum(top) AS top_total,
       top_total / nullif(list_sum(v), 0) AS top_share
FROM (SELECT *, [x FOR x IN v IF x >= p90] AS top FROM {_sorted(_NON_NEGATIVE_WEALTH, 90)})
"""

QUINTILE_SHARES = f"""
SELECT period_no, quintile, count(*) AS households, sum(wealth) AS total_wealth,
       100 * total_wealth / nullif(sum(total_wealth) OVER (PARTITION BY period_no), 0) AS share_pct
FROM (SELECT *, ntile(5) OVER (PARTITION BY period_no ORDER BY wealth)::INT AS quintile FROM {_NON_NEGATIVE_WEALTH})
GROUP BY period_no, quintile
"""

RICHEST_HOUSEHOLDS = f"""
SELECT household_id, period_no, wealth FROM {_FINITE_WEALTH} JOIN {_sorted(_FINITE_WEALTH, 80)} USING (period_no) WHERE wealth > p80
"""

PARETO_TAIL = f"""
SELECT period_no, n, p80 AS threshold, m AS tail_n, m / n AS tail_fraction, scale, alpha FROM {_PARETO_TAIL_FITS}
"""

PARETO_SURVIVAL_CURVE = f"""
WITH levels AS (
    SELECT *, IF(point_no = 199, top, p80 + point_no * ((top - p80) / 199)) AS wealth_level
    FROM (SELECT * EXCLUDE (v, tail), v[-1] AS top, unnest(range(200))::INT AS point_no FROM {_PARETO_TAIL_FITS}
          WHERE alpha IS NOT NULL)
)
SELECT period_no, point_no, wealth_level,
       (SELECT count(*) FROM {_NON_NEGATIVE_WEALTH} WHERE period_no = levels.period_no AND wealth > wealth_level) / n
           AS observed_survival,
       IF(wealth_level <= scale, 1, pow(scale / wealth_level, alpha)) AS fitted_survival,
       fitted_survival * m / n AS fitted_overall
FROM levels
"""

WEALTH_MOMENTS = """
SELECT period_no, count(x) AS n, count(*) - n AS skipped, avg(x) AS mean, var_pop(x) AS variance,
       stddev_pop(x) AS std_dev, min(x) AS minimum, max(x) AS maximum
FROM (SELECT period_no, IF(isfinite(wealth), wealth, NULL) AS x FROM wealth_panel) GROUP BY period_no HAVING n > 0
"""

WEALTH_QUANTILES = f"""
SELECT period_no, percent, n, {percentile("v", "percent")} AS value FROM {_sorted(_FINITE_WEALTH)}, {PERCENTILE_LEVELS}
"""

WEALTH_ECDF = f"""
SELECT period_no, row_number() OVER (PARTITION BY period_no ORDER BY wealth) AS i,
       count(*) OVER (PARTITION BY period_no) AS n, wealth, i / n AS ecdf, (n - i) / n AS ccdf
FROM {_FINITE_WEALTH}
"""

BOX_SUMMARY = f"""
WITH boxes AS (
    SELECT *, least(list_min([x FOR x IN v IF x >= p5]), p25) AS whisker_low,
           greatest(list_max([x FOR x IN v IF x <= p95]), p75) AS whisker_high
    FROM {_sorted(_FINITE_WEALTH, 5, 25, 50, 75, 95)}
)
SELECT period_no, n, whisker_low, p25 AS q1, p50 AS median, p75 AS q3, whisker_high,
       len([x FOR x IN v IF x < whisker_low OR x > whisker_high]) AS outliers
FROM boxes
"""

_LOG_WEALTH = (
    f"(SELECT period_no, log10(wealth) AS x FROM {_FINITE_WEALTH} WHERE wealth > 0)"
)
_LOG_BOUNDS = f"(SELECT period_no, min(x) AS lo, max(x) AS hi, 100 AS bins FROM {_LOG_WEALTH} GROUP BY period_no)"

LOG_HISTOGRAM = f"""
SELECT period_no, bin, lower_edge, upper_edge, hits AS households, density
FROM {histogram("period_no", _LOG_WEALTH, _LOG_BOUNDS)}
"""

_TRIMMED_WEALTH = f"""(
    SELECT period_no, wealth AS x, IF(p0 < p99, 60, 30) AS bins
    FROM {_FINITE_WEALTH} JOIN {_sorted(_FINITE_WEALTH, 0, 99)} USING (period_no) WHERE wealth < p99 OR p0 = p99
)"""
_TRIMMED_BOUNDS = f"(SELECT period_no, bins, min(x) AS lo, max(x) AS hi FROM {_TRIMMED_WEALTH} GROUP BY ALL)"

TRIMMED_HISTOGRAM = f"""
SELECT period_no, bin, lower_edge, upper_edge, hits AS households FROM {histogram("period_no", _TRIMMED_WEALTH, _TRIMMED_BOUNDS)}
"""

SAVER_SPENDER_COHORTS = f"""
WITH households AS (
    SELECT * EXCLUDE (v) FROM {_FINITE_WEALTH_AND_BIAS} JOIN {_sorted(_FINITE_WEALTH_AND_BIAS, 10, 90, column="spending_bias")} USING (period_no)
)
SELECT period_no, cohort, threshold, count(*) AS households, avg(wealth) AS mean_wealth, median(wealth) AS median_wealth
FROM (SELECT *, 'saver' AS cohort, p10 AS threshold FROM households WHERE spending_bias <= p10
      UNION ALL
      SELECT *, 'spender', p90 FROM households WHERE spending_bias >= p90)
GROUP BY ALL
"""

SAVER_SPENDER_HISTORIES = f"""
WITH entries AS (
    SELECT household_id, 0 AS period_no, arg_min(spending_bias, p.period_no) AS bias
    FROM wealth_panel AS p WHERE isfinite(spending_bias) GROUP BY household_id
), judged AS (
    SELECT * EXCLUDE (v) FROM entries JOIN {_sorted("entries", 10, 90, column="bias")} USING (period_no)
), examples AS (
    (SELECT 'saver' AS cohort, household_id FROM judged WHERE bias <= p10 ORDER BY household_id LIMIT 3)
    UNION ALL
    (SELECT 'spender', household_id FROM judged WHERE bias >= p90 ORDER BY household_id LIMIT 3)
)
SELECT cohort, household_id, period_no, wealth FROM examples JOIN {_FINITE_WEALTH} USING (household_id)
"""

WEALTH_SHOCKS = f"""
SELECT now.period_no, count(*) AS households,
       count(*) FILTER (round((old.wealth - now.wealth) / old.wealth, 12) >= 0.2) AS heavy_losses,
       median(now.wealth / old.wealth - 1) AS median_growth, heavy_losses > households / 2 AS crash
FROM {_FINITE_WEALTH} AS now JOIN {_FINITE_WEALTH} AS old
  ON now.household_id = old.household_id AND now.period_no = old.period_no::BIGINT + 1
WHERE old.wealth > 0 GROUP BY now.period_no
"""

WEALTH_MOBILITY = f"""
WITH fifths AS (
    SELECT *, (1 + 5 * (rank() OVER (period ORDER BY wealth) - 1) // count(*) OVER period)::INT AS fifth
    FROM {_FINITE_WEALTH} WINDOW period AS (PARTITION BY period_no)
)
SELECT now.period_no, old.fifth AS from_fifth, now.fifth AS to_fifth, count(*) AS households,
       count(*) / sum(count(*)) OVER (PARTITION BY now.period_no, old.fifth) AS share
FROM fifths AS now JOIN fifths AS old
  ON now.household_id = old.household_id AND now.period_no = old.period_no::BIGINT + 1
GROUP BY now.period_no, old.fifth, now.fifth
"""

SPENDING_EFFECT = f"""
SELECT period_no, count(*) AS n,
       IF(count(DISTINCT spending_bias) > 1, regr_slope(wealth, spending_bias), NULL) AS slope,
       avg(wealth) - slope * avg(spending_bias) AS intercept,
       IF(slope IS NOT NULL AND count(DISTINCT wealth) > 1, corr(wealth, spending_bias), NULL) AS pearson_r
FROM {_FINITE_WEALTH_AND_BIAS} GROUP BY period_no
"""

HOUSEHOLD_CAPITAL = f"""
SELECT household_id, period_no, greatest(wealth, 5) AS after_welfare, least(after_welfare, 20) AS living_means,
       after_welfare - living_means AS capital
FROM {_FINITE_WEALTH}
"""

WEALTH_FLOOR_SUMMARY = f"""
SELECT period_no,
       CASE WHEN coalesce(isnan(spending_bias), true) THEN 'unknown' WHEN spending_bias > 0.1 THEN 'spender'
            WHEN spending_bias < -0.1 THEN 'saver' ELSE 'average' END AS spending_type,
       count(*) AS households, count(*) FILTER (wealth <= 5) AS at_floor, avg(greatest(wealth, 5)) AS mean_floored,
       sum(greatest(wealth - 20, 0)) AS capital, avg(least(greatest(wealth, p5), p95)) AS mean_clipped
FROM {_FINITE_WEALTH} JOIN {_sorted(_FINITE_WEALTH, 5, 95)} USING (period_no) GROUP BY ALL
"""
