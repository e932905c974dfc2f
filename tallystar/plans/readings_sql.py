"""DuckDB SQL queries for the readings jobs."""

from statistics import NormalDist

from tallystar.plans.common_sql import histogram

_FINITE_READINGS = "(FROM sample_draws WHERE isfinite(x))"
_UNIFORM_POINTS = (
    "(FROM sample_draws WHERE series = 'uniform' AND isfinite(x) AND isfinite(y))"
)

_NUMBERED_READINGS = f"""(
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY draw_id) AS i, count(*) OVER (PARTITION BY series) AS n
    FROM {_FINITE_READINGS}
)"""

HIT_RATE_CONVERGENCE_STUDY = f"""
SELECT draw_id, count(*) OVER so_far AS k, count(*) FILTER (x * x + y * y <= 1) OVER so_far AS hits,
       4 * hits / k AS estimate, abs(estimate - pi()) AS abs_error, abs_error / pi() AS rel_error, 1 / sqrt(k) AS band
FROM {_UNIFORM_POINTS} WINDOW so_far AS (ORDER BY draw_id)
"""

CIRCLE_HIT_DISPERSION = f"""
SELECT count(*) AS n, avg(hits) AS mean, var_pop(hits) AS variance, stddev_pop(hits) AS std_dev,
       min(hits) AS min_count, max(hits) AS max_count,
       IF(abs(variance - 25 * pi() * (1 - pi() / 4)) <= abs(variance - 25 * pi()), 'binomial', 'poisson')
           AS closer_model
FROM (SELECT count(*) FILTER (x * x + y * y <= 1) AS hits FROM {_UNIFORM_POINTS} GROUP BY experiment_id HAVING count(*) = 100)
HAVING count(*) > 0
"""

COORDINATE_CORRELATION = f"""
SELECT experiment_id, count(*) AS n, IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson_r
FROM {_UNIFORM_POINTS} GROUP BY ALL
"""

POINT_GEOMETRY = f"""
SELECT draw_id, sqrt(x * x + y * y) AS radius, degrees(atan2(y + 0, x + 0)) AS degrees,
       IF(radius <= 1, ceil(radius * 10), NULL)::BIGINT AS ring,
       abs(1 - radius) AS gap_to_circle, exp(-radius * radius / 2) AS weight,
       ln(nullif(radius, 0)) AS ln_radius, log10(nullif(radius, 0)) AS log10_radius
FROM {_UNIFORM_POINTS}
"""

HEAVY_TAIL_STUDY = """
SELECT series, count(x) AS n, count(*) - n AS skipped, avg(x) AS mean, var_pop(x) AS variance,
       stddev_pop(x) AS std_dev, min(x) AS min_x, max(x) AS max_x, median(x) AS median,
       count(*) FILTER (abs(x) < 20) AS n_inside, n - n_inside AS n_outside, n_outside / n AS outside_share
FROM (SELECT series, IF(isfinite(x), x, NULL) AS x FROM sample_draws) GROUP BY series HAVING n > 0
"""

EXTREME_READINGS = f"""
SELECT series, experiment_id, count(*) AS n, count(*) FILTER (abs(x) < 3) AS n_inside, n - n_inside AS n_outside,
       n_outside / n AS outside_share
FROM {_FINITE_READINGS} GROUP BY series, experiment_id
"""

CLEANED_READINGS = """
SELECT * REPLACE (IF(isnan(x), NULL, x) AS x, IF(isnan(y), NULL, y) AS y) FROM sample_draws
"""

_SERIES_BOUNDS = f"""(
    SELECT series, min(x) AS lo, max(x) AS hi, count(*) AS size, 100 AS bins FROM {_FINITE_READINGS} GROUP BY series
)"""

SERIES_HISTOGRAM = f"""
SELECT series, bin, lower_edge, upper_edge, hits AS readings, density
FROM {histogram("series", _FINITE_READINGS, _SERIES_BOUNDS)}
"""

SERIES_AXES = f"""
SELECT series, point_no, lo + point_no * ((hi - lo) / 19) AS level, floor(pow(size, point_no / 19))::BIGINT AS position
FROM (SELECT *, unnest(range(20))::INT AS point_no FROM {_SERIES_BOUNDS})
"""

THINNED_ECDF = f"""
SELECT series, row_number() OVER (PARTITION BY series ORDER BY x) AS i, count(*) OVER (PARTITION BY series) AS n,
       x, i / n AS ecdf, (n - i) / n AS ccdf
FROM {_FINITE_READINGS} QUALIFY i % 500 = 1
"""

THINNED_TRACE = f"""
SELECT series, draw_id, x, i, n FROM {_NUMBERED_READINGS} WHERE i % 100 = 1
"""

# DuckDB has no normal CDF, so the normal series is binned against precomputed quantiles.
_NORMAL_EDGES = ", ".join(
    f"'{NormalDist().inv_cdf(edge / 50)}'::DOUBLE" for edge in range(1, 50)
)

PIT_CALIBRATION = f"""
WITH binned AS (
    SELECT series, x, least(49, CASE
        WHEN series = 'normal' THEN len([edge FOR edge IN [{_NORMAL_EDGES}] IF edge <= x])
        WHEN x < 0 THEN 0
        WHEN series = 'exponential' THEN floor(50 * (1 - exp(-x / 2)))
        WHEN x > 1 THEN 49
        ELSE greatest(0, floor(50 * (1 - pow(1 - x, 5) * (1 + 5 * x)))) END) AS bin
    FROM {_FINITE_READINGS} WHERE series IN ('exponential', 'normal', 'beta')
)
SELECT series, bin, count(x) AS readings, 50 * count(x) / max(n) AS density
FROM (SELECT series, count(*) AS n, unnest(range(50))::INT AS bin FROM binned GROUP BY series)
LEFT JOIN binned USING (series, bin) GROUP BY ALL
"""

_RESONANCE_BINS = histogram(
    "series",
    "(FROM sample_draws WHERE x > -20 AND x < 20)",
    "(SELECT 'resonance' AS series, -20 AS lo, 20 AS hi, 300 AS bins)",
)

CONTINUOUS_FIT = f"""
SELECT bin, hits AS readings, density, cumulative,
       1 / (2 * atan(20) * (1 + pow((lower_edge + upper_edge) / 2, 2))) AS model_density,
       0.5 + atan(upper_edge) / (2 * atan(20)) AS model_cumulative,
       density - model_density AS density_gap, cumulative - model_cumulative AS cumulative_gap
FROM {_RESONANCE_BINS}
"""

RUNNING_MEAN = f"""
SELECT draw_id, series, i AS k, avg(x) OVER (PARTITION BY series ORDER BY draw_id) AS running_mean FROM {_NUMBERED_READINGS}
"""

CHECKPOINT_MEDIANS = f"""
WITH checkpoints AS (
    SELECT DISTINCT n, floor(pow(n, unnest(range(200)) / 199))::BIGINT AS k FROM (SELECT DISTINCT n FROM {_NUMBERED_READINGS})
)
SELECT series, k, median
FROM (SELECT series, n, i AS k, median(x) OVER (PARTITION BY series ORDER BY draw_id) AS median FROM {_NUMBERED_READINGS})
JOIN checkpoints USING (n, k)
"""

ERROR_SCALING = f"""
WITH means AS (
    SELECT series, sample_size, avg(x) AS mean
    FROM (SELECT *, unnest([100, 500, 1000, 5000, 10000, 50000]) AS sample_size FROM {_NUMBERED_READINGS})
    GROUP BY series, sample_size, (i - 1) // sample_size HAVING count(*) = sample_size
), spreads AS (
    SELECT series, sample_size, count(*) AS blocks, stddev_pop(mean) AS observed_std FROM means
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT *,
       max(observed_std) FILTER (sample_size = 100) OVER (PARTITION BY series) * sqrt(100 / sample_size) AS theory_std
FROM spreads
"""
