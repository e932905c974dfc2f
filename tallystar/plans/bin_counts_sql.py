"""DuckDB reference queries for the bin-count jobs."""

_BINNED_DRAWS = """(
    SELECT experiment_id, IF(x BETWEEN 0 AND 1, len([i FOR i IN range(1, 5) IF i * 0.2::DOUBLE <= x]), NULL) AS bin
    FROM sample_draws WHERE series = 'uniform'
)"""

COUNT_MATRIX = f"""
SELECT experiment_id, {", ".join(f"count(*) FILTER (bin = {n}) AS bin_{n}" for n in range(5))},
       count(bin) AS total, count(bin) = 100 AS complete
FROM {_BINNED_DRAWS} GROUP BY experiment_id
"""

_BIN_COUNTS = f"""(
    SELECT experiment_id, unnest([0, 1, 2, 3, 4]) AS bin, unnest([bin_0, bin_1, bin_2, bin_3, bin_4]) AS c
    FROM ({COUNT_MATRIX}) WHERE complete
)"""

BIN_COUNT_STUDY = f"""
SELECT bin, count(*) AS experiments, avg(c) AS mean, var_pop(c) AS variance, stddev_pop(c) AS std_dev,
       min(c) AS min_count, max(c) AS max_count,
       IF(count(*) * sum(c * c) - sum(c) * sum(c) <= 18 * count(*) * count(*), 'binomial', 'poisson') AS closer_model
FROM {_BIN_COUNTS} GROUP BY bin
"""

COUNT_MODEL_RESIDUALS = f"""
SELECT bin, k::INT AS bin_count, len([c FOR c IN seen IF c = k]) / len(seen) AS frequency,
       frequency - exp(lgamma(101) - lgamma(k + 1) - lgamma(101 - k)) * pow(0.2, k) * pow(0.8, 100 - k)
           AS binomial_residual,
       frequency - pow(20, k) * exp(-20) / gamma(k + 1) AS poisson_residual,
       frequency - exp(-pow(k - 20, 2) / 32) / sqrt(32 * pi()) AS normal_residual
FROM (SELECT bin, list(c) AS seen, unnest(generate_series(min(c), max(c))) AS k FROM {_BIN_COUNTS} GROUP BY bin)
"""

BIN_CORRELATION_MATRIX = f"""
SELECT a.bin AS bin_a, b.bin AS bin_b,
       IF(min(a.c) < max(a.c) AND min(b.c) < max(b.c), corr(a.c, b.c), NULL) AS pearson_r,
       IF(min(a.c) < max(a.c), regr_slope(b.c, a.c), NULL) AS slope, avg(b.c) - slope * avg(a.c) AS intercept,
       IF(a.bin = b.bin, 1, -0.25)::DOUBLE AS expected_r
FROM {_BIN_COUNTS} AS a JOIN {_BIN_COUNTS} AS b USING (experiment_id) GROUP BY a.bin, b.bin
"""
