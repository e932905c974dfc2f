"""DuckDB SQL queries for the exact portfolio statistics."""

from tallystar.plans.common_sql import (
    PERCENTILE_LEVELS,
    CONTRACT_PRODUCT_JOIN,
    SIGNING_YEAR,
    gini,
    histogram,
    percentile,
)

CONTRACT_VALUE_QUANTILES = f"""
SELECT product_category, percent, len(v) AS n, {percentile("v", "percent")} AS value_eur
FROM (SELECT product_category, list_sort(list(contract_value)) AS v FROM {CONTRACT_PRODUCT_JOIN} GROUP BY ALL), {PERCENTILE_LEVELS}
"""

_VALUE_BINS = histogram(
    "product_category",
    f"(SELECT product_category, contract_value::DOUBLE AS x FROM {CONTRACT_PRODUCT_JOIN})",
    f"""(SELECT DISTINCT product_category, min(contract_value) OVER ()::DOUBLE AS lo,
                max(contract_value) OVER ()::DOUBLE AS hi, 100 AS bins FROM {CONTRACT_PRODUCT_JOIN})""",
)

CONTRACT_VALUE_HISTOGRAM = f"""
SELECT product_category, bin, lower_edge, upper_edge, hits AS contracts, density, cumulative FROM {_VALUE_BINS}
"""

CONTRACT_VALUE_GINI = f"""
SELECT product_category, len(v) AS n, {gini("v")} AS gini
FROM (SELECT product_category, list_sort(list(contract_value)) AS v FROM {CONTRACT_PRODUCT_JOIN} WHERE contract_value >= 0
      GROUP BY ALL)
"""

CONTRACT_VALUE_DECILES = f"""
SELECT product_category, decile::INT AS decile, count(*) AS contracts, sum(contract_value) AS total_value_eur,
       100 * total_value_eur / nullif(sum(total_value_eur) OVER (PARTITION BY product_category), 0) AS share_pct
FROM (SELECT *, ntile(10) OVER (PARTITION BY product_category ORDER BY contract_value) AS decile
      FROM {CONTRACT_PRODUCT_JOIN} WHERE contract_value >= 0)
GROUP BY product_category, decile
"""

COMMISSION_LINEAR_FIT = f"""
SELECT product_category, provider, count(*) AS n,
       IF(count(DISTINCT contract_value) > 1, regr_slope(commission, contract_value), NULL) AS slope,
       avg(commission) - slope * avg(contract_value) AS intercept,
       IF(slope IS NOT NULL AND count(DISTINCT commission) > 1, corr(commission, contract_value), NULL) AS pearson_r
FROM {CONTRACT_PRODUCT_JOIN} GROUP BY product_category, provider
"""

_MEASURES = ("contract_value", "commission", "duration_months")

MEASURE_CORRELATIONS = "UNION ALL".join(f"""
SELECT product_category, '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n,
       IF(min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}), corr({col_a}, {col_b}), NULL) AS pearson_r
FROM {CONTRACT_PRODUCT_JOIN} GROUP BY product_category
""" for col_a in _MEASURES for col_b in _MEASURES)

COMMISSION_CONCENTRATION = f"""
WITH sums AS (
    SELECT region, {SIGNING_YEAR} AS year_num, adviser_sk, sum(commission) AS earned
    FROM fact_contracts JOIN dim_adviser USING (adviser_sk) GROUP BY ALL HAVING earned >= 0
)
SELECT region, year_num, len(v) AS advisers, list_sum(v) AS total_commission, {gini("v")} AS gini,
       list_sum(v[-greatest(1, len(v) // 100):]) / nullif(list_sum(v), 0) AS top1_share,
       {percentile("v", 50)} AS median_commission
FROM (SELECT region, year_num, list_sort(list(earned)) AS v FROM sums GROUP BY ALL)
"""

CLIENT_INEQUALITY_TIMELINE = f"""
WITH sums AS (
    SELECT {SIGNING_YEAR} AS year_num, client_sk, sum(contract_value) AS total FROM fact_contracts
    GROUP BY ALL HAVING total >= 0
), sorted AS (
    SELECT *, {percentile("v", 50)} AS median, {percentile("v", 99)} AS p99
    FROM (SELECT year_num, list_sort(list(total)) AS v FROM sums GROUP BY ALL)
)
SELECT year_num, len(v) AS clients, {gini("v")} AS gini, list_avg(v) AS mean, median,
       mean / nullif(median, 0) AS mean_to_median,
       list_sum([x FOR x IN v IF x >= p99]) / nullif(list_sum(v), 0) AS top1_share
FROM sorted
"""

CLIENT_VALUE_TIERS = """
SELECT client_sk, sum(contract_value) AS total_value_eur,
       ntile(5) OVER (ORDER BY sum(contract_value), client_sk)::INT AS tier
FROM fact_contracts GROUP BY client_sk
"""

CONTRACTS_PER_CLIENT_FREQUENCY = """
WITH held AS (
    SELECT acquisition_channel, client_sk, count(contract_sk) AS contracts
    FROM dim_client LEFT JOIN fact_contracts USING (client_sk) GROUP BY ALL
), scale AS (
    SELECT acquisition_channel, count(*) AS n, unnest(generate_series(min(contracts), max(contracts))) AS contracts
    FROM held GROUP BY acquisition_channel
)
SELECT acquisition_channel, contracts, count(client_sk) AS clients, count(client_sk) / max(n) AS frequency
FROM scale LEFT JOIN held USING (acquisition_channel, contracts) GROUP BY ALL
"""

CONTRACT_MEASURE_AUDIT = f"""
WITH ruled AS (
    SELECT *, contract_value::DECIMAL(28, 2) * rate AS usual, duration_months::INT AS months
    FROM {CONTRACT_PRODUCT_JOIN} JOIN (VALUES ('Insurance', 5000, 150000, 0.04), ('Pension', 20000, 400000, 0.05),
                             ('Investment', 2000, 250000, 0.02), ('Mortgage', 100000, 800000, 0.01))
        AS rules(product_category, lowest, highest, rate) USING (product_category)
)
SELECT contract_sk, 'value' AS rule, product_category FROM ruled
WHERE contract_value < lowest OR contract_value > highest
UNION ALL
SELECT contract_sk, 'commission', product_category FROM ruled WHERE 5 * abs(commission - usual) > 0.05 + abs(usual)
UNION ALL
SELECT contract_sk, 'premium', product_category FROM ruled
WHERE CASE WHEN product_category = 'Investment' OR months <= 0 THEN premium_monthly IS NOT NULL
           ELSE coalesce(100 * abs(premium_monthly::DECIMAL(26, 2) * months - contract_value) > months, true) END
"""
