"""DuckDB SQL queries for the supplementary sales metrics."""

from tallystar.plans.common_sql import CONTRACT_PRODUCT_JOIN, SIGNING_YEAR, percent

PREMIUM_INCOME = """
SELECT count(*) AS active_contracts, sum(premium_monthly) AS premium_monthly_eur,
       avg(premium_monthly) AS avg_premium_eur
FROM fact_contracts WHERE status = 'Active'
"""

REVENUE_BY_PROVIDER = f"""
SELECT provider, risk_level, count(*) AS contracts, sum(contract_value) AS total_value_eur,
       avg(contract_value) AS avg_value_eur, max(contract_id) AS last_contract_id
FROM {CONTRACT_PRODUCT_JOIN} GROUP BY ALL
"""

CATEGORY_REACH = f"""
SELECT product_category, count(DISTINCT client_sk) AS clients, count(premium_monthly) AS contracts_with_premium,
       sum(premium_monthly) AS premium_monthly_eur
FROM {CONTRACT_PRODUCT_JOIN} GROUP BY ALL
"""

YEARLY_VALUE_BY_STATUS = f"""
SELECT {SIGNING_YEAR} AS year_num, coalesce(sum(contract_value) FILTER (status = 'Active'), 0) AS active_eur,
       coalesce(sum(contract_value) FILTER (status = 'Cancelled'), 0) AS cancelled_eur,
       coalesce(sum(contract_value) FILTER (status = 'Completed'), 0) AS completed_eur
FROM fact_contracts GROUP BY ALL
"""

CONTRACT_SIZE_BANDS = """
SELECT CASE WHEN contract_value < 10000 THEN 'small' WHEN contract_value < 100000 THEN 'medium'
            WHEN contract_value < 500000 THEN 'large' ELSE 'key account' END AS size_band,
       count(*) AS contracts, sum(contract_value) AS total_value_eur
FROM fact_contracts GROUP BY ALL
"""

CATEGORY_MIX_BY_YEAR = f"""
SELECT *, total_value_eur / nullif(sum(total_value_eur) OVER same_year, 0) AS weight,
       (sum(total_value_eur) OVER (same_year ORDER BY product_category) - total_value_eur)
           / nullif(sum(total_value_eur) OVER same_year, 0) AS start_offset
FROM (SELECT {SIGNING_YEAR} AS year_num, product_category, sum(contract_value) AS total_value_eur FROM {CONTRACT_PRODUCT_JOIN} GROUP BY ALL)
WINDOW same_year AS (PARTITION BY year_num)
"""

CATEGORY_OUTCOMES = f"""
SELECT product_category, count(*) AS contracts, avg((status = 'Cancelled')::INT) AS cancellation_rate,
       coalesce(avg(duration_months) FILTER (status = 'Cancelled'), 0) AS mean_months_cancelled,
       avg(contract_value) AS mean_value,
       coalesce(avg(contract_value) FILTER (status <> 'Cancelled'), 0) AS mean_value_kept,
       median(contract_value::DOUBLE) AS median_value
FROM {CONTRACT_PRODUCT_JOIN} GROUP BY ALL
"""

PRODUCT_COMMISSION_RATES = f"""
SELECT product_sk, {percent("sum(commission)", "sum(contract_value)")} AS commission_pct
FROM fact_contracts GROUP BY product_sk
"""

ADVISER_BOOKS = """
SELECT adviser_sk, is_active, count(contract_sk) AS contracts, sum(commission) AS commission_eur
FROM dim_adviser LEFT JOIN fact_contracts USING (adviser_sk) GROUP BY ALL
"""

ADVISER_LEAGUE_TABLE = """
SELECT rank() OVER (ORDER BY sum(commission) DESC) AS commission_rank, adviser_sk, sum(commission) AS commission_eur
FROM fact_contracts GROUP BY adviser_sk
"""

COMMISSION_BY_EXPERIENCE = """
SELECT experience_level, count(DISTINCT adviser_sk) AS advisers, sum(commission) AS commission_eur
FROM dim_adviser JOIN fact_contracts USING (adviser_sk) GROUP BY experience_level
ORDER BY list_position(['Junior', 'Mid', 'Senior'], experience_level) NULLS LAST, experience_level
"""

COMMISSION_YEAR_ON_YEAR = f"""
SELECT adviser_sk, year_num, sum(commission) FILTER (signed < year_num) AS last_year_eur,
       sum(commission) FILTER (signed = year_num) AS this_year_eur, this_year_eur - last_year_eur AS change_eur
FROM (SELECT *, {SIGNING_YEAR} AS signed, unnest([signed, signed + 1]) AS year_num FROM fact_contracts)
WHERE year_num <= (SELECT max({SIGNING_YEAR}) FROM fact_contracts) GROUP BY adviser_sk, year_num
"""

COMMISSION_SCENARIOS = """
SELECT adviser_sk, level_pct, round(earned * level_pct * 0.01, 2) AS commission_eur
FROM (SELECT adviser_sk, sum(commission) AS earned, unnest(range(80, 121))::INT AS level_pct
      FROM fact_contracts GROUP BY adviser_sk)
"""
