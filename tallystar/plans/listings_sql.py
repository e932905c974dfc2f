"""DuckDB SQL equivalents of the contract, client and adviser listings."""

from tallystar.plans.common_sql import CALENDAR, CONTRACT_PRODUCT_JOIN

CONTRACT_ECONOMICS = """
SELECT contract_sk, contract_value::DECIMAL(38, 2) - commission AS net_value_eur,
       commission / nullif(contract_value, 0) AS commission_rate,
       premium_monthly::DECIMAL(38, 2) * 12 AS premium_yearly_eur, duration_months / 12 AS term_years
FROM fact_contracts
"""

LARGE_LONG_CONTRACTS = """
SELECT contract_sk, contract_id, contract_value, duration_months, status FROM fact_contracts
WHERE contract_value >= 250000 AND duration_months BETWEEN 120 AND 360 AND status <> 'Cancelled'
"""

CONTRACTS_WITH_PRODUCTS = f"""
SELECT contract_sk, product_name, provider, risk_level, contract_value FROM {CONTRACT_PRODUCT_JOIN}
"""

CONTRACT_DETAILS = f"""
SELECT contract_sk, region, city, acquisition_channel, product_category, full_date, day_name, contract_value
FROM {CONTRACT_PRODUCT_JOIN} JOIN dim_adviser USING (adviser_sk) JOIN dim_client USING (client_sk)
JOIN {CALENDAR} ON signing_date_sk = date_sk
"""

STANDARD_COMMISSIONS = f"""
SELECT contract_sk, product_category, commission,
       round(contract_value::DECIMAL(28, 2) * rate, 2)::DECIMAL(18, 2) AS standard_commission
FROM {CONTRACT_PRODUCT_JOIN}
LEFT JOIN (VALUES ('Insurance', 0.04), ('Pension', 0.05), ('Investment', 0.02), ('Mortgage', 0.01))
    AS rates(product_category, rate) USING (product_category)
"""

LARGEST_CONTRACTS = """
SELECT contract_sk, contract_id, contract_value, status FROM fact_contracts
ORDER BY contract_value DESC, contract_sk LIMIT 100
"""

LARGEST_CONTRACTS_PER_ADVISER = """
SELECT adviser_sk, contract_sk, contract_value,
       row_number() OVER (PARTITION BY adviser_sk ORDER BY contract_value DESC, contract_sk) AS place
FROM fact_contracts QUALIFY place <= 3
"""

ADVISER_CONTRACT_SEQUENCE = """
SELECT adviser_sk, signing_date_sk, contract_sk,
       row_number() OVER (PARTITION BY adviser_sk ORDER BY signing_date_sk, contract_sk) AS career_no
FROM fact_contracts
"""

CLIENTS_WITH_CONTRACTS = """
SELECT client_sk, client_id, city FROM dim_client WHERE client_sk IN (SELECT client_sk FROM fact_contracts)
"""

LAPSED_CLIENTS = """
SELECT client_sk, client_id, acquisition_channel FROM dim_client
WHERE client_sk NOT IN (SELECT client_sk FROM fact_contracts WHERE status = 'Active')
"""

CLIENT_AGES = """
SELECT client_sk, date_diff('year', date_of_birth, DATE '2026-01-01')::INT AS age FROM dim_client
"""

CLIENT_DIRECTORY = """
SELECT client_id, first_name || ' ' || last_name AS name, city FROM dim_client
"""

PEOPLE_DIRECTORY = """
SELECT 'adviser' AS role, first_name || ' ' || last_name AS name, region AS town FROM dim_adviser
UNION ALL
SELECT 'client', first_name || ' ' || last_name, city FROM dim_client
"""

ADVISER_SCORECARDS = """
SELECT printf('ADV-%05d', adviser_sk) AS badge, first_name || ' ' || last_name AS name,
       replace(name, ' ', '_') AS file_name,
       printf('.%03d', 1000 * count(*) FILTER (status <> 'Cancelled') // count(*)) AS kept_label
FROM dim_adviser JOIN fact_contracts USING (adviser_sk) GROUP BY adviser_sk, first_name, last_name
"""

ADVISER_HIRING_DATES = """
SELECT adviser_sk, strftime(hire_date, '%Y%m%d')::INT AS hire_date_sk, year(hire_date)::INT AS year_num,
       quarter(hire_date)::INT AS quarter_num, isodow(hire_date)::INT AS day_of_week,
       last_day(hire_date) AS first_pay_day, hire_date + 180 AS probation_ends
FROM dim_adviser
"""
