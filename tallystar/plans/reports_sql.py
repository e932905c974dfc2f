"""DuckDB SQL queries for the business reports."""

from tallystar.plans.common_sql import CALENDAR, CONTRACT_PRODUCT_JOIN, percent

_CALENDAR_JOIN = f"JOIN {CALENDAR} ON signing_date_sk = date_sk"

BOOK_SNAPSHOT = """
SELECT count(*) AS total_contracts, sum(contract_value) AS total_contract_value_eur,
       sum(commission) AS total_commission_eur, avg(contract_value) AS avg_contract_value_eur
FROM fact_contracts
"""

REVENUE_BY_CATEGORY = f"""
SELECT product_category, count(*) AS contracts_signed, sum(contract_value) AS total_value_eur,
       sum(commission) AS total_commission_eur, avg(contract_value) AS avg_value_eur
FROM {CONTRACT_PRODUCT_JOIN} GROUP BY ALL ORDER BY total_value_eur DESC
"""

TOP_ADVISERS = """
SELECT rank() OVER (ORDER BY sum(commission) DESC) AS commission_rank,
       first_name || ' ' || last_name AS adviser_name, region, experience_level,
       sum(commission) AS total_commission
FROM fact_contracts JOIN dim_adviser USING (adviser_sk)
GROUP BY adviser_sk, first_name, last_name, region, experience_level
ORDER BY total_commission DESC, adviser_sk LIMIT 10
"""

MONTHLY_YTD = f"""
SELECT year_num, month_num, month_name, sum(contract_value) AS monthly_total,
       sum(sum(contract_value)) OVER (PARTITION BY year_num ORDER BY month_num) AS ytd_running_total
FROM fact_contracts {_CALENDAR_JOIN}
GROUP BY year_num, month_num, month_name ORDER BY year_num, month_num
"""

CLIENT_AGE_GROUPS = """
WITH ages AS (SELECT client_sk, 2026 - year(date_of_birth) AS age FROM dim_client)
SELECT CASE WHEN age >= 60 THEN '60+' WHEN age >= 45 THEN '45-59' WHEN age >= 30 THEN '30-44'
            ELSE '< 30' END AS age_group,
       count(DISTINCT client_sk) AS clients, count(contract_sk) AS contracts_signed,
       sum(contract_value) AS total_value_eur
FROM ages LEFT JOIN fact_contracts USING (client_sk) GROUP BY age_group ORDER BY min(age)
"""

QUARTER_OVER_QUARTER = f"""
WITH totals AS (
    SELECT year_num, quarter_num, sum(contract_value) AS quarter_total,
           lag(sum(contract_value)) OVER (ORDER BY year_num, quarter_num) AS prev_quarter_total
    FROM fact_contracts {_CALENDAR_JOIN} GROUP BY year_num, quarter_num
)
SELECT *, quarter_total - prev_quarter_total AS qoq_delta,
       {percent("quarter_total - prev_quarter_total", "prev_quarter_total", 6)} AS qoq_pct_change
FROM totals ORDER BY year_num, quarter_num
"""

STATUS_MIX = f"""
WITH counts AS (
    SELECT product_category, count(*) AS total_contracts, count(*) FILTER (status = 'Active') AS active_cnt,
           count(*) FILTER (status = 'Cancelled') AS cancelled_cnt,
           count(*) FILTER (status = 'Completed') AS completed_cnt
    FROM {CONTRACT_PRODUCT_JOIN} GROUP BY ALL
)
SELECT *, {percent("cancelled_cnt", "total_contracts")} AS cancellation_rate_pct
FROM counts ORDER BY cancellation_rate_pct DESC
"""

WEEKEND_SHARE = f"""
WITH totals AS (
    SELECT product_category, coalesce(sum(contract_value) FILTER (NOT is_weekend), 0) AS weekday_revenue_eur,
           coalesce(sum(contract_value) FILTER (is_weekend), 0) AS weekend_revenue_eur
    FROM {CONTRACT_PRODUCT_JOIN} {_CALENDAR_JOIN} GROUP BY ALL
)
SELECT *, {percent("weekend_revenue_eur", "weekday_revenue_eur + weekend_revenue_eur")} AS weekend_share_pct
FROM totals ORDER BY weekend_share_pct DESC NULLS LAST
"""

ADVISERS_WITHOUT_CANCELLATIONS = """
SELECT adviser_id, first_name || ' ' || last_name AS adviser_name, region, experience_level
FROM dim_adviser
WHERE adviser_sk IN (SELECT adviser_sk FROM fact_contracts
                     EXCEPT SELECT adviser_sk FROM fact_contracts WHERE status = 'Cancelled')
"""

TOP_PRODUCTS_PER_REGION = f"""
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY sum(contract_value) DESC, product_name, product_category)
           AS rank_in_region,
       product_name, product_category, sum(contract_value) AS revenue_eur
FROM {CONTRACT_PRODUCT_JOIN} JOIN dim_adviser USING (adviser_sk)
GROUP BY region, product_name, product_category QUALIFY rank_in_region <= 3 ORDER BY region, rank_in_region
"""

_REPORT_QUERIES = {
    "book_snapshot": BOOK_SNAPSHOT,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "top_advisers": TOP_ADVISERS,
    "monthly_ytd": MONTHLY_YTD,
    "client_age_groups": CLIENT_AGE_GROUPS,
    "quarter_over_quarter": QUARTER_OVER_QUARTER,
    "status_mix": STATUS_MIX,
    "weekend_share": WEEKEND_SHARE,
    "advisers_without_cancellations": ADVISERS_WITHOUT_CANCELLATIONS,
    "top_products_per_region": TOP_PRODUCTS_PER_REGION,
}

WAREHOUSE_REPORT_PACK = "\nUNION ALL\n".join(
    f"SELECT {report_no} AS report_no, '{name}' AS report, count(*) AS row_count FROM ({query})"
    for report_no, (name, query) in enumerate(_REPORT_QUERIES.items(), start=1)
)
