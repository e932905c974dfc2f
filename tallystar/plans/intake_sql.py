"""DuckDB SQL equivalents of the contract intake jobs."""

from tallystar.plans.common_sql import rounded_quotient

_PREMIUM_CENTS = rounded_quotient(
    "(contract_value::DECIMAL(30, 2) * 100)::HUGEINT", "duration_months::INT"
)

_MESSAGES_WITH_MEASURES = f"""(
    SELECT *, CASE product_category WHEN 'Insurance' THEN 0.04 WHEN 'Pension' THEN 0.05
                                    WHEN 'Investment' THEN 0.02 WHEN 'Mortgage' THEN 0.01 END AS rate,
           round(contract_value::DECIMAL(28, 2) * rate * coalesce(commission_factor, 1.0), 2)::DECIMAL(18, 2)
               AS commission,
           IF(rate IS NOT NULL AND product_category <> 'Investment' AND duration_months > 0,
              {_PREMIUM_CENTS}::DECIMAL(30, 0) * 0.01, NULL)::DECIMAL(18, 2) AS premium_monthly
    FROM (SELECT DISTINCT * FROM contract_intake) LEFT JOIN dim_product USING (product_sk)
)"""

_LATEST_MESSAGES = """(
    FROM contract_intake WHERE contract_id IS NOT NULL AND contract_value IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY changed_at DESC, message_id DESC) = 1
)"""

DERIVE_MEASURES = f"""
SELECT message_id, product_category, commission, premium_monthly, rate IS NULL AS lookup_failed FROM {_MESSAGES_WITH_MEASURES}
"""

SURROGATE_KEYS = """
SELECT contract_sk, row_number() OVER (ORDER BY signing_date_sk, adviser_sk, contract_sk) AS new_sk,
       printf('C-%07d', new_sk) AS new_id
FROM fact_contracts
"""

CONTRACT_APPEND = f"""
WITH first_sound AS (
    FROM {_MESSAGES_WITH_MEASURES}
    WHERE commission IS NOT NULL AND duration_months > 0 AND year(signing_date) BETWEEN 2020 AND 2026
      AND length(contract_id) <= 30 AND length(status) <= 20
      AND adviser_sk IN (SELECT adviser_sk FROM dim_adviser) AND client_sk IN (SELECT client_sk FROM dim_client)
      AND contract_id NOT IN (SELECT contract_id FROM fact_contracts)
    QUALIFY message_id = min(message_id) OVER (PARTITION BY contract_id)
)
SELECT (SELECT coalesce(max(contract_sk), 0) FROM fact_contracts) + row_number() OVER (ORDER BY message_id)
           AS contract_sk,
       contract_id, adviser_sk, client_sk, product_sk, strftime(signing_date, '%Y%m%d')::INT AS signing_date_sk,
       contract_value, commission, premium_monthly, duration_months, status
FROM first_sound
"""

CONTRACT_UPSERT = f"""
SELECT contract_id, coalesce(m.contract_value, f.contract_value) AS contract_value,
       coalesce(m.status, f.status) AS status, message_id, changed_at,
       CASE WHEN contract_sk IS NULL THEN 'inserted' WHEN message_id IS NULL THEN 'kept' ELSE 'updated' END AS origin
FROM (FROM fact_contracts QUALIFY contract_sk = max(contract_sk) OVER (PARTITION BY contract_id)) AS f
FULL JOIN {_LATEST_MESSAGES} AS m USING (contract_id)
"""

ARCHIVE_MESSAGES = """
SELECT changed_at::DATE AS changed_on, count(DISTINCT message_id) AS rows_loaded, max(message_id) AS last_message_id
FROM contract_intake GROUP BY ALL
"""

CONTRACT_INTAKE_STREAM = f"""
SELECT product_category, status, count(*) AS contracts, sum(contract_value) AS total_value_eur
FROM {_LATEST_MESSAGES} LEFT JOIN dim_product USING (product_sk) GROUP BY ALL
"""
