"""DuckDB SQL queries for root-cause attribution and cancellation analysis."""

from tallystar.plans.common_sql import CONTRACT_PRODUCT_JOIN, SIGNING_YEAR

_LABELED_CONTRACTS = f"(SELECT *, {SIGNING_YEAR} AS year_num, (status = 'Cancelled')::INT AS lost FROM {CONTRACT_PRODUCT_JOIN})"

ROOT_CAUSE_STUDY = """
WITH suppliers AS (
    SELECT l_suppkey AS supplier_key, count(*) AS supplied, count(*) FILTER (l_returnflag = 'R') AS defective,
           supplied / sum(supplied) OVER () AS share, defective / supplied AS defect_rate
    FROM lineitem GROUP BY l_suppkey
)
SELECT *, sum(share * defect_rate) OVER () AS overall_rate, share * defect_rate / nullif(overall_rate, 0) AS posterior
FROM suppliers
"""

ROOT_CAUSE_POSTERIOR = f"""
WITH cells AS (SELECT year_num, provider, count(*) AS n, sum(lost) AS lost FROM {_LABELED_CONTRACTS} GROUP BY ALL),
rated AS (
    SELECT *, n / sum(n) OVER (PARTITION BY year_num) AS share,
           (SELECT sum(lost) / sum(n) FROM cells WHERE provider = c.provider AND year_num < c.year_num) AS prior_rate
    FROM cells AS c
)
SELECT year_num, provider, share, prior_rate, sum(share * prior_rate) OVER same_year AS total_probability,
       share * prior_rate / nullif(total_probability, 0) AS posterior,
       lost / nullif(sum(lost) OVER same_year, 0) AS observed
FROM rated WINDOW same_year AS (PARTITION BY year_num)
"""

ADVISER_MIX_ADJUSTED_CANCELLATIONS = f"""
WITH rated AS (
    SELECT *, avg(lost) OVER (PARTITION BY product_category) AS book_rate,
           count(*) OVER (PARTITION BY adviser_sk, product_category) AS in_category
    FROM {_LABELED_CONTRACTS}
)
SELECT adviser_sk, count(*) AS contracts, sum(lost)::BIGINT AS cancelled, avg(lost) AS pooled_rate,
       sum(lost / in_category) / count(DISTINCT product_category) AS equal_weight_rate,
       avg(book_rate) AS expected_rate, pooled_rate / nullif(expected_rate, 0) AS rate_ratio
FROM rated GROUP BY adviser_sk
"""

PROVIDER_CANCELLATION_RATES = f"""
SELECT provider, count(*) AS categories, sum(lost) / sum(n) AS pooled_rate, avg(lost / n) AS equal_weight_rate
FROM (SELECT provider, product_category, count(*) AS n, sum(lost) AS lost FROM {_LABELED_CONTRACTS} GROUP BY ALL)
GROUP BY ALL
"""

CANCELLATION_MIX_SHIFT = f"""
WITH cells AS (
    SELECT adviser_sk, year_num, product_category, count(*) AS n, sum(lost) AS lost FROM {_LABELED_CONTRACTS} GROUP BY ALL
), shared AS (
    SELECT b.adviser_sk, b.year_num, a.n AS n0, a.lost AS lost0, b.n AS n1, b.lost AS lost1,
           a.n / sum(a.n) OVER same_year AS weight0, b.n / sum(b.n) OVER same_year AS weight1
    FROM cells AS a JOIN cells AS b
      ON a.adviser_sk = b.adviser_sk AND a.product_category = b.product_category AND a.year_num + 1 = b.year_num
    WINDOW same_year AS (PARTITION BY b.adviser_sk, b.year_num)
)
SELECT adviser_sk, year_num, count(*) AS categories, sum(lost0) / sum(n0) AS rate_before,
       sum(lost1) / sum(n1) AS rate_now, sum(weight0 * (lost1 / n1 - lost0 / n0)) AS rate_effect,
       sum((weight1 - weight0) * lost1 / n1) AS mix_effect,
       bool_and(lost1 * n0 > lost0 * n1) AND sum(lost1) * sum(n0) < sum(lost0) * sum(n1)
           OR bool_and(lost1 * n0 < lost0 * n1) AND sum(lost1) * sum(n0) > sum(lost0) * sum(n1) AS reversal
FROM shared GROUP BY ALL HAVING count(*) >= 2
"""

CANCELLATION_BAYES_CLASSIFIER = f"""
WITH evidence AS (
    UNPIVOT (SELECT contract_sk, signing_date_sk < 20260101 AS trains, status = 'Cancelled' AS cancelled,
                    product_category, provider, experience_level, acquisition_channel
             FROM {CONTRACT_PRODUCT_JOIN} JOIN dim_adviser USING (adviser_sk) JOIN dim_client USING (client_sk))
    ON product_category, provider, experience_level, acquisition_channel INTO NAME feature VALUE value
), counted AS (
    SELECT *, count(*) FILTER (trains AND cancelled) OVER by_feature AS yes,
           count(*) FILTER (trains AND NOT cancelled) OVER by_feature AS no,
           count(DISTINCT value) FILTER (trains) OVER by_feature AS kinds,
           (count(*) FILTER (trains AND cancelled) OVER by_value + 1) / (yes + kinds + 1) AS if_yes,
           (count(*) FILTER (trains AND NOT cancelled) OVER by_value + 1) / (no + kinds + 1) AS if_no
    FROM evidence WINDOW by_feature AS (PARTITION BY feature), by_value AS (PARTITION BY feature, value)
)
SELECT contract_sk,
       (yes + 1) * product(if_yes) / ((yes + 1) * product(if_yes) + (no + 1) * product(if_no)) AS cancel_probability,
       cancelled
FROM counted WHERE NOT trains GROUP BY contract_sk, cancelled, yes, no
"""
