"""DuckDB SQL queries for delivery validation, warehouse reloads and exports."""

from tallystar.plans.common_sql import CALENDAR
from tallystar.plans.intake_sql import CONTRACT_APPEND
from tallystar.sources.specs import TableSpec
from tallystar.warehouse.schema import (
    ADVISERS,
    CLIENTS,
    CONTRACTS,
    DELIVERED_TABLES,
    PRODUCTS,
    STAR_TABLES,
)

_COLUMN_RULES = ",\n".join(
    f"('{spec.name}', '{c.name}', '{c.type}', {c.max_length or 'NULL'}, {c.required}, {c.default is not None},"
    f" {c.unique}, '{c.refers_to or ''}')"
    for spec in DELIVERED_TABLES
    for c in spec.columns
)

# Defines ``records`` (one row per CSV record) and ``cells`` (one row per well-formed record and schema column).
_PARSED_FIELDS_CTE = f"""
WITH rules(table_name, column_name, type, max_length, required, has_default, is_key, parent) AS (VALUES {_COLUMN_RULES}),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                   THEN [IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                         FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM staging_lines WHERE table_name IN (SELECT table_name FROM rules)
), headers AS (
    SELECT delivery_id, table_name, file_no, fields AS header
    FROM lines JOIN (SELECT table_name, list(column_name) AS known FROM rules GROUP BY ALL) USING (table_name)
    WHERE line_no = 1 AND list_has_all(known, fields) AND list_unique(fields) = len(fields)
), records AS (
    SELECT *, coalesce(len(fields) <> len(header), true) AS malformed
    FROM lines LEFT JOIN headers USING (delivery_id, table_name, file_no) WHERE line_no > 1 AND line_text <> ''
), texts AS (
    SELECT *, NOT list_contains(header, column_name) AS absent,
           nullif(nullif(nullif(fields[list_position(header, column_name)], ''), 'NaN'), 'NaT') AS text
    FROM records JOIN rules USING (table_name) WHERE NOT malformed
), typed AS (
    SELECT *, CASE
        WHEN type = 'string' THEN text
        WHEN type = 'boolean' THEN IF(text IN ('0', '1'), text, NULL)
        WHEN type = 'date' THEN IF(regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND text >= '0001',
                                   TRY_CAST(text AS DATE)::VARCHAR, NULL)
        WHEN type LIKE 'decimal%' THEN IF(regexp_full_match(text, '-?[0-9]{{1,16}}([.][0-9][0-9]?)?'), text, NULL)
        WHEN NOT regexp_full_match(text, '-?[0-9]+') THEN NULL
        WHEN type = 'smallint' THEN TRY_CAST(text AS SMALLINT)::VARCHAR
        WHEN type = 'int' THEN TRY_CAST(text AS INT)::VARCHAR
        ELSE TRY_CAST(text AS BIGINT)::VARCHAR END AS value
    FROM texts
), cells AS (
    SELECT *, CASE WHEN text IS NULL THEN IF(required AND NOT (absent AND has_default), 'not_null', NULL)
                   WHEN value IS NULL THEN 'type' WHEN length(text) > max_length THEN 'length' END AS rule
    FROM typed
)"""

# Adds ``links`` (one row per parsed, non-null foreign key value) and ``verdicts`` (one outcome per delivery).
_VALIDATION_CTE = f"""{_PARSED_FIELDS_CTE}, links AS (
    SELECT delivery_id, column_name, value,
           IF(parent = 'dim_date', value NOT IN (SELECT date_sk::VARCHAR FROM {CALENDAR}),
              NOT EXISTS (FROM cells AS p WHERE p.delivery_id = c.delivery_id AND p.table_name = c.parent
                                            AND p.column_name = c.column_name AND p.value = c.value)) AS orphan
    FROM cells AS c WHERE parent <> '' AND value IS NOT NULL
), faulty AS (
    SELECT delivery_id FROM records WHERE malformed
    UNION SELECT delivery_id FROM cells WHERE rule IS NOT NULL
    UNION SELECT delivery_id FROM links WHERE orphan
    UNION SELECT delivery_id FROM cells WHERE is_key GROUP BY delivery_id, column_name, value HAVING count(value) > 1
), verdicts AS (
    SELECT delivery_id,
           CASE WHEN (SELECT count(DISTINCT table_name) FROM lines WHERE delivery_id = d.delivery_id) < 4
                    THEN 'missing_file'
                WHEN delivery_id IN (FROM faulty) THEN 'rejected' ELSE 'published' END AS outcome
    FROM (SELECT DISTINCT delivery_id FROM staging_lines) AS d
)"""


def _build_typed_rows_query(spec: TableSpec) -> str:
    columns = ", ".join(
        f"(max(value) FILTER (column_name = '{c.name}'))::{c.type} AS {c.name}"
        for c in spec.columns
    )
    return f"""(
    SELECT delivery_id, file_no, line_no, {columns}, count(*) FILTER (rule = 'type') AS bad_fields,
           bool_or(absent AND has_default) AS defaulted
    FROM cells WHERE table_name = '{spec.name}' GROUP BY ALL
)"""


STAGED_CONTRACTS_SCAN = f"""{_PARSED_FIELDS_CTE}
SELECT delivery_id, file_no, line_no, {", ".join(CONTRACTS.names)}, malformed,
       coalesce(bad_fields, 0)::INT AS ill_typed
FROM records LEFT JOIN {_build_typed_rows_query(CONTRACTS)} USING (delivery_id, file_no, line_no)
WHERE table_name = 'fact_contracts'
"""

STAGED_CLIENTS_SCAN = f"""{_PARSED_FIELDS_CTE}
SELECT * EXCLUDE (bad_fields, defaulted) REPLACE (IF(defaulted, 'Germany', country) AS country),
       defaulted AS country_defaulted
FROM {_build_typed_rows_query(CLIENTS)}
"""

CHECK_COLUMNS = f"""{_PARSED_FIELDS_CTE}
SELECT delivery_id, table_name, column_name, rule, count(*) AS violations
FROM cells WHERE rule IS NOT NULL GROUP BY ALL
UNION ALL
SELECT delivery_id, table_name, '*', 'malformed', count(*) FROM records WHERE malformed GROUP BY ALL
"""

CHECK_UNIQUE = f"""{_PARSED_FIELDS_CTE}
SELECT delivery_id, table_name, column_name AS key_column, value AS key_value, count(*) AS occurrences
FROM cells WHERE is_key AND value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"""{_VALIDATION_CTE}
SELECT delivery_id, column_name AS key_column, count(value) AS checked, count(*) FILTER (orphan) AS orphans,
       count(DISTINCT value) FILTER (orphan) AS orphan_keys
FROM (SELECT delivery_id, unnest(['adviser_sk', 'client_sk', 'product_sk', 'signing_date_sk']) AS column_name
      FROM verdicts)
LEFT JOIN links USING (delivery_id, column_name) GROUP BY ALL
"""

WAREHOUSE_RELOAD = f"""{_VALIDATION_CTE}, attempts AS (
    SELECT delivery_id, table_name, outcome, count(line_no) AS records_read
    FROM (SELECT *, unnest(['dim_adviser', 'dim_client', 'dim_product', 'fact_contracts']) AS table_name
          FROM verdicts)
    LEFT JOIN records USING (delivery_id, table_name) GROUP BY ALL
)
SELECT *, coalesce(last_value(IF(outcome = 'published', records_read, NULL) IGNORE NULLS)
                       OVER (PARTITION BY table_name ORDER BY delivery_id), 0) AS rows_stored
FROM attempts
"""

RELOAD_THEN_REPORT = f"""{_VALIDATION_CTE}
SELECT delivery_id, region, product_category, TRY_CAST(signing_date_sk // 10000 AS SMALLINT) AS year_num,
       count(*) AS contracts_signed, sum(contract_value) AS total_value_eur, sum(commission) AS total_commission_eur
FROM {_build_typed_rows_query(CONTRACTS)}
JOIN {_build_typed_rows_query(ADVISERS)} USING (delivery_id, adviser_sk)
JOIN {_build_typed_rows_query(PRODUCTS)} USING (delivery_id, product_sk)
WHERE delivery_id = (SELECT max(delivery_id) FROM verdicts WHERE outcome = 'published') GROUP BY ALL
"""

DELIVERY_CHANGES = f"""{_VALIDATION_CTE}, sound AS (
    SELECT delivery_id AS newer, lag(delivery_id) OVER (ORDER BY delivery_id) AS older
    FROM verdicts WHERE outcome = 'published'
), settled AS (
    SELECT delivery_id, table_name, column_name,
           CASE WHEN absent AND has_default THEN IF(type = 'boolean', '1', 'Germany')
                WHEN type LIKE 'decimal%' THEN TRY_CAST(value AS DECIMAL(18, 2))::VARCHAR ELSE value END AS held,
           max(value) FILTER (is_key AND type = 'string')
               OVER (PARTITION BY delivery_id, table_name, file_no, line_no) AS business_key
    FROM cells
), compared AS (
    SELECT newer, older, table_name, business_key, column_name, min(delivery_id) AS since, max(delivery_id) AS until,
           max(held) FILTER (delivery_id = newer) IS DISTINCT FROM max(held) FILTER (delivery_id = older) AS differs
    FROM sound JOIN settled ON delivery_id IN (newer, older) GROUP BY ALL
)
SELECT newer AS delivery_id, older AS previous_delivery_id, table_name, business_key,
       CASE WHEN since = newer THEN 'inserted' WHEN until = older THEN 'deleted' ELSE 'updated' END AS change_type,
       string_agg(column_name, ',' ORDER BY column_name) FILTER (since < until) AS changed_columns
FROM compared WHERE differs GROUP BY ALL
"""

WAREHOUSE_DRILLDOWN = f"""
WITH book AS (FROM fact_contracts UNION ALL BY NAME ({CONTRACT_APPEND})), keyed AS (
    SELECT unnest(['adviser_sk', 'client_sk', 'product_sk', 'signing_date_sk']) AS filter_column,
           unnest([adviser_sk, client_sk, product_sk, signing_date_sk]) AS filter_value,
           contract_sk, contract_id, contract_value, commission, status
    FROM book
)
FROM keyed SEMI JOIN (FROM keyed WHERE contract_sk = (SELECT max(contract_sk) FROM book))
USING (filter_column, filter_value)
"""

_CALENDAR_CTE = f"WITH dim_date AS {CALENDAR}"


def _build_violation_queries(spec: TableSpec) -> list[str]:
    parent_keys = {parent.name: parent.key for parent in STAR_TABLES}
    queries = []
    for c in spec.columns:
        conditions = {
            "not_null": c.required and f"{c.name} IS NULL",
            "length": c.max_length and f"length({c.name}) > {c.max_length}",
            "unique": c.unique
            and f"{c.name} IN (SELECT {c.name} FROM {spec.name} GROUP BY 1 HAVING count(*) > 1)",
            "foreign_key": c.refers_to
            and f"{c.name} NOT IN (SELECT {parent_keys[c.refers_to]} FROM {c.refers_to})",
        }
        queries += [
            f"SELECT '{spec.name}', '{c.name}', '{rule}', count(*) FROM {spec.name} WHERE {condition}"
            for rule, condition in conditions.items()
            if condition
        ]
    return queries


_VIOLATIONS = f"""
SELECT * FROM ({" UNION ALL ".join(query for spec in STAR_TABLES for query in _build_violation_queries(spec))})
    AS checks(table_name, column_name, rule, violations)
WHERE violations > 0
"""

WAREHOUSE_INTEGRITY = _CALENDAR_CTE + _VIOLATIONS

CREATE_DATABASE = _CALENDAR_CTE + " UNION ALL ".join(
    f" SELECT '{spec.name}' AS table_name, count(*) AS row_count FROM {spec.name}"
    for spec in STAR_TABLES
)

RELOAD_FROM_TABLES = f"""
SELECT table_name, IF(broken, 0, row_count) AS rows_stored, IF(broken, 'rejected', 'published') AS outcome
FROM (SELECT *, EXISTS ({WAREHOUSE_INTEGRITY}) AS broken FROM ({CREATE_DATABASE}))
"""

RECONCILED_BACKUP = f"""
SELECT table_name, row_count AS rows_read, row_count AS rows_stored, true AS reconciled FROM ({CREATE_DATABASE})
"""


def _build_round_trip_query(spec: TableSpec) -> str:
    def build_null_marker_predicate(required: bool) -> str:
        string_columns = [
            c.name
            for c in spec.columns
            if c.type == "string" and c.required == required
        ]
        return f"list_has_any([{', '.join(string_columns)}]::VARCHAR[], ['', 'NaN', 'NaT'])"

    return f"""
SELECT '{spec.name}' AS table_name, count(*) AS n, count(*) FILTER ({build_null_marker_predicate(True)}) AS spoiled,
       count(*) FILTER ({build_null_marker_predicate(False)}) AS altered, {"sum(contract_value)" if spec is CONTRACTS else "NULL"} AS total
FROM {spec.name}
"""


EXPORT_THEN_RELOAD = f"""{_CALENDAR_CTE}
SELECT table_name, IF(sound, 'published', 'rejected') AS outcome, n AS records_read, IF(sound, n, 0) AS rows_stored,
       IF(sound, n - altered, 0) AS rows_identical, IF(sound, total, NULL) AS total_value
FROM (SELECT *, sum(spoiled) OVER () = 0 AND NOT EXISTS ({_VIOLATIONS}) AS sound
      FROM ({"UNION ALL".join(map(_build_round_trip_query, STAR_TABLES))}))
"""


def _build_control_totals_query(spec: TableSpec) -> str:
    null_count_expr = " + ".join(
        f"count(*) FILTER (coalesce({name}::VARCHAR, '') = '')" for name in spec.names
    )
    string_columns = ", ".join(c.name for c in spec.columns if c.type == "string")
    return f"""
SELECT '{spec.name}' AS table_name, count(*) AS row_count, {null_count_expr} AS null_fields,
       coalesce(sum(length(concat({string_columns}))), 0)::BIGINT AS text_chars,
       {"sum(contract_value)" if spec is CONTRACTS else "NULL"} AS total_value
FROM {spec.name}
"""


WAREHOUSE_CSV_EXPORT = _CALENDAR_CTE + "UNION ALL".join(
    map(_build_control_totals_query, STAR_TABLES)
)

CONTRACTS_CSV_EXPORT = """
SELECT * REPLACE (nullif(contract_id, '') AS contract_id, nullif(status, '') AS status) FROM fact_contracts
"""

DATE_DIMENSION = f"""
SELECT *, (SELECT count(*) FROM fact_contracts WHERE signing_date_sk = date_sk) AS contracts_signed FROM {CALENDAR}
"""

CLUSTER_FACT = """
SELECT signing_date_sk // 100 AS signing_month, count(*) AS contracts, count(DISTINCT adviser_sk) AS advisers,
       count(premium_monthly) AS with_premium, sum(contract_value) AS total_value,
       min(signing_date_sk) AS first_date_sk, max(signing_date_sk) AS last_date_sk
FROM fact_contracts GROUP BY ALL
"""
