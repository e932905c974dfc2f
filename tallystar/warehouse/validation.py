"""Data quality checks that run on deliveries before loading.

All tables of all deliveries are validated in a single pass. Loading needs only a validity flag per record, while the
rejection reports explode records into one row per cell. A single aggregation counts how often each key value occurs
as a unique key (``holders``) and as a foreign key (``users``). This detects both duplicate keys and orphaned
references without a join and is insensitive to key skew.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.labels import map_lookup
from tallystar.session import overridden
from tallystar.sources.deliveries import (
    IS_RECORD,
    TYPE_PATTERNS,
    get_distinct_columns,
    validate_records,
    is_present_sql,
    split_records,
    cast_field_sql,
)
from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import use_small_partitions, estimate_size_bytes
from tallystar.sources.specs import ColumnSpec, TableSpec
from tallystar.warehouse.calendar import build_calendar, get_calendar_range
from tallystar.warehouse.schema import DATES, DELIVERED_TABLES, FOREIGN_KEYS

_COLUMN_RULES_SCHEMA = (
    "column_name string, slot int, type string, max_length int, required boolean, has_default boolean,"
    " holds boolean, uses boolean"
)
_IS_ORPHAN_KEY = "users > 0 AND holders = 0"

_STAGING_SETTINGS = {
    # With this many columns, whole-stage codegen would produce a method too large for the JVM to compile.
    "spark.sql.codegen.maxFields": "20",
    # One open writer per table avoids buffering and sorting records, unless a task spans several deliveries.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def column_faults(lines: DataFrame) -> DataFrame:
    """Count ``violations`` per delivery, table, column and ``rule`` (not_null, type, length or malformed).

    A malformed record is counted once, under the column name ``*``.
    """
    # Predicate pushdown would inline the rules into a plain filter, making it too large for the JVM to compile.
    violated_rule = F.explode(F.when(F.isnotnull("rule"), F.array("rule")))
    violations = _validate_cells(lines, lambda column: True).withColumn(
        "rule", violated_rule
    )
    return violations.groupBy("delivery_id", "table_name", "column_name", "rule").agg(
        F.count("*").alias("violations")
    )


def duplicate_keys(lines: DataFrame) -> DataFrame:
    """Return the surrogate and business keys duplicated among the parseable records of each delivered table."""
    table_by_key = {
        column.name: spec.name
        for spec in DELIVERED_TABLES
        for column in spec.columns
        if column.unique
    }
    duplicates = _count_key_usage(
        _validate_cells(lines, lambda column: column.unique)
    ).where("holders > 1")
    return duplicates.select(
        "delivery_id",
        map_lookup("key_column", table_by_key).alias("table_name"),
        "key_column",
        "key_value",
        F.col("holders").alias("occurrences"),
    )


def orphaned_contracts(lines: DataFrame) -> DataFrame:
    """Count the contracts ``checked``, the ``orphans`` and distinct ``orphan_keys`` per delivery and foreign key."""
    key_usage = _with_calendar_keys(
        _count_key_usage(
            _validate_cells(lines, lambda column: column.name in FOREIGN_KEYS)
        )
    ).where("users > 0")
    all_foreign_keys = (
        lines.select("delivery_id")
        .distinct()
        .withColumn("key_column", F.explode(F.lit(list(FOREIGN_KEYS))))
    )
    return (
        key_usage.unionByName(all_foreign_keys, allowMissingColumns=True)
        .groupBy("delivery_id", "key_column")
        .agg(
            F.expr("zeroifnull(sum(users)) AS checked"),
            F.expr(f"sum(IF({_IS_ORPHAN_KEY}, users, 0)) AS orphans"),
            F.expr(f"count_if({_IS_ORPHAN_KEY}) AS orphan_keys"),
        )
    )


def summarize_deliveries(
    lines: DataFrame, specs: Sequence[TableSpec] = DELIVERED_TABLES
) -> DataFrame:
    """Return one row per delivery with a ``complete`` flag and a record count column named after each table.

    The ``fingerprint`` is a checksum over all lines that does not depend on their storage order.
    """
    table_names = [spec.name for spec in specs]
    is_complete_sql = " AND ".join(
        f"bool_or(table_name = '{table}')" for table in table_names
    )
    record_counts = [
        F.expr(f"count_if(table_name = '{table}' AND {IS_RECORD}) AS {table}")
        for table in table_names
    ]
    fingerprint = F.expr(
        "string(sum(CAST(xxhash64(table_name, file_no, line_no, line_text) AS decimal(20,0))))"
    )
    aggregates = [
        F.expr(is_complete_sql).alias("complete"),
        fingerprint.alias("fingerprint"),
        *record_counts,
    ]
    return lines.groupBy("delivery_id").agg(*aggregates)


def stage_records(
    lines: DataFrame, specs: Sequence[TableSpec] = DELIVERED_TABLES
) -> DataFrame:
    """Materialize `validate_records` so lines are parsed once, partitioned by delivery and table for pruned reads."""
    with use_small_partitions(lines.sparkSession), overridden(
        lines.sparkSession, _STAGING_SETTINGS
    ):
        return materialize(
            validate_records(lines, specs), partition_by=["delivery_id", "table_name"]
        )


def find_invalid_deliveries(
    staged: DataFrame, specs: Sequence[TableSpec] = DELIVERED_TABLES
) -> set[int]:
    """Return the delivery IDs in `stage_records` output with an invalid record, duplicate key or orphaned reference."""

    def build_key_struct_sql(spec: TableSpec, column: ColumnSpec) -> str:
        key = FOREIGN_KEYS[column.name].key if column.refers_to else column.name
        fields = f"'{key}' AS key, string({column.name}) AS value, {int(column.unique)} AS holders"
        return f"IF(table_name = '{spec.name}', struct({fields}), NULL)"

    table_names = [spec.name for spec in specs]
    key_structs = [
        build_key_struct_sql(spec, c)
        for spec in specs
        for c in spec.columns
        if c.unique or c.refers_to in table_names
    ]
    if DATES not in specs:
        staged = staged.withColumn(
            "broken", F.col("broken") | _is_outside_calendar(staged)
        )
    # Treat an invalid record as an orphaned reference so that the same aggregation detects it.
    key_structs.append("IF(broken, struct('' AS key, '' AS value, 0 AS holders), NULL)")
    key_occurrences = staged.selectExpr(
        "delivery_id", f"explode(array({', '.join(key_structs)})) AS it"
    ).where("it IS NOT NULL")
    key_counts = key_occurrences.groupBy("delivery_id", "it.key", "it.value").agg(
        F.sum("it.holders").alias("holders")
    )
    # Most keys occur once, so a task's aggregation state is about as large as its input on both sides of the shuffle.
    with use_small_partitions(staged.sparkSession, estimate_size_bytes(staged)):
        return {
            row.delivery_id
            for row in key_counts.where("holders != 1")
            .select("delivery_id")
            .distinct()
            .collect()
        }


def _is_outside_calendar(staged: DataFrame) -> Column:
    date_key = F.col("signing_date_sk")
    signing_date = F.concat_ws(
        "-", F.floor(date_key / 10_000), F.floor(date_key / 100) % 100, date_key % 100
    ).try_cast("date")
    return date_key.isNotNull() & ~F.coalesce(
        signing_date.between(*get_calendar_range(staged.sparkSession)), F.lit(False)
    )


def _validate_cells(
    lines: DataFrame, column_filter: Callable[[ColumnSpec], bool]
) -> DataFrame:
    """Return one row per record and selected column, with any violated ``rule`` and, for keys, the ``key_value``."""
    column_names = [column.name for column in get_distinct_columns(DELIVERED_TABLES)]
    rules = {
        spec.name: [
            {
                "column_name": column.name,
                "slot": column_names.index(column.name),
                "type": column.type,
                "max_length": column.max_length,
                "required": column.required,
                "has_default": column.default is not None,
                "holds": column.unique,
                "uses": column.refers_to is not None,
            }
            for column in spec.columns
            if column_filter(column)
        ]
        for spec in DELIVERED_TABLES
    }
    rules_by_table = F.from_json(
        F.lit(json.dumps(rules | {"*": [{"column_name": "*"}]})),
        f"map<string, array<struct<{_COLUMN_RULES_SCHEMA}>>>",
    )
    cast_failure_cases = " ".join(
        f"WHEN '{type_name}' THEN {cast_field_sql('text', type_name)} IS NULL"
        for type_name in TYPE_PATTERNS
    )
    return (
        split_records(lines, DELIVERED_TABLES)
        .select(
            "*",
            F.inline(
                F.element_at(
                    rules_by_table, F.expr("IF(fields IS NULL, '*', table_name)")
                )
            ),
        )
        .withColumn("text", F.expr("get(fields, positions[slot])"))
        .withColumn("text", F.when(F.expr(is_present_sql("text")), F.col("text")))
        .selectExpr(
            "*",
            f"""CASE WHEN fields IS NULL THEN 'malformed'
                     WHEN text IS NULL THEN IF(required AND NOT (has_default AND positions[slot] < 0), 'not_null', NULL)
                     WHEN type = 'string' THEN IF(length(text) > max_length, 'length', NULL)
                     WHEN CASE type {cast_failure_cases} END THEN 'type' END AS rule""",
        )
        .selectExpr(
            "*",
            """CASE WHEN NOT (holds OR uses) OR rule = 'type' THEN NULL
                    WHEN type = 'string' THEN text
                    ELSE string(try_cast(text AS bigint)) END AS key_value""",
        )
    )


def _count_key_usage(cells: DataFrame) -> DataFrame:
    """Count unique key occurrences (``holders``) and foreign key references (``users``) per delivery and key value.

    All other cells are grouped under a null key value.
    """
    return cells.groupBy(
        "delivery_id", F.col("column_name").alias("key_column"), "key_value"
    ).agg(
        F.expr("count(key_value) FILTER (WHERE holds) AS holders"),
        F.expr("count(key_value) FILTER (WHERE uses) AS users"),
        F.count("rule").alias("broken"),
    )


def _with_calendar_keys(key_usage: DataFrame) -> DataFrame:
    """Set ``holders`` to 1 for keys found in the date dimension, which is generated rather than delivered."""
    (date_key_column,) = [key for key, spec in FOREIGN_KEYS.items() if spec is DATES]
    date_keys = build_calendar(key_usage.sparkSession).selectExpr(
        f"'{date_key_column}' AS key_column",
        f"string({DATES.key}) AS key_value",
        "true AS on_calendar",
    )
    # Safe to broadcast: the date dimension has one row per day regardless of the delivery size.
    joined = key_usage.join(F.broadcast(date_keys), ["key_column", "key_value"], "left")
    return joined.withColumn("holders", F.expr("IF(on_calendar, 1, holders)")).drop(
        "on_calendar"
    )
