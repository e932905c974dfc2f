"""Data quality checks for database-style constraints on typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.unions import row_counts, union_all
from tallystar.sources.specs import ColumnSpec, TableSpec


def normalize_missing(
    df: DataFrame, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Replace NaN with null and add missing columns with their defaults. Existing nulls are never filled."""
    cleaned = {
        name: F.nanvl(name, F.lit(None).cast(dtype))
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    missing_columns = {
        name: F.lit(value)
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    return df.withColumns(cleaned | missing_columns)


def violated_rule(spec: ColumnSpec) -> Column:
    """Return the rule that the value violates (``not_null``, ``type`` or ``length``), or null if it is valid."""
    value = F.col(spec.name)
    rule = F.when(value.isNull(), "not_null" if spec.required else None)
    rule = rule.when(value.try_cast(spec.type).isNull(), "type")
    return (
        rule
        if spec.max_length is None
        else rule.when(F.length(value) > spec.max_length, "length")
    )


def count_column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count ``violations`` per ``column_name`` and ``rule``."""
    checks = [
        F.struct(F.lit(c.name).alias("column_name"), violated_rule(c).alias("rule"))
        for c in spec.columns
    ]
    violations = df.select(F.inline(F.array(*checks))).where("rule IS NOT NULL")
    return violations.groupBy("column_name", "rule").agg(
        F.count("*").alias("violations")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that appear in more than one row, with their ``occurrences``."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )


def orphan_keys(
    df: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null values of foreign key `key` with no match in `parent`, with their ``occurrences``."""
    key_counts = (
        df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("occurrences"))
    )
    return key_counts.join(
        parent.select(F.col(parent_key).alias(key)), key, "left_anti"
    )


def count_constraint_violations(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Check all declared constraints and count the violating rows as ``violations`` per table, column and rule."""
    primary_keys = {spec.name: spec.key for spec in specs}

    def sum_violations(
        invalid_keys: DataFrame, column_name: str, rule: str
    ) -> DataFrame:
        grouped = invalid_keys.groupBy(
            F.lit(column_name).alias("column_name"), F.lit(rule).alias("rule")
        )
        return grouped.agg(F.sum("occurrences").alias("violations"))

    def validate_table(spec: TableSpec) -> DataFrame:
        df = tables[spec.name]
        violations = [count_column_violations(df, spec)]
        for c in spec.columns:
            if c.unique:
                violations.append(
                    sum_violations(find_duplicate_keys(df, [c.name]), c.name, "unique")
                )
            if c.refers_to:
                orphans = orphan_keys(
                    df, c.name, tables[c.refers_to], primary_keys[c.refers_to]
                )
                violations.append(sum_violations(orphans, c.name, "foreign_key"))
        return union_all(violations).select(F.lit(spec.name).alias("table_name"), "*")

    return union_all(map(validate_table, specs))


def reconcile_counts(
    source: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare ``rows_read`` and ``rows_stored`` per table. ``reconciled`` is false if they differ or one is missing."""
    counts = row_counts(source, "rows_read").join(
        row_counts(stored, "rows_stored"), "table_name", "full"
    )
    return counts.withColumn("reconciled", F.expr("rows_read <=> rows_stored"))
