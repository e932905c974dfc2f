"""Helpers for collecting query results and comparing tables by schema and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.plans.inputs import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, or only the given columns, as tuples sorted in ascending order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [_null_safe_sort_key(value) for value in row],
    )


def values(df: DataFrame, column: str, *order: str) -> list:
    """Collect one column of `df` as a list, sorted by the `order` columns if any are given."""
    return [row[column] for row in (df.orderBy(*order) if order else df).collect()]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_indices = sorted(
        range(actual.num_columns),
        key=lambda i: pa.types.is_floating(actual.schema.types[i]),
    )

    def sort_key(row: tuple) -> list:
        return [_null_safe_sort_key(row[i]) for i in sort_indices]

    for actual_row, expected_row in zip(
        sorted(table_to_rows(actual), key=sort_key),
        sorted(table_to_rows(expected), key=sort_key),
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def _null_safe_sort_key(value: object) -> tuple:
    return (0,) if value is None else (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
