"""Helpers for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(
    tables: Mapping[str, DataFrame], output_col: str = "row_count"
) -> DataFrame:
    """Return one row per ``table_name`` with its row count."""
    return union_all(
        df.agg(F.lit(table_name).alias("table_name"), F.count("*").alias(output_col))
        for table_name, df in tables.items()
    )
