"""Null-safe joins on grouping keys. An empty key list treats all rows as a single group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `by` using null-safe equality. With no join keys, `right` must have at most one row."""
    if not by:
        if how not in ("inner", "left"):
            raise ValueError(f"a {how} join needs grouping columns")
        joined = left.withColumn("_single", right.select(F.struct("*")).scalar())
        if how == "inner":
            joined = joined.where("_single IS NOT NULL")
        return joined.select("*", "_single.*").drop("_single")
    aliases = {key: f"_right_{key}" for key in by}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
