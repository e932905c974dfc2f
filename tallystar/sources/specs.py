"""Table schema definitions: column types plus the constraints that Spark does not enforce."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    """A column's type and constraints.

    `max_length` is in code points. `refers_to` makes the column a foreign key to the named table's first column.
    """

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    unique: bool = False
    default: str | bool | None = None
    refers_to: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def business_key(self) -> str:
        """The name of the natural key: the first unique column after the primary key."""
        return next(column.name for column in self.columns[1:] if column.unique)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to this schema by column name. Missing columns get their defaults; explicit nulls are preserved."""
        unknown_columns = set(df.columns) - set(self.names)
        missing_columns = {
            column.name: column
            for column in self.columns
            if column.name not in df.columns
        }
        missing_required = {
            name
            for name, column in missing_columns.items()
            if column.required and column.default is None
        }
        if unknown_columns or missing_required:
            raise ValueError(
                f"{self.name}: unknown columns {sorted(unknown_columns)}, missing ones {sorted(missing_required)}"
            )
        filled_df = df.withColumns(
            {name: F.lit(column.default) for name, column in missing_columns.items()}
        )
        return filled_df.selectExpr(
            *[f"CAST({c.name} AS {c.type}) AS {c.name}" for c in self.columns]
        )
