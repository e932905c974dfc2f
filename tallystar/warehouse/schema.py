"""Star schema definition: a fact table of signed contracts with adviser, client, product and date dimensions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame

from tallystar.operators.joins import join_star
from tallystar.sources.specs import ColumnSpec, TableSpec

ADVISERS = TableSpec(
    "dim_adviser",
    (
        ColumnSpec("adviser_sk", "bigint", unique=True),
        ColumnSpec("adviser_id", "string", 20, unique=True),
        ColumnSpec("first_name", "string", 50),
        ColumnSpec("last_name", "string", 50),
        ColumnSpec("region", "string", 50),
        ColumnSpec("experience_level", "string", 20),
        ColumnSpec("hire_date", "date"),
        ColumnSpec("is_active", "boolean", default=True),
    ),
)

CLIENTS = TableSpec(
    "dim_client",
    (
        ColumnSpec("client_sk", "bigint", unique=True),
        ColumnSpec("client_id", "string", 20, unique=True),
        ColumnSpec("first_name", "string", 50),
        ColumnSpec("last_name", "string", 50),
        ColumnSpec("date_of_birth", "date"),
        ColumnSpec("gender", "string", 10, required=False),
        ColumnSpec("city", "string", 80),
        ColumnSpec("country", "string", 50, default="Germany"),
        ColumnSpec("acquisition_channel", "string", 30),
    ),
)

PRODUCTS = TableSpec(
    "dim_product",
    (
        ColumnSpec("product_sk", "bigint", unique=True),
        ColumnSpec("product_id", "string", 20, unique=True),
        ColumnSpec("product_name", "string", 100),
        ColumnSpec("product_category", "string", 40),
        ColumnSpec("provider", "string", 80),
        ColumnSpec("risk_level", "string", 20),
    ),
)

DATES = TableSpec(
    "dim_date",
    (
        ColumnSpec("date_sk", "int", unique=True),
        ColumnSpec("full_date", "date", unique=True),
        ColumnSpec("day_num", "tinyint"),
        ColumnSpec("month_num", "tinyint"),
        ColumnSpec("month_name", "string", 15),
        ColumnSpec("quarter_num", "tinyint"),
        ColumnSpec("year_num", "smallint"),
        ColumnSpec("day_of_week", "tinyint"),
        ColumnSpec("day_name", "string", 15),
        ColumnSpec("is_weekend", "boolean"),
        ColumnSpec("is_month_end", "boolean"),
    ),
)

CONTRACTS = TableSpec(
    "fact_contracts",
    (
        ColumnSpec("contract_sk", "bigint", unique=True),
        ColumnSpec("contract_id", "string", 30, unique=True),
        ColumnSpec("adviser_sk", "bigint", refers_to=ADVISERS.name),
        ColumnSpec("client_sk", "bigint", refers_to=CLIENTS.name),
        ColumnSpec("product_sk", "bigint", refers_to=PRODUCTS.name),
        ColumnSpec("signing_date_sk", "int", refers_to=DATES.name),
        ColumnSpec("contract_value", "decimal(18,2)"),
        ColumnSpec("commission", "decimal(18,2)"),
        ColumnSpec("premium_monthly", "decimal(18,2)", required=False),
        ColumnSpec("duration_months", "smallint"),
        ColumnSpec("status", "string", 20),
    ),
)

# The date dimension is generated, so a delivery contains only the other four tables.
DELIVERED_TABLES = (ADVISERS, CLIENTS, PRODUCTS, CONTRACTS)
STAR_TABLES = (*DELIVERED_TABLES, DATES)
FOREIGN_KEYS = {
    c.name: spec
    for c in CONTRACTS.columns
    for spec in STAR_TABLES
    if c.refers_to == spec.name
}

# Contract statuses used in reports. They are compared by exact string match.
ACTIVE = "Active"
CANCELLED = "Cancelled"
COMPLETED = "Completed"


class StarSchema:
    """A consistent snapshot of the five tables. `load_table` loads a table by name on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @property
    def advisers(self) -> DataFrame:
        return self.table(ADVISERS.name)

    @property
    def clients(self) -> DataFrame:
        return self.table(CLIENTS.name)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS.name)

    @property
    def contracts(self) -> DataFrame:
        return self.table(CONTRACTS.name)

    @property
    def dates(self) -> DataFrame:
        return self.table(DATES.name)

    def by_name(self) -> dict[str, DataFrame]:
        return {spec.name: self.table(spec.name) for spec in STAR_TABLES}

    def where(self, condition: Column) -> StarSchema:
        """Return a star schema with the fact table filtered by `condition` before any join."""
        return StarSchema(
            lambda name: (
                self.contracts.where(condition)
                if name == CONTRACTS.name
                else self.table(name)
            )
        )

    def contracts_with(self, *columns: str) -> DataFrame:
        """Select the given columns for each contract, joining only the dimensions that provide them.

        Contracts with no matching row in a joined dimension are dropped.
        """
        dimension_columns = [name for name in columns if name not in CONTRACTS.names]
        dimensions = {}
        for foreign_key, spec in FOREIGN_KEYS.items():
            matching_columns = [
                name for name in dimension_columns if name in spec.names
            ]
            if matching_columns:
                dimensions[foreign_key] = self.table(spec.name).selectExpr(
                    f"{spec.key} AS {foreign_key}", *matching_columns
                )
        return join_star(self.contracts, dimensions).select(*columns)
