"""Warehouse storage: the five star schema tables, committed together atomically."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.unions import row_counts
from tallystar.session import overridden
from tallystar.sources.snapshots import Snapshot
from tallystar.warehouse.calendar import build_calendar
from tallystar.warehouse.layout import (
    CLUSTER_KEYS,
    CLUSTERED_PARQUET_OPTIONS,
    clustered,
)
from tallystar.warehouse.schema import CONTRACTS, DATES, STAR_TABLES, StarSchema

# Parquet footers store row counts, but only Spark's DataSource V2 reader can push a count down to them.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class ReconciliationError(RuntimeError):
    """Raised when the written row counts do not match the source row counts."""


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    location: str

    def snapshot(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.location)

    def star(self) -> StarSchema:
        """Return the tables of the latest snapshot. Reads are isolated from concurrent reloads."""
        return StarSchema(self.snapshot().table)

    def contracts_of(self, key: str, value: int) -> DataFrame:
        """Return the contracts for one adviser, client, product or signing date. Clustering enables data skipping."""
        if key not in CLUSTER_KEYS:
            raise ValueError(
                f"contracts are looked up by one of {CLUSTER_KEYS}, not by {key}"
            )
        return self.star().contracts.where(F.col(key) == value)

    def create(self) -> Snapshot:
        """Create the five empty tables with their schemas. Does nothing if the warehouse already exists."""
        snapshot = self.snapshot()
        if all(spec.name in snapshot.tables for spec in STAR_TABLES):
            return snapshot
        return snapshot.with_empty(
            {spec.name: spec.ddl for spec in STAR_TABLES}
        ).commit()

    def deliveries(self) -> dict[int, dict[str, int]]:
        """Return the stored row count per table for each published delivery."""
        return {
            int(delivery_id): counts
            for delivery_id, counts in self.snapshot()
            .notes.get("deliveries", {})
            .items()
        }

    def fingerprints(self) -> dict[int, str]:
        """Return the fingerprint recorded for each delivery when it was published."""
        return {
            int(delivery_id): value
            for delivery_id, value in self.snapshot()
            .notes.get("fingerprints", {})
            .items()
        }

    def replace(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Atomically replace all five tables. The date dimension is rebuilt unless it is provided in `tables`."""
        return self._draft(tables).commit()

    def publish_delivery(
        self,
        delivery_id: int,
        tables: Mapping[str, DataFrame],
        expected_counts: Mapping[str, int],
        fingerprint: str,
    ) -> Snapshot:
        """Like `replace`, but commit only if the written row counts match `expected_counts`."""
        draft = self._draft(tables)
        with overridden(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            count_rows = row_counts(
                {name: draft.table(name) for name in expected_counts}
            ).collect()
        # The pushed-down count is null for an empty table.
        stored_counts = {name: row_count or 0 for name, row_count in count_rows}
        if stored_counts != expected_counts:
            raise ReconciliationError(
                f"delivery {delivery_id}: read {dict(expected_counts)} but stored {stored_counts}"
            )
        deliveries = self.deliveries() | {delivery_id: stored_counts}
        fingerprints = self.fingerprints() | {delivery_id: fingerprint}
        return draft.commit(
            delivery_id=delivery_id, deliveries=deliveries, fingerprints=fingerprints
        )

    def register(self, prefix: str) -> str:
        """Register the latest snapshot in the catalog as the database ``<prefix>_v<version>`` and return that name.

        Each database is pinned to one snapshot, so its readers always see five consistent tables.
        Call this again after the warehouse changes, or to resume an interrupted registration.
        """
        snapshot = self.create()
        database = f"{prefix}_v{snapshot.version}"
        quoted_database = "`" + database.replace("`", "``") + "`"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_database} LOCATION {_quote_sql_string(f'{snapshot.location}/_catalog')}"
        )
        for spec in STAR_TABLES:
            table = f"{quoted_database}.{spec.name}"
            location = _quote_sql_string(snapshot.pattern(spec.name))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({spec.ddl}) USING parquet LOCATION {location}"
            )
        return database

    def _draft(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        tables = (
            tables
            if DATES.name in tables
            else {**tables, DATES.name: build_calendar(self.spark)}
        )
        conformed_tables = {
            spec.name: spec.conform(tables[spec.name]) for spec in STAR_TABLES
        }
        conformed_tables[CONTRACTS.name] = clustered(conformed_tables[CONTRACTS.name])
        return self.snapshot().with_tables(
            conformed_tables, **CLUSTERED_PARQUET_OPTIONS
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
