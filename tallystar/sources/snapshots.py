"""Atomic multi-table writes: data is written to new folders, then committed with a single manifest file.

A location holds ``<table>/<id>/`` data folders and numbered manifests in ``_versions/``. Readers use the latest
manifest, so a job that fails partway has no visible effect, and published files are never overwritten.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.session import run_concurrently
from tallystar.sources.filesystem import FileSystem
from tallystar.sources.scratch import get_shared_folder

ALL_WRITES = slice(None)
LAST_WRITE = slice(-1, None)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the location since this snapshot was read."""


@dataclass(frozen=True)
class StoredTable:
    schema: str
    folders: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Snapshot:
    """A version of the tables at a location, with free-form commit metadata in `notes`.

    The ``with_*`` methods write data and return an uncommitted snapshot that can be read and validated. It is not
    visible to other readers until `commit` is called.
    """

    spark: SparkSession
    location: str
    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Snapshot:
        """Load the latest snapshot, or return version 0 with no tables if nothing has been committed."""
        fs = FileSystem(spark, location)
        latest_version = _find_latest_version(fs)
        if not latest_version:
            return cls(spark, fs.root)
        manifest = json.loads(fs.read_text(_manifest_path(latest_version)))
        tables = {
            name: StoredTable(table["schema"], table["folders"])
            for name, table in manifest["tables"].items()
        }
        return cls(spark, fs.root, manifest["version"], tables, manifest["notes"])

    def paths(self, name: str) -> list[str]:
        return [
            f"{self.location}/{name}/{folder}" for folder in self.tables[name].folders
        ]

    def pattern(self, name: str) -> str:
        """Return a table's `paths` as a single path or glob, for readers that accept only one path."""
        folders = self.tables[name].folders or ["empty"]
        return f"{self.location}/{name}/" + (
            folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        )

    def table(self, name: str, writes: slice = ALL_WRITES) -> DataFrame:
        """Read a table, optionally limited to a slice of its `writes`, which are ordered oldest first."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"no table {name} has been published at {self.location}"
            )
        return self.spark.read.schema(self.tables[name].schema).parquet(
            *self.paths(name)[writes]
        )

    def with_empty(self, schemas: Mapping[str, str]) -> Snapshot:
        """Return an uncommitted snapshot that adds empty tables with these schemas. Existing tables are unchanged."""
        return replace(
            self,
            tables={name: StoredTable(ddl) for name, ddl in schemas.items()}
            | self.tables,
        )

    def with_tables(
        self, dfs: Mapping[str, DataFrame], **write_options: Any
    ) -> Snapshot:
        """Write `dfs` concurrently and return an uncommitted snapshot in which they replace same-named tables."""
        new_tables = run_concurrently(
            self.spark, lambda name: self._write(name, dfs[name], write_options), dfs
        )
        return replace(self, tables={**self.tables, **new_tables})

    def with_rows(
        self, name: str, rows: DataFrame, keep: slice = ALL_WRITES, **write_options: Any
    ) -> Snapshot:
        """Append `rows` to a table, matching columns by name, and return an uncommitted snapshot.

        `keep` selects which of the table's earlier writes to retain. No existing data is rewritten.
        """
        existing = self.tables.get(name) or StoredTable(
            rows.schema.toNullable().toDDL()
        )
        schema = StructType.fromDDL(existing.schema)
        if sorted(rows.columns) != sorted(schema.names):
            raise ValueError(
                f"{name} has the columns {schema.names}, not {rows.columns}"
            )
        appended = self._write(name, rows.to(schema), write_options)
        updated = replace(existing, folders=existing.folders[keep] + appended.folders)
        return replace(self, tables={**self.tables, name: updated})

    def commit(self, **notes: Any) -> Snapshot:
        """Commit this snapshot as the next version. Raise `ConcurrentWriteError` if another job committed first."""
        committed = replace(
            self, version=self.version + 1, notes={**self.notes, **notes}
        )
        tables = {name: asdict(table) for name, table in committed.tables.items()}
        manifest = json.dumps(
            {"version": committed.version, "tables": tables, "notes": committed.notes},
            indent=1,
        )
        if not FileSystem(self.spark, self.location).create(
            _manifest_path(committed.version), manifest
        ):
            raise ConcurrentWriteError(
                f"version {committed.version} of {self.location} already exists"
            )
        return committed

    def unused_paths(self) -> list[str]:
        """List data folders left by older versions and uncommitted writes, for a retention policy to delete."""
        fs = FileSystem(self.spark, self.location)
        referenced_paths = {path for name in self.tables for path in self.paths(name)}
        all_paths = [
            f"{self.location}/{path}"
            for name in self.tables
            for path in fs.matches(f"{name}/*")
        ]
        return [path for path in all_paths if path not in referenced_paths]

    def _write(
        self, name: str, df: DataFrame, options: Mapping[str, Any]
    ) -> StoredTable:
        folder = uuid.uuid4().hex
        df.write.save(f"{self.location}/{name}/{folder}", "parquet", **options)
        return StoredTable(df.schema.toNullable().toDDL(), [folder])


def _manifest_path(version: int) -> str:
    return f"_versions/{version:012d}.json"


def _find_latest_version(fs: FileSystem) -> int:
    """Find the latest version by exponential search. Versions are consecutive from 1, so no listing is needed."""
    upper_bound = 1
    while fs.exists(_manifest_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        upper_bound // 2,
        key=lambda version: not fs.exists(_manifest_path(version)),
    )


def publish(
    dfs: Mapping[str, DataFrame], location: str, **write_options: Any
) -> Snapshot:
    """Atomically replace the named tables at `location`. With concurrent writers, the last commit wins."""
    spark = next(iter(dfs.values())).sparkSession
    new_tables = Snapshot(spark, location).with_tables(dfs, **write_options).tables
    while True:
        current = Snapshot.latest(spark, location)
        try:
            return replace(current, tables={**current.tables, **new_tables}).commit()
        except ConcurrentWriteError:
            continue


def resolve_result_location(
    spark: SparkSession, name: str, output: str | None = None
) -> str:
    """Return `output` if given, otherwise the job's default result location in the shared folder."""
    return output or f"{get_shared_folder(spark)}/results/{name}"


def save_result(
    name: str, result: DataFrame, output: str | None = None, **details: DataFrame
) -> DataFrame:
    """Publish a job's result and any `details` tables, replacing earlier versions, and read the result back."""
    return publish(
        {name: result, **details},
        resolve_result_location(result.sparkSession, name, output),
    ).table(name)
