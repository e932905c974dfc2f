"""Round-trip-safe CSV I/O: UTF-8, a header row, ISO dates, 0/1 booleans and empty fields for null."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, ByteType, StructField, StructType

from tallystar.session import run_concurrently
from tallystar.sources.filesystem import FileSystem

# Spark's defaults would trim whitespace, escape with a backslash, and lose carriage returns and NULs in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so cap the file size to keep reads parallel.
_RECORDS_PER_FILE = 1_000_000


def _get_boolean_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == BooleanType()]


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a new directory. Empty strings and nulls are both written as empty fields."""
    encoded_df = df.withColumns(
        {name: F.col(name).cast("tinyint") for name in _get_boolean_columns(df.schema)}
    )
    encoded_df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def export_csv(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, str]:
    """Export each table to ``<output_dir>/<table>/<table>-<number>.csv`` and return the directory of each table.

    Any previous export is overwritten, but only after all tables have been written to a staging directory. Stale
    files from a larger export are truncated to their header, so CSV readers see no duplicate rows. Unrelated files
    are never modified.
    """
    spark = next(iter(tables.values())).sparkSession
    fs = FileSystem(spark, output_dir)
    staging_dir = f"_staging-{uuid.uuid4().hex}"
    try:
        run_concurrently(
            spark,
            lambda name: write_csv(tables[name], f"{fs.root}/{staging_dir}/{name}"),
            tables,
        )
        for name, df in tables.items():
            part_files = sorted(fs.matches(f"{staging_dir}/{name}/*.csv"))
            target_files = [
                f"{name}/{name}-{index:07d}.csv" for index in range(len(part_files))
            ]
            for part_file, target_file in zip(part_files, target_files):
                fs.install(part_file, target_file)
            for stale_file in set(fs.matches(f"{name}/{name}-{'[0-9]' * 7}.csv")) - set(
                target_files
            ):
                fs.write_text(stale_file, ",".join(df.columns) + "\n")
    finally:
        FileSystem(spark, f"{fs.root}/{staging_dir}").discard()
    return {name: f"{fs.root}/{name}" for name in tables}


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files with an explicit schema. A header mismatch or an unparsable value fails the job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    boolean_columns = _get_boolean_columns(schema)
    file_schema = StructType(
        [
            StructField(f.name, ByteType() if f.name in boolean_columns else f.dataType)
            for f in schema
        ]
    )
    reader = spark.read.schema(file_schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(paths).withColumns(
        {
            name: F.when(
                ~F.col(name).isin(0, 1), F.raise_error(f"{name} must be 0 or 1")
            ).otherwise(F.col(name) == 1)
            for name in boolean_columns
        }
    )
