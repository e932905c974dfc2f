"""Read a stored table as a stream, to backfill a live table and keep it up to date."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import DEFAULT_STREAM_BATCH_BYTES, STREAM_BATCH_BYTES


def replay_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet file or folder at `path` without copying it, including any files added later.

    The `STREAM_BATCH_BYTES` setting limits the size of each micro-batch, regardless of table size.
    """
    max_batch_bytes = spark.conf.get(
        STREAM_BATCH_BYTES, str(DEFAULT_STREAM_BATCH_BYTES)
    )
    # The file source requires a plain path to be a folder, but a glob can also match a single file.
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(glob_pattern)
    )
