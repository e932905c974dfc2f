"""SparkSession defaults and library-specific Spark configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Maximum in-memory size, in bytes, of a table that a lookup join will broadcast.
BROADCAST_BYTES_KEY = "spark.tallystar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Rows per task above which a group is split into ranges. If unset, it is derived from the table size.
ROWS_PER_RANGE_KEY = "spark.tallystar.rowsPerRange"

# Compressed input bytes per task when parsing deliveries and validating their keys.
TASK_BYTES = "spark.tallystar.taskBytes"
DEFAULT_TASK_BYTES = 16 * 2**20

# Date range of the warehouse calendar. Contracts signed outside this range are not loaded.
FIRST_DAY = "spark.tallystar.calendar.firstDay"
DEFAULT_FIRST_DAY = "2020-01-01"
LAST_DAY = "spark.tallystar.calendar.lastDay"
DEFAULT_LAST_DAY = "2026-12-31"

# On-disk bytes per micro-batch when replaying a table as a stream. A larger file gets its own batch.
STREAM_BATCH_BYTES = "spark.tallystar.streamBatchBytes"
DEFAULT_STREAM_BATCH_BYTES = 16 * 2**30

# Use RocksDB to keep streaming state on disk instead of on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MAX_CONCURRENT_JOBS = 8

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` and the cluster config override the library's SQL defaults."""
    builder = SparkSession.builder.appName("tallystar").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    defaults = dict(_SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    spark_conf = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, job: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Run `job` for each name in a thread pool, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in previous_values:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
