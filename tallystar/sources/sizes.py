"""DataFrame size estimates from query plan statistics, and partition size tuning."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import DEFAULT_TASK_BYTES, TASK_BYTES, overridden

_BYTES_PER_STORED_VALUE = 4
_UNKNOWN_BYTES = 2**63 - 1

_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_PARTITION_SIZE_KEYS = (
    _SPLIT_SIZE,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files. Filters and aggregations do not reduce it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_row_count(df: DataFrame) -> int:
    """Roughly estimate the row count of the largest source of `df`. Runs a count only if a source's size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    estimates = []
    for leaf in map(leaves.apply, range(leaves.size())):
        statistics = leaf.stats()
        if statistics.rowCount().isDefined():
            estimates.append(statistics.rowCount().get())
        elif statistics.sizeInBytes() < _UNKNOWN_BYTES:
            estimates.append(
                statistics.sizeInBytes()
                // (_BYTES_PER_STORED_VALUE * max(leaf.output().size(), 1))
            )
        else:
            return df.count()
    return max(estimates)


def use_small_partitions(
    spark: SparkSession, shuffle_bytes: int = 0
) -> AbstractContextManager[None]:
    """Temporarily cap read, shuffle and write partitions at `TASK_BYTES`, so more input only adds more tasks.

    Use this for steps whose rows are many times larger in memory than compressed. The shuffle partition count is sized
    for `shuffle_bytes`. Session settings that already give smaller or more partitions are preserved.
    """
    max_task_bytes = int(spark.conf.get(TASK_BYTES, str(DEFAULT_TASK_BYTES)))
    settings = {
        key: min(_get_conf_bytes(spark, key), max_task_bytes)
        for key in _PARTITION_SIZE_KEYS
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        shuffle_bytes // max_task_bytes + 1,
    )
    # A Parquet row group is always read by a single task, regardless of the split size.
    settings["parquet.block.size"] = max_task_bytes // 2
    return overridden(spark, {key: str(value) for key, value in settings.items()})


def disable_file_packing(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily read the files of `df` with one split per task, keeping the usual split size."""
    spark = df.sparkSession
    bytes_per_core = estimate_size_bytes(df) // spark.sparkContext.defaultParallelism
    split_size = str(
        min(
            _get_conf_bytes(spark, _SPLIT_SIZE),
            max(_get_conf_bytes(spark, _OPEN_COST), bytes_per_core, 1),
        )
    )
    return overridden(
        spark,
        {
            _SPLIT_SIZE: split_size,
            _OPEN_COST: split_size,
            "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        },
    )


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))
