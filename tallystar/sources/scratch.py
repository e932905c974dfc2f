"""Scratch storage in the cluster's shared checkpoint directory, and small in-memory tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.session import is_local, overridden
from tallystar.sources.filesystem import FileSystem

P = ParamSpec("P")

_materialized: ContextVar[list[FileSystem] | None] = ContextVar(
    "materialized", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallystar-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallystar"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{get_shared_folder(spark)}/scratch/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _materialize(df, _materialized.get(), partition_by)


def condensed(operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _materialized.get()
        with scratch_scope():
            return _materialize(operator(*args, **kwargs), outer_scope)

    return wrapper


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action in the block finishes, instead of waiting for garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _materialize(
    df: DataFrame, scope: list[FileSystem] | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    if scope is not None:
        scope.append(FileSystem(spark, path))
    with shuffle_cleanup(spark):
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote within the block or decorated function.

    Results that depend on those tables must be written or consumed before the scope exits.
    """
    scratch_dirs: list[FileSystem] = []
    token = _materialized.set(scratch_dirs)
    try:
        yield
    finally:
        _materialized.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so it has size statistics and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
