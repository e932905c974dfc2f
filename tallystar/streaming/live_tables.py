"""Write a stream to a stored table with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.session import ROCKSDB_STATE_SETTINGS, overridden
from tallystar.sources.keyed_tables import KeyedTable
from tallystar.sources.scratch import scratch_scope


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a stream: `apply` writes each micro-batch and `read` returns the stored result.

    Checkpoints are saved under `location`. Spark replays an unfinished micro-batch on restart, so `apply` must be
    idempotent.
    """

    stream: DataFrame
    location: str
    apply: Callable[[DataFrame], None]
    read: Callable[[], DataFrame]

    @classmethod
    def of_aggregate(
        cls, aggregate: DataFrame, keys: list[str], location: str
    ) -> LiveTable:
        """Create a live table from a streaming aggregation. Each micro-batch upserts only the groups it changed."""
        table = KeyedTable(
            aggregate.sparkSession,
            location,
            aggregate.schema.toNullable().toDDL(),
            keys,
        )
        return cls(aggregate, location, table.upsert, table.read)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval `every`, such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops. The state store is RocksDB unless the
        session configures another.
        """
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.location}/progress"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        spark = self.stream.sparkSession
        with overridden(
            spark,
            {
                key: spark.conf.get(key, value)
                for key, value in ROCKSDB_STATE_SETTINGS.items()
            },
        ):
            return writer.foreachBatch(self._process).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the stored table."""
        self.start().awaitTermination()
        return self.read()

    def _process(self, batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch)
