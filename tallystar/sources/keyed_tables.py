"""Persistent tables for incremental writes and key lookups, whose cost scales with the data accessed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.groups import null_safe_join
from tallystar.operators.joins import join_group_aggregates, fits_broadcast
from tallystar.operators.ordered import first_per_group
from tallystar.sources.filesystem import FileSystem
from tallystar.sources.sizes import estimate_size_bytes
from tallystar.sources.snapshots import LAST_WRITE, Snapshot

_TABLE_NAME = "rows"
_NUM_BUCKETS = 4096
_COMPACTION_THRESHOLD = 8


class KeyedLog:
    """An append-only table stored at `location`.

    Files are sorted by a hash bucket of the `keys`, so lookups of a few keys can skip data using Parquet statistics.
    Compaction is size-tiered: when there are too many writes the latest ones are merged, and an older write is included
    only once the newer ones together reach its size. Each row is therefore rewritten only a few times.

    Directories that this instance wrote and then compacted are deleted at its next compaction, which gives active
    readers time to finish. Directories from earlier runs are kept; `Snapshot.unused_paths` lists them.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self.keys = keys
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        return self._snapshot().version > 0

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys present in `only`."""
        return self._stored(self._snapshot(), only).drop("_bucket", "_version")

    def append(self, df: DataFrame) -> DataFrame:
        """Add `rows`, all or nothing, and return them as stored. They are computed once and not shuffled."""
        snapshot = self._snapshot()
        bucketed_df = df.withColumns(
            {"_bucket": self._bucket(), "_version": F.lit(snapshot.version + 1)}
        )
        staged = snapshot.with_rows(
            _TABLE_NAME, bucketed_df.sortWithinPartitions("_bucket")
        )
        self._own_folders.add(staged.paths(_TABLE_NAME)[-1])
        if len(staged.paths(_TABLE_NAME)) <= _COMPACTION_THRESHOLD:
            staged.commit()
        else:
            compacted = self._with_newest_merged(staged).commit()
            self._discard_own(keep=set(staged.paths(_TABLE_NAME)))
            self._own_folders.add(compacted.paths(_TABLE_NAME)[-1])
        return staged.table(_TABLE_NAME, LAST_WRITE).drop("_bucket", "_version")

    def _snapshot(self) -> Snapshot:
        schema = f"{self.schema}, _bucket int, _version bigint"
        return Snapshot.latest(self.spark, self.location).with_empty(
            {_TABLE_NAME: schema}
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(*[F.col(key).cast("string") for key in self.keys]),
            F.lit(_NUM_BUCKETS),
        )

    def _stored(self, snapshot: Snapshot, only: DataFrame | None) -> DataFrame:
        df = snapshot.table(_TABLE_NAME)
        if only is None or not snapshot.paths(_TABLE_NAME):
            return df
        buckets = only.select(self._bucket()).distinct().toArrow()[0].to_pylist()
        if len(buckets) < _NUM_BUCKETS / 4:
            df = df.where(
                f"_bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
            )
        return join_group_aggregates(
            df, only.select(*self.keys), self.keys, "left_semi"
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _with_newest_merged(self, staged: Snapshot) -> Snapshot:
        sizes = [
            estimate_size_bytes(staged.table(_TABLE_NAME, slice(i, i + 1)))
            for i in range(len(staged.paths(_TABLE_NAME)))
        ]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged_df = self._merged(staged.table(_TABLE_NAME, slice(start_index, None)))
        # Salt with a hash of the whole row to split buckets skewed by a hot key.
        repartitioned_df = merged_df.repartitionByRange(
            "_bucket", F.hash(*merged_df.columns)
        ).sortWithinPartitions("_bucket")
        return staged.with_rows(_TABLE_NAME, repartitioned_df, keep=slice(start_index))

    def _discard_own(self, keep: set[str]) -> None:
        for path in self._own_folders - keep:
            FileSystem(self.spark, path).discard()
        self._own_folders &= keep


class KeyedTable(KeyedLog):
    """An upsert table that exposes the latest row per key, ordered by the `newest` columns and then by write version."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, location, schema, keys)
        self.newest = newest

    def upsert(self, df: DataFrame) -> None:
        """Merge `rows`, at most one per key, all or nothing. Repeating an upsert changes nothing."""
        self.append(df)

    def _stored(self, snapshot: Snapshot, only: DataFrame | None) -> DataFrame:
        df = super()._stored(snapshot, only)
        if len(snapshot.paths(_TABLE_NAME)) <= 1:
            return df
        base_df = snapshot.table(_TABLE_NAME, slice(1))
        changes_df = snapshot.table(_TABLE_NAME, slice(1, None))
        if only is not None or not fits_broadcast(
            changed_keys_df := changes_df.select(*self.keys)
        ):
            return self._merged(df)
        # With few changes, broadcast their keys so that unchanged base rows are not shuffled for deduplication.
        matched_df, unmatched_df = (
            null_safe_join(base_df, F.broadcast(changed_keys_df), self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return self._merged(matched_df.unionByName(changes_df)).unionByName(
            unmatched_df
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return first_per_group(
            df, [F.desc(name) for name in (*self.newest, "_version")], self.keys
        )
