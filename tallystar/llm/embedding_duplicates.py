"""Group near-duplicate embeddings by cosine similarity using an inverted multi-index."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    slice_by_cost,
    find_equal_runs,
    lengths_to_offsets,
    row_slices,
    expand_runs,
)
from tallystar.llm.components import (
    connected_components,
    merge_roots,
    with_component_id,
)
from tallystar.llm.multi_index import (
    MultiIndex,
    fit_multi_index,
    rescale_rows,
    normalize_rows,
)
from tallystar.llm.vectors import prepare_vectors, to_padded_matrix
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import condensed, inline_table, materialize

_log = logging.getLogger(__name__)

_FINDINGS = "id long, links long, root long"

# Tile capacity: indexed (resident) and query (visitor) vectors in multiples of `tile_rows`, pairs of its square.
_TILE_RESIDENTS = 8
_TILE_VISITORS = 64
_TILE_PAIRS = 16


@condensed
def embedding_duplicate_groups(
    table: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 32_768,
    max_codewords: int = 1024,
    tile_rows: int = 2048,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each id with its ``n_links``, ``component_id`` and a ``kept`` flag marking the smallest id per group.

    Two vectors share an edge if their cosine similarity, in double precision, is at least `threshold`. ``n_links`` is
    the vector's degree and ``component_id`` is the smallest id in its connected component. Every vector is indexed
    and probes enough cells to find the fraction `recall` of all edges; there are no false positives. The codebooks
    have at most `max_codewords` entries and are trained on at most `sample_rows` vectors.

    Identical vectors are deduplicated before the search. Cells are grouped, and overloaded ones split, into tiles of
    about one to eight times `tile_rows` vectors. Each tile emits counts and a spanning forest instead of all pairs.

    A vector that is null, empty or zero, or has a null or non-finite component, has no edges. Shorter vectors are
    zero-padded. Rows with the same id produce one result, based on their greatest vector, and rows with a null id
    are dropped. Other columns are ignored, and an empty table produces an empty result.
    """
    if not (
        0 < threshold <= 1
        and 0 < recall <= 1
        and min(sample_rows, max_codewords, tile_rows) >= 1
    ):
        raise ValueError(
            "threshold and recall must be in (0, 1], and all sizes positive"
        )
    vectors = materialize(prepare_vectors(table, id_column, vector_column))
    fingerprint = {f"hash_{i}": F.xxhash64(F.lit(i), "vector") for i in range(2)}
    nonzero_vectors = vectors.where(
        F.exists("vector", lambda component: component != 0)
    ).withColumns(fingerprint)
    distinct_vectors = materialize(
        nonzero_vectors.groupBy("vector", *fingerprint).agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )

    index = fit_multi_index(
        distinct_vectors, threshold, recall, sample_rows, max_codewords, seed
    )
    if index is None:
        matches = inline_table(table.sparkSession, [], _FINDINGS)
    else:
        _log.info(
            "visiting %d of %d cells; recall %s",
            index.probes,
            index.codewords**2,
            index.measured_recall,
        )
        assigned_vectors = materialize(
            _assign_cells(distinct_vectors.select("id", "copies", "vector"), index)
        )
        matches = materialize(
            _verify(
                _replicate_to_tiles(assigned_vectors, index, tile_rows),
                index,
                threshold,
            )
        )

    representatives = materialize(
        distinct_vectors.where("copies > 1").select(
            *fingerprint, F.col("id").alias("original"), "copies"
        )
    )
    members = lookup_join(
        vectors.withColumns(fingerprint).drop("vector"),
        representatives,
        list(fingerprint),
        "left",
    ).select(
        F.col("id").alias("member"), F.coalesce("original", "id").alias("id"), "copies"
    )
    degrees = materialize(matches.groupBy("id").agg(F.sum("links").alias("links")))
    components = connected_components(
        matches.select(F.col("root").alias("a"), F.col("id").alias("b"))
    )
    return with_component_id(
        lookup_join(members, degrees, "id", "left"), components
    ).select(
        F.col("member").alias(id_column),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        "component_id",
        (F.col("member") == F.col("component_id")).alias("kept"),
    )


def _assign_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Add the ``cells`` that each vector probes. The vector is indexed in the first one."""

    @F.arrow_udf("array<int>")
    def find_probe_cells(batch: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_padded_matrix(batch, index.width))
        cell_chunks = [
            index.nearest_cells(unit_vectors[chunk], index.probes)
            for chunk in row_slices(len(unit_vectors), index.codewords)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(unit_vectors) + 1) * index.probes,
            np.concatenate(cell_chunks).ravel(),
        )

    return vectors.withColumn("cells", find_probe_cells("vector"))


def _group_cells_into_regions(
    assigned_vectors: DataFrame, index: MultiIndex, tile_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group adjacent cells into regions of similar load, so a vector is shuffled once per region instead of per cell.

    A vector's cells are scattered, so each additional region adds another copy of most vectors. Regions are therefore
    as large as a tile allows while leaving one per core, and a hot region splits its queries instead of shrinking.

    Returns the region of each cell and, for each region, the number of splits of its indexed vectors and of its
    queries. Only one row per cell is collected to the driver, regardless of the number of vectors.
    """
    cell_counts = (
        assigned_vectors.select(F.posexplode("cells"))
        .groupBy("col")
        .agg(F.count_if(F.col("pos") == 0), F.count("*"))
    )
    cell_ids, *counts = (column.to_numpy() for column in cell_counts.toArrow().columns)
    indexed_counts, probe_counts = np.zeros((2, index.codewords**2), np.int64)
    indexed_counts[cell_ids], probe_counts[cell_ids] = counts

    n_rows = indexed_counts.sum()
    n_cores = assigned_vectors.sparkSession.sparkContext.defaultParallelism
    region_rows = np.clip(n_rows // n_cores + 1, tile_rows, _TILE_RESIDENTS * tile_rows)
    starts, lengths = find_equal_runs(
        lengths_to_offsets(indexed_counts)[:-1] // region_rows
    )
    indexed_splits = _split_counts(np.add.reduceat(indexed_counts, starts), region_rows)

    max_queries = np.minimum(np.add.reduceat(probe_counts, starts), n_rows)
    pair_counts = (
        np.add.reduceat(indexed_counts * probe_counts.astype(float), starts)
        / indexed_splits
    )
    query_splits = np.maximum(
        _split_counts(max_queries, _TILE_VISITORS * tile_rows),
        _split_counts(pair_counts, _TILE_PAIRS * tile_rows**2),
    )
    return np.repeat(np.arange(len(starts)), lengths), indexed_splits, query_splits


def _split_counts(loads: np.ndarray, limit: int) -> np.ndarray:
    return np.maximum(np.rint(loads / limit), 1).astype(np.int64)


def _replicate_to_tiles(
    assigned_vectors: DataFrame, index: MultiIndex, tile_rows: int
) -> DataFrame:
    """Replicate vectors to tiles so that each (query, indexed vector) pair of a cell occurs in exactly one tile."""
    spark = assigned_vectors.sparkSession
    regions = _group_cells_into_regions(assigned_vectors, index, tile_rows)
    regions_broadcast = spark.sparkContext.broadcast(regions)
    n_tiles = int(np.dot(*regions[1:]))

    def replicate_batch(
        batch: pa.RecordBatch, cells: np.ndarray, is_indexed: bool
    ) -> Iterator[pa.RecordBatch]:
        cell_to_region, indexed_splits, query_splits = regions_broadcast.value
        tile_offsets = lengths_to_offsets(indexed_splits * query_splits)
        row_indices, cells = (
            np.repeat(np.arange(len(cells)), cells.shape[1]),
            np.sort(cells, axis=1).ravel(),
        )
        starts, lengths = find_equal_runs(row_indices, cell_to_region[cells])
        row_indices, region_ids = row_indices[starts], cell_to_region[cells[starts]]
        cells_in_region = pa.ListArray.from_arrays(lengths_to_offsets(lengths), cells)

        own_splits, other_splits = (
            (indexed_splits, query_splits)
            if is_indexed
            else (query_splits, indexed_splits)
        )
        for chunk in slice_by_cost(other_splits[region_ids], 20_000):
            run_indices, other_split_ids = expand_runs(other_splits[region_ids[chunk]])
            run_indices += chunk.start
            own_split_ids = (
                batch["draw"].to_numpy()[row_indices[run_indices]]
                % own_splits[region_ids[run_indices]]
            )
            i, j = (
                (own_split_ids, other_split_ids)
                if is_indexed
                else (other_split_ids, own_split_ids)
            )
            tile_columns = {
                "tile": tile_offsets[region_ids[run_indices]]
                + i * query_splits[region_ids[run_indices]]
                + j,
                "resident": np.full(len(run_indices), is_indexed),
                "cells": cells_in_region.take(run_indices),
            }
            yield pa.record_batch(
                tile_columns
                | {
                    name: batch[name].take(row_indices[run_indices])
                    for name in ("id", "copies", "vector")
                }
            )

    def replicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = to_padded_matrix(batch["cells"], index.probes, np.int32)
            yield from replicate_batch(batch, cells[:, :1], is_indexed=True)
            yield from replicate_batch(batch, cells, is_indexed=False)

    vector_type = assigned_vectors.schema["vector"].dataType.simpleString()
    schema = f"tile long, resident boolean, cells array<int>, id long, copies long, vector {vector_type}"
    replicated = assigned_vectors.withColumn("draw", F.xxhash64("id")).mapInArrow(
        replicate_partition, schema
    )
    # Assign tiles to partitions round-robin. With few tiles, hashing could give one task several and others none.
    n_partitions = min(n_tiles, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return replicated.withColumn("tile", F.col("tile").cast("int")).repartitionById(
        n_partitions, "tile"
    )


def _verify(tiles: DataFrame, index: MultiIndex, threshold: float) -> DataFrame:
    """Return the ``id``, per-tile edge count (``links``) and a reachable ``root`` of each matched vector in a tile.

    A tile's indexed vectors are read first and held in memory. Its queries are streamed one batch at a time.
    """
    width = index.width

    def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_batches = []
        for batch in batches:
            n_indexed = batch["resident"].true_count
            indexed_batches.append(batch[:n_indexed])
            if n_indexed < len(batch):
                query_blocks = (
                    _TileBlock(rows, width)
                    for rows in chain([batch[n_indexed:]], batches)
                )
                yield from _find_tile_edges(
                    _TileBlock(pa.Table.from_batches(indexed_batches), width),
                    query_blocks,
                    threshold,
                )

    return (
        tiles.sortWithinPartitions("tile", F.desc("resident"))
        .groupBy("tile")
        .applyInArrow(verify_tile, _FINDINGS)
    )


class _TileBlock:
    """A block of tile rows as arrays, with row indices per cell (`in_cell`) and running edge counts (`links`)."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int) -> None:
        self.ids = rows["id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.vectors = rescale_rows(to_padded_matrix(rows["vector"], width))
        self.squares = (self.vectors**2).sum(axis=1)
        self.links = np.zeros(len(rows), np.int64)

        cells = pc.list_flatten(rows["cells"]).to_numpy()
        order = np.argsort(cells)
        starts, _ = find_equal_runs(cells[order])
        rows_per_cell = np.split(
            pc.list_parent_indices(rows["cells"]).to_numpy()[order], starts[1:]
        )
        self.in_cell = dict(zip(cells[order[starts]].tolist(), rows_per_cell))

    def findings(self, root_ids: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"id": self.ids, "links": self.links, "root": root_ids}
        ).filter(self.links > 0)


def _find_tile_edges(
    indexed: _TileBlock, query_blocks: Iterable[_TileBlock], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield one tile's matches. To avoid double counting, a pair counts only when the query has the smaller id."""
    n_indexed = len(indexed.ids)
    roots = np.arange(n_indexed)
    for queries in query_blocks:
        # Queries are numbered after indexed vectors, so none is another's root and each batch can be discarded.
        ids = np.concatenate([indexed.ids, queries.ids])
        roots = np.concatenate([roots[:n_indexed], np.arange(n_indexed, len(ids))])
        for cell in indexed.in_cell.keys() & queries.in_cell.keys():
            indexed_rows = indexed.in_cell[cell]
            cell_query_rows = queries.in_cell[cell]
            for chunk in row_slices(len(cell_query_rows), len(indexed_rows)):
                query_rows = cell_query_rows[chunk]
                cosines = queries.vectors[query_rows] @ indexed.vectors[indexed_rows].T
                cosines /= np.sqrt(
                    np.outer(queries.squares[query_rows], indexed.squares[indexed_rows])
                )
                is_match = (cosines >= threshold) & (
                    queries.ids[query_rows, None] < indexed.ids[indexed_rows]
                )
                if is_match.any():
                    queries.links[query_rows] += is_match @ indexed.copies[indexed_rows]
                    indexed.links[indexed_rows] += queries.copies[query_rows] @ is_match
                    query_matches, indexed_matches = np.nonzero(is_match)
                    merge_roots(
                        roots,
                        n_indexed + query_rows[query_matches],
                        indexed_rows[indexed_matches],
                    )
        yield queries.findings(ids[roots[n_indexed:]])
    yield indexed.findings(indexed.ids[roots[:n_indexed]])
