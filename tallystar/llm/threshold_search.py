"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

The vector dimensions are split into slices. For a given query, each slice produces a list of partial scores, and a
candidate's score is the sum of its partial scores across all lists.

1. Take the top k candidates of each list. The k-th best score among them is a lower bound on the true k-th score.
2. A candidate that reaches the lower bound must score at least ``lower_bound / lists`` in some list. Each list reports
   the partial scores at or above that cutoff. Treating unreported scores as just below the cutoff gives an upper bound
   on each candidate's score, and candidates whose upper bound is below the lower bound are pruned.
3. Look up the unreported partial scores of the remaining candidates and rank them by exact score.

Queries and candidates are both partitioned into blocks, and each pair of blocks forms a tile. A tile contains all lists
for its candidates, so lookups need no shuffle, and each tile emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import find_equal_runs, row_slices, expand_runs
from tallystar.llm.vectors import prepare_vectors, to_padded_matrix
from tallystar.sources.scratch import condensed, materialize

# Upper bound on squared norms, and therefore on scores. Summing a few such values does not overflow int64.
_SCORE_LIMIT = 2**61
_MAX_EXACT_DOUBLE_INT = 2**53


@condensed
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: float = 256,
    exclude_same_id: bool = True,
    lists: int = 2,
    block_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top `k` candidates per query: ``query_id``, 1-based ``rank``, the candidate id and ``score``.

    Each component x is quantized to the integer ``floor(scale * x)``, so scores are exact. Ties are broken by the
    smaller id, and a query with fewer than `k` candidates returns all of them.

    Vectors are dropped if they are null, contain a null or non-finite component, or have a norm large enough that
    scores could overflow int64. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id,
    keeping the greatest vector, and rows with a null id are dropped. Other columns are ignored. The result is empty
    if either input is empty.
    """
    if min(k, lists, block_rows) < 1:
        raise ValueError("k, lists and block_rows must be positive")
    queries, n_query_blocks, query_dim = _quantize_into_blocks(
        queries, id_column, vector_column, scale, block_rows
    )
    candidates, n_candidate_blocks, dim = _quantize_into_blocks(
        candidates, id_column, vector_column, scale, block_rows
    )
    dim = max(dim, query_dim)
    candidate_tiles = candidates.withColumnRenamed("block", "column").withColumn(
        "row", _explode_block_ids(n_query_blocks)
    )

    def search_top_k(
        query_df: DataFrame,
        select_candidates: Callable[[np.ndarray, pa.Table], np.ndarray],
    ) -> DataFrame:
        """Return the global top `k` per query among the candidates that `select_candidates` keeps in each tile."""

        def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _rerank_candidates(
                query_block,
                candidate_block,
                select_candidates,
                k,
                lists,
                dim,
                exclude_same_id,
            )

        query_df = query_df.withColumnRenamed("block", "row").withColumn(
            "column", _explode_block_ids(n_candidate_blocks)
        )
        cogrouped = query_df.groupBy("row", "column").cogroup(
            candidate_tiles.groupBy("row", "column")
        )
        tile_results = cogrouped.applyInArrow(
            search_tile, "query_id long, id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return tile_results.withColumn("rank", rank).where(F.col("rank") <= k)

    initial_top_k = search_top_k(
        queries, lambda partial_scores, _: _select_top_k_per_list(partial_scores, k)
    )
    lower_bounds = materialize(
        initial_top_k.where(F.col("rank") == k).select("query_id", "score")
    ).toDF("id", "floor")
    bounded_queries = queries.join(lower_bounds, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(-_SCORE_LIMIT))
    )
    top_k = search_top_k(
        bounded_queries,
        lambda partial_scores, query_block: _select_by_upper_bound(
            partial_scores, query_block["floor"].to_numpy()
        ),
    )
    return top_k.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _select_top_k_per_list(partial_scores: np.ndarray, k: int) -> np.ndarray:
    """Phase 1: select candidates in the top `k` of any list. `partial_scores` has axes (list, query, candidate)."""
    _, n_queries, n_candidates = partial_scores.shape
    kth = max(n_candidates - k, 0)
    selected = np.zeros((n_queries, n_candidates), bool)
    for top_indices in np.argpartition(partial_scores, kth, axis=2)[:, :, kth:]:
        np.put_along_axis(selected, top_indices, True, axis=1)
    return selected


def _select_by_upper_bound(
    partial_scores: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Phase 2: select candidates that could reach the query's lower bound, given the scores that meet the cutoff."""
    cutoffs = -(-lower_bounds[:, None] // len(partial_scores))
    upper_bounds = np.where(partial_scores >= cutoffs, partial_scores, cutoffs - 1).sum(
        axis=0
    )
    return upper_bounds >= lower_bounds[:, None]


def _rerank_candidates(
    query_block: pa.Table,
    candidate_block: pa.Table,
    select_candidates: Callable,
    k: int,
    lists: int,
    dim: int,
    exclude_same_id: bool,
) -> pa.Table:
    """Compute a tile's partial scores, score the selected candidates exactly, and keep the top `k` per query."""
    query_ids = query_block["id"].to_numpy()
    candidate_ids = candidate_block["id"].to_numpy()
    query_matrix = to_padded_matrix(query_block["vector"], dim, np.int64)
    candidate_matrix = to_padded_matrix(candidate_block["vector"], dim, np.int64)
    if (
        int(np.abs(query_matrix).max(initial=0))
        * int(np.abs(candidate_matrix).max(initial=0))
        * dim
        < _MAX_EXACT_DOUBLE_INT
    ):
        query_matrix = query_matrix.astype(np.float64)
        candidate_matrix = candidate_matrix.astype(np.float64)
    slices = list(
        zip(
            np.array_split(query_matrix, lists, axis=1),
            np.array_split(candidate_matrix, lists, axis=1),
        )
    )

    results = [np.empty((3, 0), np.int64)]
    for chunk in row_slices(
        len(query_ids) if len(candidate_ids) else 0, len(candidate_ids) * lists
    ):
        partial_scores = np.stack(
            [
                query_slice[chunk] @ candidate_slice.T
                for query_slice, candidate_slice in slices
            ]
        ).astype(np.int64)
        excluded = (query_ids[chunk, None] == candidate_ids) & exclude_same_id
        partial_scores[:, excluded] = -_SCORE_LIMIT
        query_idx, candidate_idx = np.nonzero(
            select_candidates(partial_scores, query_block[chunk]) & ~excluded
        )
        scores = partial_scores[:, query_idx, candidate_idx].sum(axis=0)
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        top_k = order[expand_runs(find_equal_runs(query_idx)[1])[1] < k]
        results.append(
            np.stack(
                [
                    query_ids[chunk][query_idx[top_k]],
                    candidate_ids[candidate_idx[top_k]],
                    scores[top_k],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])


def _quantize_into_blocks(
    df: DataFrame, id_column: str, vector_column: str, scale: float, block_rows: int
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors, quantized and assigned a ``block``, with the block count and the maximum dimension."""
    scaled = F.transform("vector", lambda component: component.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + (F.abs(component) + 1) ** 2
    )
    vectors = materialize(
        prepare_vectors(df, id_column, vector_column)
        .withColumn("vector", scaled)
        .where(squared_norm_bound < _SCORE_LIMIT)
        .withColumn(
            "vector", F.transform("vector", lambda component: F.floor(component))
        )
    )
    n_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(math.ceil(n_rows / block_rows), 1)
    return (
        vectors.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
        ),
        n_blocks,
        max_dim or 0,
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
