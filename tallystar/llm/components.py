"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``id`` in the edges (``a``, ``b``) with its ``component_id``, the smallest id reachable from it.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each step merges the vertices that select the
    same neighbour, shrinking any graph by a constant factor, until at most `links_per_task` edges remain and a single
    task can finish. To limit skew, the edges of high-degree vertices are aggregated before each shuffle and salted in
    each join.
    """
    return _compute_components(
        materialize(edges.where("a != b")), links_per_task, step=0
    )


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each row's ``id``. An id without edges forms its own component."""
    return lookup_join(df, components, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``a[i]`` with ``b[i]`` in place. `roots` maps each element to the smallest member of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _compute_components(edges: DataFrame, links_per_task: int, step: int) -> DataFrame:
    if edges.count() <= links_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _solve_components_locally, "id long, component_id long"
            )
        )

    vertex_groups = _contract_neighbours(edges, step)
    for endpoint in "ab":
        id_mapping = vertex_groups.toDF(endpoint, "group")
        edges = (
            lookup_join(edges, id_mapping, endpoint)
            .withColumn(endpoint, F.col("group"))
            .drop("group")
        )
    contracted_edges = edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    group_components = _compute_components(
        materialize(contracted_edges.distinct()), links_per_task, step + 1
    )
    members = with_component_id(vertex_groups.toDF("member", "id"), group_components)
    return materialize(members.select(F.col("member").alias("id"), "component_id"))


def _contract_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``id`` to its ``group``, the smallest id among the vertices that selected the same leader.

    Selecting the smallest id collapses a star in one step and random selection shortens chains, so the two alternate.
    """

    def priority(vertex_column: str) -> Column:
        random_key = F.xxhash64(F.lit(step), vertex_column) if step % 2 else F.lit(0)
        return F.struct(random_key.alias("draw"), F.col(vertex_column).alias("id"))

    symmetric_edges = (
        edges.select("a", "b").unionAll(edges.select("b", "a")).toDF("id", "other")
    )
    leader = F.min(F.least(priority("id"), priority("other")))["id"]
    vertex_leaders = materialize(
        symmetric_edges.groupBy("id").agg(leader.alias("leader"))
    )
    group_ids = materialize(
        vertex_leaders.groupBy("leader").agg(F.min("id").alias("group"))
    )
    return materialize(
        lookup_join(vertex_leaders, group_ids, "leader").select("id", "group")
    )


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        ids, vertex_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(ids))
        merge_roots(roots, *vertex_indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component_id": ids[roots]})
