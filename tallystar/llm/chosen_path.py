"""Set similarity join over a forest of chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each node samples, on average, ``1 / threshold`` positions of the MinHash signature and assigns each of its documents
to one child per position, keyed by the document's token at that position. A pair at the threshold therefore shares
one child in expectation, while a less similar pair is quickly separated. Small nodes are compared exhaustively and
larger ones are split further.

Spark splits the nodes that are too large for one task, and tasks build the remaining subtrees in memory in two
passes: candidate generation on signatures alone, then verification on the texts of the candidates. Pairs are never
shuffled. Each task emits one edge per document it connects, so shuffle size is not quadratic in the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.boilerplate import PruningPlan, plan_node_pruning
from tallystar.llm.components import connected_components, with_component_id
from tallystar.llm.shingles import SIGNATURE_TOKENS, TOKEN_BYTES, build_shingle_sets
from tallystar.llm.subtrees import (
    BRANCH_PROBABILITY_SCALE,
    MAX_DEPTH,
    ForestConfig,
    NodeAssignments,
    union_similar_rows,
    make_jaccard_verifier,
    first_occurrence_indices,
)
from tallystar.llm.words import rebatch_by_bytes
from tallystar.operators.joins import lookup_join
from tallystar.operators.unions import union_all
from tallystar.sources.scratch import materialize

_LEVELS_PER_SHUFFLE = 3
_PILOT_TREES = 4

# Nodes larger than this multiple of the leaf size are considered for pruning based on their rare shingles.
_OVERSIZED_NODE_LEAVES = 8
# Fixed per-document cost in a task on top of its shingle set, measured in shingles.
_DOCUMENT_OVERHEAD = 128
# Candidate groups below this fraction of a task's capacity are partitioned by their smallest document id.
_LIGHT_LOAD_FRACTION = 1 / 16


def find_spanning_edges(
    sketches: DataFrame, texts: DataFrame, config: ForestConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of verified similar pairs.

    Further splitting would not separate the documents of an oversized node, so those that only share boilerplate are
    pruned. A node that is still too large for one task usually holds a huge group of near duplicates. In that case, a
    pilot pass over a few trees connects most of it in random buckets, and the main search skips what is connected.
    """
    documents = sketches.withColumn("component_id", F.col("id"))
    pruning_plan = None
    pilot_edges = []
    members = _build_initial_levels(documents, config, config.trees, pruning_plan)
    nodes = _find_unconnected_nodes(members)

    oversized_nodes = nodes.where(
        F.col("size") > _OVERSIZED_NODE_LEAVES * config.leaf_size
    ).select("node")
    if not oversized_nodes.isEmpty():
        oversized_members = lookup_join(
            members.select("node", "id", "n_shingles"),
            materialize(oversized_nodes),
            "node",
        )
        pruning_plan = plan_node_pruning(oversized_members, texts, config)
    if pruning_plan:
        members = _build_initial_levels(documents, config, config.trees, pruning_plan)
        nodes = _find_unconnected_nodes(members)

    overloaded_nodes = nodes.where(F.col("load") > config.task_shingles)
    if overloaded_nodes.count():
        salt = F.pmod(
            F.xxhash64("node", "id"), F.ceil(F.col("load") / config.task_shingles)
        )
        pilot_members = lookup_join(
            _build_initial_levels(documents, config, _PILOT_TREES, pruning_plan),
            overloaded_nodes,
            "node",
        )
        pilot_members = pilot_members.withColumns(
            {"node": F.xxhash64("node", salt), "depth": F.lit(_LEVELS_PER_SHUFFLE)}
        )
        components = connected_components(
            _find_edges_in_tasks(pilot_members, documents, texts, config)
        )
        documents = materialize(with_component_id(sketches, components))
        pilot_edges = [components.toDF("a", "b")]
        members = _build_initial_levels(documents, config, config.trees, pruning_plan)
        nodes = _find_unconnected_nodes(members)

    small_nodes = _split_to_task_size(
        members, nodes, documents, config, _LEVELS_PER_SHUFFLE
    )
    if pruning_plan:
        leaves = pruning_plan.leaves.join(documents, "id").select(members.columns)
        small_nodes += _split_to_task_size(
            leaves, _find_unconnected_nodes(leaves), documents, config, MAX_DEPTH
        )
    return union_all(
        [
            *pilot_edges,
            _find_edges_in_tasks(union_all(small_nodes), documents, texts, config),
        ]
    )


def _build_initial_levels(
    documents: DataFrame,
    config: ForestConfig,
    n_trees: int,
    pruning_plan: PruningPlan | None,
) -> DataFrame:
    roots = F.array(
        *[F.xxhash64(F.lit(config.seed), F.lit(tree)) for tree in range(n_trees)]
    )
    members = _expand_nodes(documents.withColumn("node", F.explode(roots)), config)
    return (
        lookup_join(members, pruning_plan.excused, ["node", "id"], "left_anti")
        if pruning_plan
        else members
    )


def _expand_nodes(members: DataFrame, config: ForestConfig) -> DataFrame:
    """Assign documents to nodes several levels deeper. Signatures are dropped to avoid shuffling them at this stage."""
    n_branches = F.floor(
        1 / config.threshold
        + F.pmod("node", F.lit(BRANCH_PROBABILITY_SCALE)) / BRANCH_PROBABILITY_SCALE
    )
    branch_hash = F.xxhash64("node", "branch")
    position = F.pmod(branch_hash, F.lit(SIGNATURE_TOKENS)).cast("int")
    child = F.xxhash64(
        branch_hash, F.substring("signature", position * TOKEN_BYTES + 1, TOKEN_BYTES)
    )
    for _ in range(_LEVELS_PER_SHUFFLE):
        members = members.withColumn(
            "branch", F.explode(F.sequence(F.lit(1), n_branches))
        ).withColumn("node", child)
    return members.select("node", "id", "component_id", "n_shingles")


def _node_load() -> Column:
    return F.sum(F.col("n_shingles") + _DOCUMENT_OVERHEAD)


def _find_unconnected_nodes(members: DataFrame) -> DataFrame:
    """Return the ``size`` and ``load`` of each node with multiple components. Only these can produce new edges."""
    has_multiple_components = F.min("component_id") < F.max("component_id")
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"),
        _node_load().alias("load"),
        has_multiple_components.alias("mixed"),
    )
    return materialize(nodes.where("mixed").drop("mixed"))


def _split_to_task_size(
    members: DataFrame,
    nodes: DataFrame,
    documents: DataFrame,
    config: ForestConfig,
    start_depth: int,
) -> list[DataFrame]:
    small_nodes = []
    is_overloaded = F.col("load") > config.task_shingles
    for depth in range(start_depth, MAX_DEPTH + 1, _LEVELS_PER_SHUFFLE):
        members = lookup_join(members, nodes, "node").withColumn("depth", F.lit(depth))
        small_nodes.append(members.where(~is_overloaded))
        if not nodes.where(is_overloaded).count():
            break
        if depth == MAX_DEPTH:
            small_nodes.append(
                _tiles(materialize(members.where(is_overloaded)), config.task_shingles)
            )
        else:
            members = materialize(
                _expand_nodes(
                    members.where(is_overloaded)
                    .select("node", "id")
                    .join(documents, "id"),
                    config,
                )
            )
            nodes = _find_unconnected_nodes(members)
    return small_nodes


def _tiles(members: DataFrame, task_shingles: int) -> DataFrame:
    """Split leaves that are too large for one task into tiles, such that every unconnected pair shares a tile.

    At least one document of such a pair is outside the leaf's largest component. Only those documents are replicated
    to every row of the tile grid, so a huge group with a few outliers takes linear work.
    """
    component_loads = members.groupBy("node", "component_id").agg(
        _node_load().alias("part")
    )
    largest_components = component_loads.groupBy("node").agg(
        F.max_by("component_id", "part").alias("main"), F.max("part").alias("inside")
    )
    n_rows = F.ceil(F.col("load") / task_shingles)
    n_columns = F.ceil((F.col("load") - F.col("inside")) / task_shingles)
    row_index = F.pmod(F.xxhash64("id"), n_rows)
    column_index = F.pmod(F.xxhash64("id"), n_columns)
    row_tiles = F.transform(
        F.sequence(F.lit(0), n_columns - 1),
        lambda column: F.xxhash64("node", row_index, column),
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1),
        lambda row: F.xxhash64("node", row, column_index),
    )
    tiles = F.when(F.col("component_id") == F.col("main"), row_tiles).otherwise(
        F.array_union(row_tiles, column_tiles)
    )
    return (
        lookup_join(members, materialize(largest_components), "node")
        .withColumn("node", F.explode(tiles))
        .select(members.columns)
    )


def _find_edges_in_tasks(
    members: DataFrame, documents: DataFrame, texts: DataFrame, config: ForestConfig
) -> DataFrame:
    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches, "node"):
            yield from _find_candidates(table, config).to_batches()

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(rebatch_by_bytes(batches), "parcel"):
            yield _verify_candidates(table, config)

    with_signatures = members.select("node", "depth", "id").join(documents, "id")
    schema = with_signatures.withColumn("parcel", F.col("node")).schema
    candidate_rows = (
        with_signatures.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(filter_partition, schema)
    )
    assignments = F.collect_list(F.struct("parcel", "node", "depth")).alias("places")
    candidates = materialize(candidate_rows.groupBy(documents.columns).agg(assignments))

    # An id may appear in several rows, some of them blank or duplicated.
    candidate_texts = (
        lookup_join(texts, candidates.select("id"), "id", "left_semi")
        .where(F.col("text").rlike(r"\S"))
        .distinct()
    )
    return (
        candidates.join(candidate_texts, "id")
        .withColumn("parcel", F.explode(F.array_distinct("places.parcel")))
        .withColumn(
            "places",
            F.filter(
                "places", lambda assignment: assignment["parcel"] == F.col("parcel")
            ),
        )
        .repartition("parcel")
        .sortWithinPartitions("parcel")
        .mapInArrow(verify_partition, "a long, b long")
    )


def _rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` so that all rows with the same key are in the same table."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _find_candidates(table: pa.Table, config: ForestConfig) -> pa.Table:
    """Return the rows whose signatures match another component in their node, with a ``parcel`` partition key.

    The same small group of candidates recurs in many trees. Keying it by its smallest document id shuffles its texts
    once for all of those trees.
    """
    ids = table["id"].to_numpy()
    nodes = table["node"].to_numpy()
    row_indices = np.arange(len(table))
    initial_roots = first_occurrence_indices(table["component_id"].to_numpy(), nodes)
    roots = union_similar_rows(
        table,
        NodeAssignments(row_indices, nodes, table["depth"].to_numpy()),
        initial_roots,
        config,
        confirm=None,
    )

    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    is_small_group = (
        np.bincount(roots, table["n_shingles"].to_numpy() + _DOCUMENT_OVERHEAD)
        <= _LIGHT_LOAD_FRACTION * config.task_shingles
    )
    partition_keys = np.where(is_small_group[roots], min_ids[roots], nodes)
    return table.append_column("parcel", [partition_keys]).filter(
        np.isin(roots, roots[roots != initial_roots])
    )


def _verify_candidates(table: pa.Table, config: ForestConfig) -> pa.RecordBatch:
    """Compare full shingle sets and return an edge from each merged component to the first one it is connected to."""
    shingle_sets = [
        shingles
        for texts in table["text"].chunks
        for shingles in build_shingle_sets(texts, config.shingle_words)
    ]
    flat_assignments = pc.list_flatten(table["places"])
    nodes, depths = (
        pc.struct_field(flat_assignments, name).to_numpy() for name in ("node", "depth")
    )
    assignments = NodeAssignments(
        pc.list_parent_indices(table["places"]).to_numpy(), nodes, depths
    )

    component_ids = table["component_id"].to_numpy()
    initial_roots = first_occurrence_indices(component_ids)
    roots = union_similar_rows(
        table,
        assignments,
        initial_roots,
        config,
        make_jaccard_verifier(shingle_sets, config),
    )
    is_merged_root = (initial_roots == np.arange(len(table))) & (roots != initial_roots)
    return pa.record_batch(
        {"a": component_ids[roots[is_merged_root]], "b": component_ids[is_merged_root]}
    )
