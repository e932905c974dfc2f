"""Prune chosen-path tree nodes that are filled with dissimilar documents sharing the same boilerplate.

Pages generated from one template agree on most MinHash tokens, so branching barely separates them and pairwise
comparison takes quadratic time. A shingle is rare if all documents containing it fit in one leaf. Two documents either
share a rare shingle and can be compared in that leaf, or all their rare shingles count against their similarity. If
the resulting upper bound rules out every match in a node, the document can be pruned from it without losing any pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    splitmix64,
    expand_runs,
)
from tallystar.llm.shingles import build_shingle_sets
from tallystar.llm.subtrees import ForestConfig
from tallystar.llm.words import rebatch_by_bytes
from tallystar.operators.joins import lookup_join, with_group_aggregates
from tallystar.sources.scratch import materialize


class PruningPlan(NamedTuple):
    """The node members to prune (`excused`) and the small `leaves` to search instead, both as (``node``, ``id``)."""

    excused: DataFrame
    leaves: DataFrame


def plan_node_pruning(
    members: DataFrame, texts: DataFrame, config: ForestConfig
) -> PruningPlan | None:
    """Determine which `members` (``node``, ``id``, ``n_shingles``) can be pruned from their nodes.

    Returns None if there is nothing to prune. An id that appears in multiple rows of `texts` is never pruned.
    """
    members = materialize(members)
    sizes = materialize(
        members.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    )
    n_shards = math.ceil(
        sizes.agg(F.sum("n_shingles")).first()[0] / config.task_shingles
    )
    member_texts = lookup_join(texts, sizes.select("id"), "id", "left_semi")
    postings = materialize(
        _build_rare_shingle_postings(member_texts, n_shards, config)
    ).withColumn("id", F.explode("ids"))
    single_row_ids = member_texts.groupBy("id").count().where("count = 1").select("id")
    rare_counts = materialize(
        postings.groupBy("id")
        .agg(F.sum("shingles").alias("rare"))
        .join(single_row_ids, "id")
    )
    members = with_group_aggregates(
        lookup_join(members, rare_counts, "id", "left").fillna(0, "rare"),
        ["node"],
        fewest=F.min("rare"),
    )

    max_intersection = F.col("n_shingles") - F.col("rare")
    min_union = F.col("n_shingles") + F.col("fewest")
    pruned = materialize(members.where(~config.reached(max_intersection, min_union)))
    if pruned.isEmpty():
        return None
    postings = postings.join(pruned.select("id", "n_shingles").distinct(), "id")
    return PruningPlan(
        pruned.select("node", "id"),
        materialize(_build_prefix_filter_leaves(postings, config)),
    )


def _build_rare_shingle_postings(
    texts: DataFrame, n_shards: int, config: ForestConfig
) -> DataFrame:
    """Return each distinct posting list (``ids``) of the rare shingles and the number of ``shingles`` that have it.

    Shingles are shuffled as arrays, one row per batch and shard. ``leaf_size + 1`` documents are enough to prove that
    a shingle is not rare, so tasks truncate posting lists to that length to limit shuffle size and memory use.
    """

    def shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            doc_ids = np.repeat(batch["id"].to_numpy(), list(map(len, sets)))
            postings = _truncate_postings(
                np.stack([np.concatenate(sets).view(np.int64), doc_ids]),
                config.leaf_size + 1,
            )
            shingles, ids = postings[
                :, np.argsort(postings[0] % n_shards, kind="stable")
            ]
            starts, lengths = find_equal_runs(shingles % n_shards)
            arrays = [
                pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
                for values in (shingles, ids)
            ]
            yield pa.record_batch(
                [shingles[starts] % n_shards, *arrays],
                names=["shard", "shingles", "ids"],
            )

    def merge_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = np.empty((2, 0), np.int64)
        for batch in batches:
            postings = np.hstack(
                [
                    postings,
                    [batch[name].flatten().to_numpy() for name in ("shingles", "ids")],
                ]
            )
            if postings.shape[1] > 2 * config.task_shingles:
                postings = _truncate_postings(postings, config.leaf_size + 1)
        yield _count_posting_lists(postings, config.leaf_size)

    sharded = texts.mapInArrow(
        shard_postings, "shard long, shingles array<long>, ids array<long>"
    )
    posting_lists = sharded.groupBy("shard").applyInArrow(
        merge_postings, "ids array<long>, shingles long"
    )
    return posting_lists.groupBy("ids").agg(F.sum("shingles").alias("shingles"))


def _truncate_postings(postings: np.ndarray, max_docs: int) -> np.ndarray:
    """Sort a 2 x N array of (shingle, document id) pairs and keep at most `max_docs` ids per shingle."""
    postings = postings[:, np.lexsort(postings[::-1])]
    return postings[:, expand_runs(find_equal_runs(postings[0])[1])[1] < max_docs]


def _count_posting_lists(postings: np.ndarray, max_docs: int) -> pa.RecordBatch:
    """Count the shingles per distinct posting list of at most `max_docs` ids, deduplicating lists by 64-bit hash."""
    shingles, ids = _truncate_postings(postings, max_docs + 1)
    starts, sizes = find_equal_runs(shingles)
    hashes = np.add.reduceat(splitmix64(ids.astype(np.uint64)), starts)
    rare_idx = np.flatnonzero(sizes <= max_docs)
    _, first_idx, counts = np.unique(
        hashes[rare_idx], return_index=True, return_counts=True
    )
    posting_lists = pa.ListArray.from_arrays(lengths_to_offsets(sizes), ids)
    return pa.record_batch(
        {"ids": posting_lists.take(rare_idx[first_idx]), "shingles": counts}
    )


def _build_prefix_filter_leaves(postings: DataFrame, config: ForestConfig) -> DataFrame:
    """Build leaves from the posting lists of each document's rarest shingles (prefix filtering).

    The prefix is just long enough that any near-duplicate must share at least one of its shingles.
    """
    n_rarer = F.sum("shingles").over(
        Window.partitionBy("id").orderBy(F.size("ids"), "ids")
    ) - F.col("shingles")
    flagged = postings.withColumn(
        "needed", config.reached(F.col("n_shingles") - n_rarer, F.col("n_shingles"))
    )
    prefix_lists = flagged.where("needed AND size(ids) > 1").select("ids").distinct()
    return prefix_lists.select(
        F.xxhash64("ids").alias("node"), F.explode(F.array_distinct("ids")).alias("id")
    )
