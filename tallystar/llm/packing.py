"""Packing of document chunks into training sequences using best-fit vector bin packing (Panigrahy et al., 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.sources.scratch import materialize

PackingHeuristic = Literal["residual_norm", "dot_product"]

_SEQUENCES_PER_GROUP = 2**32
_SCARCITY_POWER = 8


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, document chunks and attention cost (the sum of squared chunk lengths).

    The attention limit defaults to the cost of a single chunk that fills the sequence.
    """

    tokens: int
    documents: int = 256
    attention: int | None = None

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity,
    *,
    rule: PackingHeuristic = "residual_norm",
    group_pieces: int = 8192,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, contiguous from 0. ``length`` is in tokens.

    Chunks are randomly partitioned into groups of about `group_pieces`, so each group follows the corpus's length
    distribution regardless of input order or skew. Each group is packed by `pack_best_fit`, which leaves about one
    partially filled sequence per group. The random assignment is materialized first, so task retries are deterministic.

    Every row, including duplicates, is assigned exactly once and keeps its other columns; existing ``sequence_id`` and
    ``offset`` columns are overwritten. A null length is treated as 0, and empty input gives an empty result. Raises
    ValueError if a chunk cannot fit in any sequence.
    """
    if min(*capacity.limits, group_pieces) < 1 or rule not in (
        "residual_norm",
        "dot_product",
    ):
        raise ValueError(
            "limits and group_pieces must be positive, and the rule residual_norm or dot_product"
        )
    keyed_chunks = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            F.zeroifnull("length").cast("long").alias("length"),
            F.xxhash64(F.monotonically_increasing_id()).alias("draw"),
        )
    )
    n_chunks, n_invalid = keyed_chunks.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity.longest_piece))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces have a length outside 0 to {capacity.longest_piece}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        order = np.lexsort((group["draw"].to_numpy(), -lengths))
        sequence_ids, offsets = np.empty((2, len(order)), np.int64)
        sequence_ids[order], offsets[order] = pack_best_fit(
            lengths[order], capacity, rule
        )
        base_id = group["group"][0].as_py() * _SEQUENCES_PER_GROUP
        return pa.table(
            {
                "piece": group["piece"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    groups = keyed_chunks.withColumn(
        "group", F.pmod("draw", F.lit(max(math.ceil(n_chunks / group_pieces), 1)))
    )
    schema = (
        keyed_chunks.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        groups.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated binary ``ids`` and the ``lengths`` of its packed chunks.

    A trainer needs the lengths to mask attention across document boundaries.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, rule: PackingHeuristic
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order, and return each chunk's sequence id and offset.

    A chunk goes to an open sequence with enough remaining capacity in all three dimensions, or else opens a new one.
    ``residual_norm`` picks the sequence that minimizes the weighted norm of the residual capacity after placement.
    ``dot_product`` picks the one that maximizes the weighted dot product of its remaining capacity and the chunk's
    demand. Ties go to the earliest sequence. The weights rise steeply with a dimension's total demand relative to
    its limit, so the most constrained dimension dominates.
    """
    limits = np.array(capacity.limits)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    relative_demand = demands.sum(axis=0) / limits
    weights = (
        relative_demand / relative_demand.max()
    ) ** _SCARCITY_POWER / limits.astype(np.float64) ** 2

    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for chunk_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :n_open] >= demand[0])
        residual = remaining[:, candidates] - demand[:, None]
        cost = (
            weights @ residual.astype(np.float64) ** 2
            if rule == "residual_norm"
            else -(weights * demand) @ residual
        )
        feasible = np.flatnonzero((residual[1] >= 0) & (residual[2] >= 0))
        sequence_id = (
            candidates[feasible[cost[feasible].argmin()]] if len(feasible) else n_open
        )
        n_open += sequence_id == n_open
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            limits[0] - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets
