"""The part of the chosen-path join that runs inside a task: growing small nodes down to leaves and comparing those."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import (
    slice_by_cost,
    find_equal_runs,
    lengths_to_offsets,
    splitmix64,
    sorted_distinct,
    expand_runs,
)
from tallystar.llm.components import merge_roots
from tallystar.llm.shingles import SIGNATURE_TOKENS, signature_matrix

MAX_DEPTH = 9
BRANCH_PROBABILITY_SCALE = 2**16

_FIRST_PASS_NEIGHBOURS = 2
_PAIR_BATCH_SIZE = 50_000
_PAIR_CACHE_SIZE = 1_000_003

# Takes the two rows of each pair, sorted by the first, and tells which pairs are links.
PairVerifier = Callable[[np.ndarray, np.ndarray], np.ndarray]

# An array inside a task, or a column outside.
Counts = TypeVar("Counts")


@dataclass(frozen=True)
class ForestConfig:
    """How the trees grow. A node of `leaf_size` documents is a leaf, and one of `task_shingles` fits a task."""

    shingle_words: int
    threshold: float
    recall: float
    leaf_size: int
    task_shingles: int
    seed: int

    @property
    def trees(self) -> int:
        """Enough that a pair at the threshold meets as often as `recall` asks, even if every leaf is at full depth."""
        extra, whole = math.modf(1 / self.threshold)
        together = 1.0
        for _ in range(MAX_DEPTH):
            lost = 1 - self.threshold * together
            together = 1 - lost**whole * (1 - extra + extra * lost)
        return (
            math.ceil(math.log(0.99 * (1 - self.recall), 1 - together))
            if together < 1
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """Equal signature tokens that make a candidate. Asking for them takes a hundredth of the allowed misses."""
        n, p = SIGNATURE_TOKENS, self.threshold
        chances = (
            math.comb(n, equal) * p**equal * (1 - p) ** (n - equal)
            for equal in range(n)
        )
        return sum(tail <= 0.01 * (1 - self.recall) for tail in accumulate(chances))

    def reached(self, shared: Counts, union: Counts) -> Counts:
        """Whether `shared` of `union` shingles reach the threshold, decided in whole numbers."""
        top, bottom = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return bottom * shared >= top * union


@dataclass(frozen=True)
class NodeAssignments:
    """Where the rows of a table stand: row ``rows[i]`` is in node ``nodes[i]``, which lies at ``depths[i]``."""

    rows: np.ndarray
    nodes: np.ndarray
    depths: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> NodeAssignments:
        return NodeAssignments(
            self.rows[chosen], self.nodes[chosen], self.depths[chosen]
        )


def first_occurrence_indices(*keys: np.ndarray) -> np.ndarray:
    """For each row, the first row with the same keys."""
    order = np.lexsort(keys)
    starts, lengths = find_equal_runs(*[key[order] for key in keys])
    first = np.empty_like(order)
    first[order] = np.repeat(order[starts], lengths)
    return first


def union_similar_rows(
    table: pa.Table,
    places: NodeAssignments,
    roots: np.ndarray,
    forest: ForestConfig,
    confirm: PairVerifier | None,
) -> np.ndarray:
    """Join the classes in `roots` wherever two rows share a leaf, look alike by their sketches, and pass `confirm`.

    A first pass tries only neighbours in a leaf. It connects the bulk of any dense group, which leaves few pairs
    for the exhaustive pass. Returns the first row of each row's class.
    """
    signatures = signature_matrix(table["signature"])
    sizes = table["n_shingles"].to_numpy()
    roots = roots.copy()
    least_agreement = forest.least_agreement
    # A pair meets in many leaves. Remembering most of those tried saves the repeats, and forgetting one does no harm.
    tried = np.full(min(_PAIR_CACHE_SIZE, len(roots) ** 2), -1)
    for most_partners in (_FIRST_PASS_NEIGHBOURS, len(places.rows)):
        for left, right in _iter_leaf_pairs(
            places, signatures, roots, forest, most_partners
        ):
            apart = roots[left] != roots[right]
            pairs = sorted_distinct(left[apart] * len(roots) + right[apart])
            pairs = pairs[tried[pairs % len(tried)] != pairs]
            tried[pairs % len(tried)] = pairs
            left, right = np.divmod(pairs, len(roots))
            size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
                sizes[left], sizes[right]
            )
            agreement = (signatures[left] == signatures[right]).sum(axis=1)
            linked = (size_ratio >= forest.threshold) & (agreement >= least_agreement)
            if confirm:
                linked[linked] = confirm(left[linked], right[linked])
            merge_roots(roots, left[linked], right[linked])
    return roots


def make_jaccard_verifier(sets: list[np.ndarray], forest: ForestConfig) -> PairVerifier:
    """Confirm the pairs whose full sets have a Jaccard similarity that reaches the threshold."""
    sizes = np.array(list(map(len, sets)))
    coded = pa.array(np.concatenate(sets)).dictionary_encode()
    sets = np.split(coded.indices.to_numpy(), lengths_to_offsets(sizes)[1:-1])
    held = np.zeros(len(coded.dictionary), np.int32)

    def confirm(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shared = np.empty(len(left), np.int64)
        for start, count in zip(*find_equal_runs(left)):
            own, partners = sets[left[start]], right[start : start + count]
            held[own] = 1
            found = held.take(
                np.concatenate([sets[partner] for partner in partners.tolist()])
            )
            shared[start : start + count] = np.add.reduceat(
                found, lengths_to_offsets(sizes[partners])[:-1], dtype=np.int32
            )
            held[own] = 0
        return forest.reached(shared, sizes[left] + sizes[right] - shared)

    return confirm


def _iter_leaf_pairs(
    places: NodeAssignments,
    signatures: np.ndarray,
    roots: np.ndarray,
    forest: ForestConfig,
    most_partners: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grow the subtrees level by level, and yield the pairs of rows that share a leaf but not yet a root."""
    while len(places.rows):
        places = places[np.lexsort((roots[places.rows], places.nodes))]
        starts, sizes = find_equal_runs(places.nodes)
        # A row is paired with the rows of the earlier classes in its node, the nearest first.
        class_start = np.repeat(*find_equal_runs(places.nodes, roots[places.rows]))
        earlier = class_start - np.repeat(starts, sizes)
        in_leaf = np.repeat(sizes <= forest.leaf_size, sizes) | (
            places.depths >= MAX_DEPTH
        )
        partners = in_leaf * np.minimum(earlier, most_partners)
        for part in slice_by_cost(partners, _PAIR_BATCH_SIZE):
            turn, step = expand_runs(partners[part])
            yield places.rows[part][turn], places.rows[
                class_start[part][turn] - 1 - step
            ]

        growing = places[~in_leaf & np.repeat(earlier[starts + sizes - 1] > 0, sizes)]
        parent, branch = expand_runs(
            (
                1 / forest.threshold
                + growing.nodes % BRANCH_PROBABILITY_SCALE / BRANCH_PROBABILITY_SCALE
            ).astype(np.int64)
        )
        parents = growing[parent]
        draws = splitmix64((parents.nodes + branch).view(np.uint64))
        children = splitmix64(
            draws + signatures[parents.rows, draws % SIGNATURE_TOKENS]
        )
        places = NodeAssignments(
            parents.rows, children.view(np.int64), parents.depths + 1
        )
