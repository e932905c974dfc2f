"""An inverted multi-index for unit vectors (Babenko and Lempitsky, 2012).

Each half of a unit vector has its own codebook. A cell is a pair of codewords, so K codewords per half make a grid of
K^2 cells, and the squared distance to a cell is the sum of the squared distances to its two codewords.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.randomness import keyed_uniform
from tallystar.llm.arrays import row_slices
from tallystar.llm.vectors import to_padded_matrix

_VECTORS_PER_CELL = 16
_KMEANS_ITERATIONS = 8
_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 2000


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the number of cells to probe per query, and the recall measured during calibration."""

    first: np.ndarray
    second: np.ndarray
    probes: int = 1
    measured_recall: float | None = None

    @property
    def codewords(self) -> int:
        return len(self.first)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return each vector's `n_cells` nearest cells in order, using a vectorized multi-sequence traversal.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The frontier holds
        the next cell of each row, and every step takes the nearest of those and advances that row.
        """
        distances = self._distances(unit_vectors)
        first_order, second_order = (
            np.argsort(half, axis=1, kind="stable")[:, :n_cells] for half in distances
        )
        first_distances = np.take_along_axis(distances[0], first_order, axis=1)
        second_distances = np.take_along_axis(distances[1], second_order, axis=1)
        second_distances = np.pad(
            second_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )

        frontier = first_distances + second_distances[:, :1]
        columns = np.zeros(first_distances.shape, np.int64)
        cells = np.empty((len(unit_vectors), n_cells), np.int32)
        vector_idx = np.arange(len(unit_vectors))
        for step in range(n_cells):
            row = frontier.argmin(axis=1)
            column = columns[vector_idx, row]
            cells[:, step] = (
                first_order[vector_idx, row] * self.codewords
                + second_order[vector_idx, column]
            )
            columns[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                first_distances[vector_idx, row]
                + second_distances[vector_idx, column + 1]
            )
        return cells

    def visits_to_reach(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes that guarantees a search from the unit vector `query` visits each of `cells`."""
        (first_distances,), (second_distances,) = self._distances(query[None])
        cell_distances = (
            first_distances[cells // self.codewords]
            + second_distances[cells % self.codewords]
            + 1e-12
        )
        return np.searchsorted(
            np.sort(second_distances), cell_distances[:, None] - first_distances
        ).sum(axis=1)

    def _distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.hsplit(unit_vectors, [self.first.shape[1]])
        return _relative_distances(left, self.first), _relative_distances(
            right, self.second
        )


def fit_multi_index(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    max_sample_rows: int,
    max_codewords: int,
    seed: int,
) -> MultiIndex | None:
    """Train codebooks on up to `max_sample_rows` of the non-zero vectors, and calibrate the probe count for `recall`.

    The target recall must be met in two checks. The first compares some sampled vectors with all rows by brute force.
    The second gives sampled vectors a synthetic neighbour in a random direction exactly at the threshold. This is the
    worst case, and covers matches too rare to appear in the first check. Returns None if there are no vectors.
    """
    n_rows, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_rows:
        return None
    sample_key = keyed_uniform(seed, "codebook", "id")
    sample_df = (
        vectors.where(sample_key * n_rows < 2 * max_sample_rows + 64)
        .orderBy(sample_key)
        .limit(max_sample_rows)
    )
    sample = normalize_rows(
        to_padded_matrix(sample_df.toArrow()["vector"], max(dimension, 2))
    )

    rng = np.random.default_rng(seed)
    n_codewords = min(
        math.ceil(math.sqrt(n_rows / _VECTORS_PER_CELL)), max_codewords, len(sample)
    )
    index = MultiIndex(
        *(
            _fit_codebook(half, n_codewords)
            for half in np.array_split(sample, 2, axis=1)
        )
    )

    threshold_probes = _count_probes_at_threshold(
        index, rng.choice(sample, _CALIBRATION_NEIGHBOURS), threshold, rng
    )
    probes = np.quantile(threshold_probes, recall, method="inverted_cdf")
    required_probes, pair_counts = _count_probes_to_true_neighbours(
        index, sample[:_CALIBRATION_QUERIES], vectors, threshold
    )
    if not len(required_probes):
        return replace(index, probes=int(probes))
    probes = max(
        probes,
        np.quantile(
            required_probes, recall, weights=pair_counts, method="inverted_cdf"
        ),
    )
    return replace(
        index,
        probes=int(probes),
        measured_recall=float(
            np.average(required_probes <= probes, weights=pair_counts)
        ),
    )


def rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1, preserving mantissas so that squares cannot overflow."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    rows = rescale_rows(rows)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _relative_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect that point's codeword ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_codebook(points: np.ndarray, n_codewords: int) -> np.ndarray:
    """Run Lloyd's k-means, initialized from the first points, which are already in random order."""
    codebook = points[:n_codewords].copy()
    for _ in range(_KMEANS_ITERATIONS):
        batch_slices = row_slices(len(points), n_codewords)
        assignments = np.concatenate(
            [
                _relative_distances(points[batch], codebook).argmin(axis=1)
                for batch in batch_slices
            ]
        )
        for codeword in np.unique(assignments):
            codebook[codeword] = points[assignments == codeword].mean(axis=0)
    return codebook


def _count_probes_at_threshold(
    index: MultiIndex, queries: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(queries.shape)
    orthogonal = normalize_rows(
        noise - (noise * queries).sum(axis=1, keepdims=True) * queries
    )
    neighbour_cells = index.nearest_cells(
        threshold * queries + math.sqrt(1 - threshold**2) * orthogonal, 1
    )
    return np.concatenate(list(map(index.visits_to_reach, queries, neighbour_cells)))


def _count_probes_to_true_neighbours(
    index: MultiIndex, queries: np.ndarray, vectors: DataFrame, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a histogram of the probes needed to find the queries' true neighbours, as (probe counts, pair counts)."""

    def count_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(
                to_padded_matrix(batch["vector"], index.width)
            )
            for query, is_similar in zip(
                queries, queries @ unit_vectors.T >= threshold
            ):
                neighbours = unit_vectors[is_similar][
                    (unit_vectors[is_similar] != query).any(axis=1)
                ]
                if len(neighbours):
                    cells, pair_counts = np.unique(
                        index.nearest_cells(neighbours, 1), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "visits": index.visits_to_reach(query, cells),
                            "pairs": pair_counts,
                        }
                    )

    histogram = (
        vectors.mapInArrow(count_probes, "visits long, pairs long")
        .groupBy("visits")
        .sum("pairs")
        .toArrow()
    )
    return histogram[0].to_numpy(), histogram[1].to_numpy()
