"""NumPy idioms for ragged data inside a task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they lie end to end, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths: the run of every element, and its place in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def find_equal_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs in which all keys stay the same."""
    opens = np.ones(len(keys[0]), bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def slice_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Cut items into consecutive slices of similar cost. Only the last item of a slice can take it past `limit`."""
    before = lengths_to_offsets(costs)
    total = max(int(before[-1]), 1)
    starts, _ = find_equal_runs(before[:-1] * -(-total // limit) // total)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    ]


def row_slices(rows: int, columns: int, cells: int = 2**20) -> list[slice]:
    """Cut the rows of a matrix into slices of about `cells` entries."""
    step = max(1, cells // max(columns, 1))
    return [slice(start, min(start + step, rows)) for start in range(0, rows, step)]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, whose hash table is several times slower on mostly distinct integers."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """The SplitMix64 output function: a one-to-one mixing of unsigned 64-bit integers."""
    bits = bits + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31
