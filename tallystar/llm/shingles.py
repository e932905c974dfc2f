"""Word shingle sets and their MinHash signatures. Each shingle is stored as a 64-bit hash of its words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallystar.llm.arrays import (
    lengths_to_offsets,
    row_slices,
    splitmix64,
    sorted_distinct,
    expand_runs,
)
from tallystar.llm.words import hash_words, rebatch_by_bytes, split_words

# Number of MinHash values (tokens) per signature. Each takes two bytes.
SIGNATURE_TOKENS = 128
TOKEN_BYTES = 2


def compute_minhash_sketches(
    texts: DataFrame, shingle_size: int, seed: int
) -> DataFrame:
    """Compute ``n_shingles``, a 128-bit shingle set ``fingerprint`` and a ``signature`` per ``id`` and ``text`` row."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(SIGNATURE_TOKENS, 1), dtype=np.uint32
        )
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        # An odd multiplier permutes the 32-bit integers, and the low bits of the minimum identify its source shingle.
        min_hashes = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
        for chunk in row_slices(len(shingles), SIGNATURE_TOKENS, cells=2**17):
            np.minimum(
                min_hashes,
                (multipliers * shingles[chunk].astype(np.uint32)).min(axis=1),
                out=min_hashes,
            )
        return min_hashes.astype("<u2").tobytes()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "fingerprint": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "signature": list(map(compute_signature, shingle_sets)),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "id long, n_shingles long, fingerprint binary, signature binary"
    )


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode binary signatures into a matrix with one row of MinHash values per signature."""
    return np.frombuffer(
        b"".join(signatures.to_numpy(zero_copy_only=False)), "<u2"
    ).reshape(-1, SIGNATURE_TOKENS)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than `shingle_size` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    word_hashes = hash_words(words.vocabulary)[words.codes]
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_idx, positions = expand_runs(shingle_counts)
    shingle_starts = words.offsets[text_idx] + positions
    text_ends = words.offsets[text_idx + 1]
    shingles = word_hashes[shingle_starts]
    for offset in range(1, shingle_size):
        shingles = np.where(
            shingle_starts + offset < text_ends,
            splitmix64(shingles)
            + word_hashes.take(shingle_starts + offset, mode="clip"),
            shingles,
        )
    return [
        sorted_distinct(shingles[start:stop])
        for start, stop in pairwise(lengths_to_offsets(shingle_counts))
    ]
