"""Aggregate key counts across all blocks of a corpus and return the global totals to each block.

Each block sends its distinct keys with their local counts and receives the totals in the same order, so responses
omit the keys. Keys are shuffled as packed arrays, one row per key range, which takes a fraction of the space of one
row per key. Counts are summed by tree aggregation: regardless of key skew or the number of blocks, each task receives
data from at most about `fan_in` senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import find_equal_runs, lengths_to_offsets
from tallystar.sources.scratch import materialize

_REQUEST_SCHEMA = "sender long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender long, shard long, totals binary, counted_keys long"


def pack(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after grouping their bytes by significance (byte shuffling)."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    byte_planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.ascontiguousarray(byte_planes.T).view(f"<u{packed[0]}").ravel().astype(dtype)
    )


def exchange_counts(
    blocks: DataFrame,
    n_blocks: int,
    count_keys: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    fan_in: int,
) -> DataFrame:
    """Return the responses for all `blocks`, to be decoded by `unpack_totals`. ``sender`` holds the ``block`` number.

    `count_keys` maps a block's row to its sorted, distinct keys and their counts. Keys must be uniformly distributed
    unsigned 64-bit hashes. The ``counted_keys`` column sums to the number of distinct keys with a non-zero total.
    """
    shard_bits = _shard_bits(n_blocks, fan_in)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                (block,) = batch[row_index : row_index + 1].to_pylist()
                yield from _build_requests(
                    block["block"], *count_keys(block), shard_bits
                ).to_batches()

    return _serve_requests(
        blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA), n_blocks, shard_bits, fan_in
    )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode all responses for one sender into an array of totals, in the order of its keys."""
    return np.concatenate(
        list(map(unpack, responses.sort_by("shard")["totals"].to_pylist()))
    )


def _serve_requests(
    requests: DataFrame, n_senders: int, shard_bits: int, fan_in: int
) -> DataFrame:
    """Compute the responses to requests whose ``shard`` is the top `shard_bits` bits of their keys."""

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        keys, sums, key_indices = _merge_requests(shard_requests)
        return _build_responses(
            shard_requests, sums, key_indices, np.count_nonzero(sums)
        )

    if n_senders <= fan_in:
        return requests.groupBy("shard").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)

    # Too many senders for one task: each relay pre-aggregates a subset of them and forwards it in finer shards.
    n_relays = math.ceil(n_senders / fan_in)
    extra_bits = _shard_bits(n_relays, fan_in)

    def forward_requests(shard_requests: pa.Table) -> pa.Table:
        keys, sums, _ = _merge_requests(shard_requests)
        return _build_requests(
            shard_requests["relay"][0].as_py(), keys, sums, shard_bits + extra_bits
        )

    def distribute_responses(shard_requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals = unpack_totals(
            responses.drop("shard").rename_columns({"fine_shard": "shard"})
        )
        return _build_responses(
            shard_requests,
            totals,
            _merge_requests(shard_requests)[2],
            pc.sum(responses["counted_keys"]).as_py(),
        )

    relayed_requests = materialize(
        requests.withColumn("relay", F.pmod(F.xxhash64("sender"), F.lit(n_relays)))
    )
    relay_groups = relayed_requests.groupBy("relay", "shard")
    responses = _serve_requests(
        relay_groups.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        n_relays,
        shard_bits + extra_bits,
        fan_in,
    )
    responses = materialize(responses).toDF(
        "relay", "fine_shard", "totals", "counted_keys"
    )
    responses = responses.withColumn("shard", F.shiftright("fine_shard", extra_bits))
    return relay_groups.cogroup(responses.groupBy("relay", "shard")).applyInArrow(
        distribute_responses, _RESPONSE_SCHEMA
    )


def _shard_bits(n_senders: int, fan_in: int) -> int:
    """Return the key prefix length that makes a shard, across all senders, one to two times one sender's data."""
    return max(min(n_senders, fan_in).bit_length() - 1, 1)


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.Table:
    shards = (keys >> np.uint64(64 - shard_bits)).astype(np.int64)
    starts, _ = find_equal_runs(shards)
    return pa.table(
        {
            "sender": np.full(len(starts), sender),
            "shard": shards[starts],
            "keys": list(map(pack, np.split(keys, starts[1:]))),
            "counts": list(map(pack, np.split(counts, starts[1:]))),
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys across requests, their summed counts, and each request's indices into those keys."""
    request_keys = [unpack(keys, np.uint64) for keys in requests["keys"].to_pylist()]
    split_offsets = lengths_to_offsets(list(map(len, request_keys)))[1:-1]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(
        sums,
        key_indices,
        np.concatenate(list(map(unpack, requests["counts"].to_pylist()))),
    )
    return keys, sums, np.split(key_indices, split_offsets)


def _build_responses(
    requests: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    counted_keys: int,
) -> pa.Table:
    return pa.table(
        {
            "sender": requests["sender"],
            "shard": requests["shard"],
            "totals": [pack(totals[indices]) for indices in key_indices],
            "counted_keys": [int(counted_keys)] + [0] * (len(key_indices) - 1),
        }
    )
