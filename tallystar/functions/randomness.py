"""Deterministic random numbers hashed from row keys, so values are stable across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName


def keyed_random_bits(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent values, even with the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def keyed_uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform pseudorandom number in the open interval (0, 1) for each key."""
    return (
        F.shiftrightunsigned(keyed_random_bits(seed, salt, *key_cols), 12) + 0.5
    ) / 2.0**52
