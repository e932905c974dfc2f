"""Estimate sampling error with the Poisson bootstrap.

In each resample, every row gets a Poisson(1) weight seeded by its key. Resamples are never materialized:
tasks pre-aggregate their rows into weighted sums, and only those sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.functions.numeric import is_finite, safe_divide, has_multiple_values
from tallystar.functions.randomness import keyed_random_bits
from tallystar.operators.groups import null_safe_join


def bootstrap_mean(
    df: DataFrame,
    value: str,
    key: str,
    by: Sequence[str] = (),
    *,
    resamples: int = 200,
    seed: int = 0,
    min_rows: int = 30,
) -> DataFrame:
    """Return each group's ``n``, ``mean``, ``std_error`` and a band of one standard error around the bootstrap mean.

    The standard error and band are null for groups with fewer than `min_rows` rows.
    """
    finite_rows = df.where(is_finite(value))
    group_stats = finite_rows.groupBy(*by).agg(
        F.count("*").alias("n"),
        safe_divide(F.sum(value), F.count("*")).alias("mean"),
        has_multiple_values(value).alias("_varies"),
    )
    seeded_rows = finite_rows.select(
        *by,
        F.col(value).cast("double").alias("_x"),
        keyed_random_bits(seed, "bootstrap", key).alias("_seed"),
    )
    bootstrap_stats = (
        _compute_weighted_sums(seeded_rows, by, resamples)
        .groupBy(*by, "_resample")
        .agg(safe_divide(F.sum("_sum"), F.sum("_weight")).alias("_mean"))
        .groupBy(*by)
        .agg(F.avg("_mean").alias("_centre"), F.stddev_pop("_mean").alias("_error"))
    )
    std_error = F.when(F.col("n") >= min_rows, F.expr("IF(_varies, _error, 0)"))
    centre = F.expr("IF(_varies, _centre, mean)")
    return null_safe_join(group_stats.where("n > 0"), bootstrap_stats, by).select(
        *by,
        "n",
        "mean",
        std_error.alias("std_error"),
        (centre - std_error).alias("band_low"),
        (centre + std_error).alias("band_high"),
    )


def _compute_weighted_sums(
    seeded_rows: DataFrame, by: Sequence[str], resamples: int
) -> DataFrame:
    """Compute the total ``_weight`` and weighted ``_sum`` of the values per Arrow batch, group and ``_resample``.

    With hundreds of draws per row, NumPy arrays are roughly 20x cheaper than exploded rows.
    """
    cdf_thresholds = (
        np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * 2**16
    )
    weight_lookup = np.searchsorted(cdf_thresholds, np.arange(2**16) + 0.5).astype(
        np.uint8
    )
    # The increment and the two multipliers of the SplitMix64 generator. Each output yields four 16-bit draws.
    increment, first_mix, second_mix = np.array(
        [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
    )
    offsets = np.arange(math.ceil(resamples / 4), dtype=np.uint64) * increment
    chunk_size = 512

    def sum_group(x: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        sums = np.zeros((2, resamples))
        for start in range(0, len(x), chunk_size):
            bits = seeds[start : start + chunk_size, None].view(np.uint64) + offsets
            bits = (bits ^ bits >> 30) * first_mix
            bits = (bits ^ bits >> 27) * second_mix
            weights = weight_lookup.take(
                (bits ^ bits >> 31).view(np.uint16)[:, :resamples]
            )
            sums += np.vander(x[start : start + chunk_size], 2).T @ weights.astype(
                np.float64
            )
        return sums

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            table = pa.table(batch).append_column("_all", pa.repeat(0, len(batch)))
            groups = table.group_by([*by, "_all"], use_threads=False).aggregate(
                [("_x", "list"), ("_seed", "list")]
            )
            group_arrays = zip(groups["_x_list"], groups["_seed_list"])
            sums = np.hstack(
                [
                    sum_group(x.values.to_numpy(), seeds.values.to_numpy())
                    for x, seeds in group_arrays
                ]
            )
            group_ids, resample_ids = np.divmod(np.arange(sums.shape[1]), resamples)
            keys = {name: groups[name].take(group_ids) for name in by}
            yield from pa.table(
                keys | {"_resample": resample_ids, "_sum": sums[0], "_weight": sums[1]}
            ).to_batches()

    sums_schema = StructType.fromDDL("_resample bigint, _sum double, _weight double")
    return seeded_rows.mapInArrow(
        aggregate_batches,
        StructType([*(seeded_rows.schema[name] for name in by), *sums_schema]),
    )
