"""Z-order clustering for the fact table, enabling data skipping on its foreign keys in place of indexes.

Rows are Z-ordered by the signing date and the three dimension keys. Each file, row group and page then covers a narrow
range of all four, so a filter on any of them can skip data using Parquet statistics. Bloom filters further speed up
point lookups by adviser or client.
"""

from __future__ import annotations

import math
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import key_year
from tallystar.sources.snapshots import Snapshot, publish
from tallystar.warehouse.schema import CONTRACTS

CLUSTER_KEYS = ("signing_date_sk", "adviser_sk", "client_sk", "product_sk")
CLUSTERED_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 1024,
    "parquet.bloom.filter.enabled#adviser_sk": True,
    "parquet.bloom.filter.enabled#client_sk": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}

_BITS_PER_KEY = 7


def clustered(contracts: DataFrame, *leading_cols: str) -> DataFrame:
    """Range-partition and sort by `leading_cols`, then by Z-order, for writing with `CLUSTERED_PARQUET_OPTIONS`."""
    # The contract key is the final sort column so that a skewed Z-value can still be split across files.
    sort_cols = [*leading_cols, "_z", CONTRACTS.key]
    return (
        _with_z_order(contracts)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(contracts.columns)
    )


def write_clustered(
    contracts: DataFrame, location: str, **parquet_options: Any
) -> Snapshot:
    """Write a Z-ordered copy of the contracts, partitioned by signing year, replacing any previous copy."""
    clustered_df = clustered(
        contracts.withColumn("signing_year", key_year("signing_date_sk")),
        "signing_year",
    )
    options = CLUSTERED_PARQUET_OPTIONS | parquet_options
    return publish(
        {CONTRACTS.name: clustered_df}, location, partitionBy="signing_year", **options
    )


def read_clustered(
    snapshot: Snapshot, signed_between: tuple[int, int] | None = None
) -> DataFrame:
    """Read the contracts, optionally filtered to an inclusive range of date keys with partition pruning by year."""
    contracts = snapshot.table(CONTRACTS.name)
    if signed_between is not None:
        start_key, end_key = map(F.lit, signed_between)
        partition_filter = F.col("signing_year").between(
            key_year(start_key), key_year(end_key)
        )
        contracts = contracts.where(
            partition_filter & F.col("signing_date_sk").between(start_key, end_key)
        )
    return contracts.drop("signing_year")


def _with_z_order(df: DataFrame) -> DataFrame:
    """Add the Z-value ``_z`` by interleaving the bits of each key's quantile bucket, to tolerate id gaps and skew."""
    keys = list(CLUSTER_KEYS)
    num_buckets = 2**_BITS_PER_KEY
    quantiles = df.approxQuantile(
        keys,
        [bucket / num_buckets for bucket in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    splits_per_key = [
        [-math.inf, *sorted(set(cut_points) or {0.0}), math.inf]
        for cut_points in quantiles
    ]
    bucketed_df = Bucketizer(
        splitsArray=splits_per_key,
        inputCols=keys,
        outputCols=[f"_{key}" for key in keys],
    ).transform(df)

    def spread_bits(bucket: int) -> int:
        return sum(
            (bucket >> bit & 1) << bit * len(keys) for bit in range(_BITS_PER_KEY)
        )

    z_value = F.lit(0)
    for key, splits in zip(keys, splits_per_key):
        lookup_sql = ", ".join(
            str(spread_bits(bucket * num_buckets // (len(splits) - 1)))
            for bucket in range(len(splits) - 1)
        )
        z_value = 2 * z_value + F.expr(f"get(array({lookup_sql}), int(_{key}))")
    return bucketed_df.withColumn("_z", z_value)
