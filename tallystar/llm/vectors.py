"""Prepare vector DataFrames and convert their rows to NumPy matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import is_finite


def prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one row per non-null ``id`` with its ``vector``, which is null unless all components are finite.

    Duplicate ids are resolved by keeping the lexicographically greatest vector.
    """
    all_finite = F.forall(vector_column, lambda component: is_finite(component))
    rows = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.when(all_finite, F.col(vector_column)).alias("vector"),
    )
    return (
        rows.where("id IS NOT NULL").groupBy("id").agg(F.max("vector").alias("vector"))
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width` columns."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
