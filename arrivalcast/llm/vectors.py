"""Embedding helpers for Spark columns and for NumPy matrices within tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, forall, max_by, size, struct, when


def finite_vector(max_abs: float = float("inf")) -> Column:
    """Cast ``embedding`` to doubles. Return null if it is empty or contains a null, NaN or magnitude >= ``max_abs``."""
    vector = col("embedding").cast("array<double>")
    return when(
        (size(vector) > 0) & forall(vector, lambda value: F.abs(value) < max_abs),
        vector,
    )


def most_common_length(df: DataFrame, vector: Column, weight: Column) -> int:
    """Return the weighted mode of the vector lengths, preferring the longest on ties, or 0 if there are no vectors."""
    length_counts = df.groupBy(array_size(vector).alias("length")).agg(
        F.sum(weight).alias("copies")
    )
    return (
        length_counts.agg(
            max_by("length", struct(col("length").isNotNull(), "copies", "length"))
        ).first()[0]
        or 0
    )


def vectors_to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert ``vectors`` to a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
