"""PCA whitening: rotate and scale embeddings so that their coordinates are uncorrelated with unit variance.

Corpora contain many duplicates, so vectors are deduplicated first. All arithmetic runs once per distinct vector,
weighted by its duplicate count or uniformly, and the results are joined back to the input rows. Tasks centre each
block before multiplying, which preserves precision when the mean is much larger than the standard deviation. Only a
d x d matrix is collected to the driver, where d is the embedding dimension.

Input rows have a ``vec_id`` and an ``embedding`` array. Rows with null or duplicate ids are included. A vector is
excluded if it is null or empty, if it contains a null, a NaN or a value too large to square, or if its length differs
from the most common one.
"""

from collections.abc import Callable, Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, size, struct, xxhash64

from arrivalcast.llm.frames import as_table, join_salted, unique_column_name
from arrivalcast.llm.vectors import (
    finite_vector,
    vectors_to_matrix,
    most_common_length,
    matrix_to_vectors,
)

Weights = Literal["copies", "one"]

_MAX_MAGNITUDE = 1e140
# A component is treated as rounding error if its variance is below this fraction of the largest variance, or its
# standard deviation is below this fraction of the mean.
_VARIANCE_TOLERANCE = 1e-11


class Moments(NamedTuple):
    """The total weight, weighted sums and covariance (normalised by the total weight) of a set of vectors."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.weight, 1)


class Whitening(NamedTuple):
    """A fitted whitening model: the training ``moments``, and each component's unit-length axis and variance."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


class WhiteningResult(NamedTuple):
    """The result of `whiten`. ``identity_error`` is the maximum of ``abs(covariance - I)``, measured on the output."""

    rows: DataFrame
    model: Whitening
    identity_error: float


def whiten(
    vectors: DataFrame, components: int | None = None, weights: Weights = "copies"
) -> WhiteningResult:
    """Fit and apply a whitening model, then measure its error. See `fit_whitening` and `apply_whitening`."""
    distinct_df = _deduplicate_vectors(vectors)
    model = _compute_principal_axes(_compute_moments(distinct_df, weights), components)
    whitened_df = _whiten_distinct(distinct_df, model)
    identity_error = np.abs(
        _compute_moments(whitened_df, weights).covariance - np.eye(len(model.axes))
    ).max(initial=0)
    return WhiteningResult(
        _join_whitened(vectors, whitened_df), model, float(identity_error)
    )


def fit_whitening(
    vectors: DataFrame, components: int | None = None, weights: Weights = "copies"
) -> Whitening:
    """Fit the principal axes of ``vectors`` in descending order of variance, each with its largest coordinate positive.

    Zero-variance directions cannot be whitened, so the model may have fewer components than requested, and has none
    if the input is empty or all vectors are identical. Axes with tied variances form an arbitrary orthonormal basis
    of their eigenspace.

    Args:
        components: the maximum number of components to keep.
        weights: ``copies`` weights each vector by its duplicate count. ``one`` counts each distinct vector once, so
            that heavily duplicated vectors do not bias the axes.
    """
    return _compute_principal_axes(
        _compute_moments(_deduplicate_vectors(vectors), weights), components
    )


def apply_whitening(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add or replace the ``whitened`` array column, keeping all rows and columns. It is null for excluded vectors."""
    return _join_whitened(
        vectors, _whiten_distinct(_deduplicate_vectors(vectors), model)
    )


def _vector_digest(vector: Column) -> Column:
    """Hash a vector to a 128-bit join key, so that the join does not need to shuffle the full vector."""
    return struct(
        xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return each distinct ``vector`` with its ``digest`` and ``copies``. Counts are pre-aggregated map-side."""
    counts_df = vectors.groupBy(finite_vector(_MAX_MAGNITUDE).alias("vector")).agg(
        count("*").alias("copies")
    )
    return as_table(
        counts_df.withColumn("digest", _vector_digest(col("vector"))), "vectors"
    ).filter("vector is not null")


def _compute_moments(distinct_df: DataFrame, weights: Weights) -> Moments:
    if weights not in ("copies", "one"):
        raise ValueError("weights must be 'copies' or 'one'")
    dim = most_common_length(distinct_df, col("vector"), col("copies"))
    weight = col("copies") if weights == "copies" else lit(1)
    weighted_df = distinct_df.filter(size("vector") == dim).select(
        "vector", weight.cast("double").alias("weight")
    )

    (totals,) = _distributed_sum(
        weighted_df, dim, (1, dim + 1), lambda block, w: np.append(w @ block, w.sum())
    )
    mean = totals[:-1] / max(totals[-1], 1)

    def compute_scatter_matrix(
        block: np.ndarray, block_weights: np.ndarray
    ) -> np.ndarray:
        centred = block - mean
        return (centred.T * block_weights) @ centred

    covariance = _distributed_sum(
        weighted_df, dim, (dim, dim), compute_scatter_matrix
    ) / max(totals[-1], 1)
    return Moments(int(totals[-1]), totals[:-1], covariance)


def _distributed_sum(
    weighted_df: DataFrame,
    dim: int,
    shape: tuple[int, int],
    block_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``block_fn(vectors, weights)`` over the batches of each partition, then by matrix row across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += block_fn(
                vectors_to_matrix(batch["vector"], dim), batch["weight"].to_numpy()
            )
        if total.any():
            yield pa.record_batch(
                {"row": np.arange(len(total)), "sums": matrix_to_vectors(total)}
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            vectors_to_matrix(batch["sums"], shape[1]).sum(axis=0, keepdims=True)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0]], "sums": matrix_to_vectors(total)})

    schema = "row long, sums array<double>"
    rows = (
        weighted_df.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    total = np.zeros(shape)
    total[rows["row"].to_numpy()] = vectors_to_matrix(
        rows["sums"].combine_chunks(), shape[1]
    )
    return total


def _compute_principal_axes(moments: Moments, components: int | None) -> Whitening:
    if components is not None and components < 1:
        raise ValueError("components must be positive")
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    noise_floor = max(
        _VARIANCE_TOLERANCE * variances.max(initial=0),
        (_VARIANCE_TOLERANCE * np.abs(moments.mean).max(initial=0)) ** 2,
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    axes = eigenvectors.T[top_indices]
    axes[axes.max(axis=1, initial=0) < -axes.min(axis=1, initial=0)] *= -1
    return Whitening(moments, axes, variances[top_indices])


def _whiten_distinct(distinct_df: DataFrame, model: Whitening) -> DataFrame:
    """Whiten the output of `_deduplicate_vectors`, dropping vectors that do not match the model's dimension."""
    mean = model.moments.mean
    projection = model.axes.T / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                0,
                "vector",
                matrix_to_vectors(
                    (vectors_to_matrix(batch["vector"], len(mean)) - mean) @ projection
                ),
            )

    return as_table(
        distinct_df.filter(size("vector") == len(mean)).mapInArrow(
            project, distinct_df.schema
        ),
        "whitened",
    )


def _join_whitened(vectors: DataFrame, whitened_df: DataFrame) -> DataFrame:
    join_key = unique_column_name(vectors, "digest")
    keyed_df = vectors.drop("whitened").withColumn(
        join_key, _vector_digest(col("embedding").cast("array<double>"))
    )
    lookup_df = whitened_df.select(
        col("digest").alias(join_key), col("vector").alias("whitened"), "copies"
    )
    return join_salted(
        keyed_df, lookup_df, join_key, "copies", xxhash64("vec_id"), "left"
    ).drop(join_key)
