"""Product quantization of embeddings to one byte per subvector (Jégou, Douze and Schmid, 2011).

Each vector is scaled, floored to integers and split into equal-length subvectors. Each subvector is encoded as the
index of the nearest centroid in its subspace's codebook, found with `arrivalcast.llm.orchard`. Codebooks are trained on
all vectors. Integer arithmetic makes the codes independent of row order and partitioning. Vectors are never shuffled:
in each iteration, a task emits only one partial sum per codebook element.

Input rows have a ``vec_id`` and an ``embedding`` array. Rows with null or duplicate ids are included. A vector is
invalid, and ignored, if it is null or empty, contains a null or non-finite value, or does not have the most common
length. Vectors are zero-padded to a multiple of the number of subvectors. Values that would overflow the distance
computation are clipped to the largest safe magnitude, which exceeds 300,000 for 64 dimensions at the default scale.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, lit, size, when

from arrivalcast.llm.frames import unique_column_name
from arrivalcast.llm.orchard import NeighbourLists
from arrivalcast.llm.text import to_binary_array, get_bytes_and_offsets
from arrivalcast.llm.vectors import (
    finite_vector,
    vectors_to_matrix,
    most_common_length,
    matrix_to_vectors,
)


class Quantizer(NamedTuple):
    """A product quantizer for vectors of the given ``length``.

    ``codebooks`` is an integer array of shape (subspaces, centroids, subvector dimension), in units of ``1 / scale``.
    """

    codebooks: np.ndarray
    length: int
    scale: float

    def vector(self) -> Column:
        """Return the embedding column, with invalid vectors replaced by null."""
        return when(size("embedding") == self.length, finite_vector())

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split non-null ``vectors`` into fixed-point subvectors of shape (subspaces, vectors, subvector dimension)."""
        parts, _, subvector_dim = self.codebooks.shape
        max_value = isqrt(2**63 // (16 * parts * subvector_dim + 1))
        clipped = vectors_to_matrix(vectors, self.length).clip(
            -max_value / self.scale, max_value / self.scale
        )
        fixed_point = np.zeros((len(clipped), parts * subvector_dim), np.int64)
        fixed_point[:, : self.length] = np.floor(clipped * self.scale)
        return np.ascontiguousarray(
            fixed_point.reshape(len(fixed_point), parts, subvector_dim).swapaxes(0, 1)
        )


def fit_quantizer(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    iterations: int = 2,
    scale: float = 256,
) -> Quantizer:
    """Train ``parts`` codebooks on all ``vectors`` using k-means.

    Centroids are initialized from the ``entries`` vectors with the smallest ids, or from all vectors if there are
    fewer. Null ids sort last, and ties are broken by vector value. Each iteration assigns every subvector to its
    nearest centroid (lowest index on ties) and updates each centroid to the floored mean of its cluster. Centroids of
    empty clusters are unchanged. Empty input yields empty codebooks, which encode every vector as null.
    """
    if parts < 1 or not 1 <= entries <= 256 or iterations < 0 or scale <= 0:
        raise ValueError(
            "parts and scale must be positive, entries from 1 to 256, and rounds not negative"
        )
    length = most_common_length(vectors, finite_vector(), lit(1))
    quantizer = Quantizer(
        np.empty((parts, 0, -(-length // parts)), np.int64), length, scale
    )
    valid_vectors = vectors.select("vec_id", quantizer.vector().alias("vector")).filter(
        "vector is not null"
    )
    seed_vectors = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()
    )
    quantizer = quantizer._replace(
        codebooks=quantizer.cut(seed_vectors["vector"].combine_chunks())
    )
    for _ in range(iterations):
        quantizer = _update_codebooks(quantizer, valid_vectors.select("vector"))
    return quantizer


def encode_vectors(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Add or replace the ``code`` and ``error`` columns. Both are null for invalid vectors.

    ``code`` holds one byte per subvector: the index of its nearest centroid (lowest index on ties). ``error`` is the
    sum of squared distances to those centroids, in fixed-point units.
    """

    @arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch, _, codes, errors in _assign_codes(quantizer, batches):
            code_bytes = to_binary_array(
                codes.T.astype(np.uint8), np.arange(len(errors) + 1)
            )
            yield _restore_nulls(
                pa.record_batch(
                    {"code": code_bytes, "error": errors}
                ).to_struct_array(),
                batch,
            )

    result_col = unique_column_name(vectors, "encoded")
    encoded = vectors.withColumn(result_col, encode(quantizer.vector()))
    return encoded.withColumns(
        {name: col(result_col)[name] for name in ("code", "error")}
    ).drop(result_col)


def decode_vectors(encoded: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Reconstruct the ``embedding`` column from ``code``, using the midpoint of each quantization interval."""

    @arrow_udf("array<double>")
    def decode(batch: pa.Array) -> pa.Array:
        codes = get_bytes_and_offsets(batch.drop_null())[0].reshape(
            -1, len(quantizer.codebooks)
        )
        fixed_point = np.hstack(
            [
                codebook[indices]
                for codebook, indices in zip(quantizer.codebooks, codes.T)
            ]
        )
        return _restore_nulls(
            matrix_to_vectors(
                (fixed_point[:, : quantizer.length] + 0.5) / quantizer.scale
            ),
            batch,
        )

    return encoded.withColumn("embedding", decode("code"))


def _assign_codes(
    quantizer: Quantizer, batches: Iterator[pa.Array]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch with its subvectors, nearest centroid indices by subspace and vector, and per-vector errors."""
    neighbour_lists = [
        NeighbourLists(codebook) for codebook in quantizer.codebooks if len(codebook)
    ]
    for vectors in batches:
        subvectors = quantizer.cut(vectors)
        codes, errors = np.zeros((2, *subvectors.shape[:2]), np.int64)
        for subspace, search_index in enumerate(neighbour_lists):
            codes[subspace], errors[subspace], _ = search_index.search(
                subvectors[subspace]
            )
        yield vectors, subvectors, codes, errors.sum(axis=0)


def _update_codebooks(quantizer: Quantizer, valid_vectors: DataFrame) -> Quantizer:
    """Run one k-means iteration. For each centroid, tasks accumulate per-dimension sums followed by a count."""
    parts, entries, subvector_dim = quantizer.codebooks.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((parts, entries, subvector_dim + 1), np.int64)
        for _, subvectors, codes, _ in _assign_codes(
            quantizer, (batch["vector"] for batch in batches)
        ):
            np.add.at(
                partial_sums,
                (np.arange(parts)[:, None], codes),
                np.insert(subvectors, subvector_dim, 1, axis=2),
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sums),
                "total": partial_sums[partial_sums != 0],
            }
        )

    aggregated = (
        valid_vectors.mapInArrow(compute_partial_sums, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    totals.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return quantizer._replace(
        codebooks=np.where(
            counts > 0, sums // np.maximum(counts, 1), quantizer.codebooks
        )
    )


def _restore_nulls(values: pa.Array, original: pa.Array) -> pa.Array:
    """Reinsert the nulls of ``original`` into ``values``, which has one element per non-null input."""
    is_valid = original.is_valid().to_numpy(zero_copy_only=False)
    return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
