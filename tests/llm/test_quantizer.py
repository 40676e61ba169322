from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from arrivalcast.llm import queries
from arrivalcast.llm.orchard import NeighbourLists
from arrivalcast.llm.quantizer import decode_vectors, encode_vectors, fit_quantizer
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    documents,
)
from tests.support import assert_same_rows, collect_rows


def compute_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def compute_reference_quantization(
    vectors: list, num_subspaces: int, num_centroids: int
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Return the codes, errors and codebooks for vectors sorted by ID, using exhaustive centroid search."""
    codes, errors, codebooks = [], 0, []
    for points in np.hsplit(
        np.floor(256 * np.array(vectors)).astype(np.int64), num_subspaces
    ):
        codebook = points[:num_centroids].copy()
        for _ in range(2):
            nearest = compute_squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = points[nearest == cluster].sum(
                    axis=0
                ) // np.count_nonzero(nearest == cluster)
        codes.append(
            compute_squared_distances(points, codebook).argmin(axis=1).tolist()
        )
        errors += compute_squared_distances(points, codebook).min(axis=1)
        codebooks.append(codebook)
    return [bytes(code) for code in zip(*codes)], errors.tolist(), np.array(codebooks)


def lattice_points(min_points: int) -> st.SearchStrategy:
    """Return a strategy for points on a small integer grid, so that ties and duplicate centroids are common."""
    return arrays(
        np.int64,
        st.tuples(st.integers(min_points, 30), st.just(2)),
        elements=st.integers(-4, 4),
    )


@given(lattice_points(1), lattice_points(0))
@settings(deadline=None)
def test_search_returns_nearest_centroid_and_breaks_ties_by_lowest_index(
    codebook, points
):
    result = NeighbourLists(codebook).search(points)
    distances = compute_squared_distances(points, codebook)
    assert np.array_equal(result.entries, distances.argmin(axis=1))
    assert np.array_equal(result.errors, distances.min(axis=1))


def test_search_includes_tie_at_exactly_twice_the_distance_and_prunes_beyond_it():
    # The search starts at the central centroid, [0], which is the same distance from the point as [2].
    result = NeighbourLists(np.array([[2], [0], [-3]])).search(np.array([[1]]))
    assert [values.tolist() for values in result] == [[0], [1], [2]]


def test_search_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-1000, 1000, (256, 2))
    points = codebook[rng.integers(256, size=20_000)] + rng.integers(
        -20, 20, (20_000, 2)
    )
    result = NeighbourLists(codebook).search(points)
    assert np.array_equal(
        result.entries, compute_squared_distances(points, codebook).argmin(axis=1)
    )
    assert result.measured.mean() < 256 / 8


@pytest.mark.parametrize(
    "entries", [5, 200], ids=["few entries", "more entries than vectors"]
)
def test_codes_match_brute_force_with_edge_case_rows(spark, entries):
    matrix = (np.random.default_rng(1).integers(-9, 9, (90, 3)) / 512).tolist()
    # Listed in codebook seeding order. The first two centroids are identical, so the second is never used.
    valid_rows = [(-7, [-1.0, 0.0, 0.0])] * 2 + [
        (-7, [0.0, 0.0, 0.0]),
        *enumerate(matrix),
        (None, [-2.0, 0.0, 1.0]),
    ]
    invalid_rows = list(enumerate([*INVALID_VECTORS, [1.0, 2.0]], -100))
    vectors_df = documents(
        spark, [*invalid_rows, *valid_rows[::-1]], VECTOR_SCHEMA
    ).withColumn("encoded", lit(1))
    codes, errors, codebooks = compute_reference_quantization(
        [[*vector, 0.0] for _, vector in valid_rows], 2, entries
    )

    quantizer = fit_quantizer(vectors_df, parts=2, entries=entries)
    encoded_df = encode_vectors(vectors_df.withColumn("code", lit("old")), quantizer)
    assert np.array_equal(quantizer.codebooks, codebooks)
    assert encoded_df.columns == [
        "vec_id",
        "embedding",
        *CONFLICTING_COLUMNS,
        "encoded",
        "code",
        "error",
    ]
    expected = [
        *zip((n for n, _ in valid_rows), codes, errors),
        *((n, None, None) for n, _ in invalid_rows),
    ]
    assert_same_rows(encoded_df.select("vec_id", "code", "error"), expected)


def test_reconstruction_error_matches_reported_error(spark):
    matrix = np.random.default_rng(2).normal(size=(200, 5))
    vectors_df = documents(
        spark, [*enumerate(matrix.tolist()), (200, None)], VECTOR_SCHEMA
    )
    quantizer = fit_quantizer(vectors_df, parts=3, entries=16)
    decoded_df = decode_vectors(encode_vectors(vectors_df, quantizer), quantizer)
    *rows, null_row = sorted(
        collect_rows(decoded_df.select("vec_id", "embedding", "error"))
    )
    _, reconstructed, errors = map(np.array, zip(*rows))
    assert np.array_equal(
        ((np.floor(256 * reconstructed) - np.floor(256 * matrix)) ** 2).sum(axis=1),
        errors,
    )
    assert null_row == (200, None, None)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    ids, vectors, labels = zip(
        *sorted(collect_rows(queries.read_table(spark, sample_dir, "embeddings")))
    )
    (codes, errors, codebooks), label_errors = (
        compute_reference_quantization(vectors, 16, 64),
        Counter(),
    )
    for label, error in zip(labels, errors):
        label_errors[label] += error
    digest = sha256(
        ",".join(str(value) for value in codebooks.ravel().tolist()).encode()
    ).hexdigest()
    expected = [
        (*row, label_errors[label], digest)
        for *row, label in zip(ids, map(bytes.hex, codes), errors, labels)
    ]
    assert_same_rows(queries.vector_codes(spark, sample_dir), expected)


def test_null_labels_are_grouped_together_and_large_values_do_not_overflow(
    spark, tmp_path
):
    rows = [*((n, [0.0], 1) for n in range(62)), (62, [3e38], 2), (63, [-3e38], 2)]
    rows += [(64, [0.5], None), (65, [-0.5], None)]
    documents(spark, rows, f"{VECTOR_SCHEMA}, label int").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.vector_codes(spark, str(tmp_path)).selectExpr(
        "vec_id", "left(code, 2)", "error", "label_error"
    )
    expected = [
        (62, "3e", 0, 0),
        (63, "3f", 0, 0),
        (64, "00", 128**2, 2 * 128**2),
        (65, "00", 128**2, 2 * 128**2),
    ]
    assert_same_rows(result_df.filter("vec_id >= 62"), expected)


def test_empty_table_produces_no_codes(spark, tmp_path):
    empty_df = documents(spark, [], f"{VECTOR_SCHEMA}, label int")
    empty_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.vector_codes(spark, str(tmp_path)).isEmpty()
    encoded_df = encode_vectors(
        documents(spark, [(1, [1.0])], VECTOR_SCHEMA), fit_quantizer(empty_df)
    )
    assert collect_rows(encoded_df.select("code", "error")) == [(None, None)]
