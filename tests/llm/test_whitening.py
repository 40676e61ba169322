import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from arrivalcast.llm import queries
from arrivalcast.llm.whitening import apply_whitening, fit_whitening, whiten
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    documents,
)
from tests.support import assert_same_rows, collect_rows


def whiten_with_svd(
    train: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened ``vectors`` and explained variance ratios via SVD of all of ``train`` (no covariance matrix)."""
    _, sigma, axes = np.linalg.svd(train - train.mean(axis=0), full_matrices=False)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    return (vectors - train.mean(axis=0)) @ axes.T / sigma * len(
        train
    ) ** 0.5, sigma**2 / (sigma**2).sum()


def generate_correlated_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(num_rows)
    return rng.normal(size=(num_rows, 3)) @ rng.normal(size=(3, 3))


@pytest.mark.parametrize("weights", ["copies", "one"])
def test_whiten_handles_duplicates_large_offset_and_invalid_rows(spark, weights):
    distinct = 1e7 + generate_correlated_vectors(60)
    matrix = distinct[[*range(60), *[0] * 30, 1, 1, 2, 3]]
    ids = [*range(91), 90, None, 0]
    invalid = list(enumerate([*INVALID_VECTORS, [1.0, 2.0], [1e200, 0.0, 0.0]], 100))
    vectors = documents(spark, [*zip(ids, matrix.tolist()), *invalid], VECTOR_SCHEMA)
    result, model, error = whiten(
        vectors.withColumns({"digest": lit(1), "whitened": lit("old")}), 2, weights
    )

    expected, explained = whiten_with_svd(
        matrix if weights == "copies" else distinct, matrix
    )
    assert result.columns == [
        "vec_id",
        "embedding",
        *CONFLICTING_COLUMNS,
        "digest",
        "whitened",
    ]
    assert_same_rows(
        result.selectExpr(
            "vec_id", "array_size(whitened)", "whitened[0]", "whitened[1]"
        ),
        [
            *((n, 2, *row[:2]) for n, row in zip(ids, expected.tolist())),
            *((n, None, None, None) for n, _ in invalid),
        ],
        tolerance=1e-7,
    )
    assert model.moments.weight == (94 if weights == "copies" else 60)
    assert np.allclose(model.explained, explained[:2], rtol=1e-10) and error < 1e-10


def test_fitted_model_whitens_new_rows_without_partition_skew_from_duplicates(spark):
    session = spark.newSession()
    train = generate_correlated_vectors(40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    model = fit_whitening(documents(session, enumerate(train.tolist()), VECTOR_SCHEMA))

    x0 = (
        when(col("id") % 4 == 0, 0.0)
        .when(col("id") % 4 == 1, -0.0)
        .otherwise(col("id"))
    )
    new_df = session.range(4000).select(
        col("id").alias("vec_id"), array(x0, lit(1), lit(2)).alias("embedding")
    )
    result = apply_whitening(new_df, model).select(
        "embedding", "whitened", spark_partition_id()
    )
    embeddings, whitened, partition_ids = zip(*collect_rows(result))
    assert np.allclose(whitened, whiten_with_svd(train, np.array(embeddings))[0])
    assert len(partition_ids) == 4000 and np.bincount(partition_ids).max() < 2000


def test_whitens_tied_variances_and_drops_zero_variance_components(spark):
    corners = [[x, y, 0.1, x] for x in (-1.0, 1.0) for y in (-(2**0.5), 2**0.5)]
    result, model, error = whiten(documents(spark, enumerate(corners), VECTOR_SCHEMA))
    whitened = np.array([row.whitened for row in result.collect()])
    assert (
        np.allclose(model.variances, [2, 2])
        and np.allclose(whitened.T @ whitened / 4, np.eye(2))
        and error < 1e-12
    )


@pytest.mark.parametrize("count", [0, 7], ids=["no rows", "equal rows"])
def test_zero_variance_input_has_no_components(spark, count):
    result, model, error = whiten(
        documents(spark, [(n, [0.1, 0.7]) for n in range(count)], VECTOR_SCHEMA)
    )
    assert (len(model.axes), error) == (0, 0)
    assert collect_rows(result.select("whitened")) == [([],)] * count


def test_query_matches_svd_of_full_sample(spark, sample_dir):
    ids, vectors = zip(
        *sorted(
            collect_rows(
                queries.read_table(spark, sample_dir, "embeddings").drop("label")
            )
        )
    )
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    whitened, explained = whiten_with_svd(quantized, quantized)
    deviations = (
        ((len(ids) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    expected = [
        (
            vec_id,
            component + 1,
            len(ids),
            deviation,
            float(row[component]),
            float(explained[component]),
            0.0,
        )
        for vec_id, deviation, row in zip(ids, deviations, whitened)
        for component in range(32)
    ]
    assert_same_rows(queries.whitened_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize("vectors", [[], [[0.0], [3e38], None]], ids=["empty", "huge"])
def test_query_handles_empty_input_and_int64_overflow(spark, tmp_path, vectors):
    documents(spark, enumerate(vectors), VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = queries.whitened_embeddings(spark, str(tmp_path)).select(
        "vec_id", "deviation", "whitened"
    )
    assert_same_rows(result, [(0, None, -1.0), (1, None, 1.0)] if vectors else [])
