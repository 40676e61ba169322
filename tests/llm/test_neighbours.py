import tracemalloc

import numpy as np
import pytest

from arrivalcast.llm import queries
from arrivalcast.llm.hnsw import build_graph
from arrivalcast.llm.neighbours import build_index, search_index
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_reference_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(
            (-float(np.dot(query, vector)), vec_id) for vec_id, vector in candidates
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


@pytest.mark.parametrize(
    "shape", ["even", "clustered", "unequal lengths", "a third nearly equal"]
)
def test_narrow_beam_achieves_90_percent_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3100, 32))
    if shape == "clustered":
        vectors += 5 * rng.normal(size=(20, 32))[rng.integers(20, size=len(vectors))]
    if shape == "a third nearly equal":
        vectors[::3] = vectors[0] + vectors[::3] / 1000
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "unequal lengths":
        vectors *= rng.lognormal(size=(len(vectors), 1))
    query_vectors = vectors[:100]
    graph = build_graph(vectors[100:], degree=16, beam=64)
    assert [layer.shape for layer in graph.layers] == [(3000, 32), (188, 16), (12, 16)]
    nearest = np.argsort(-query_vectors @ graph.vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(exact, approx)
                for exact, approx in zip(nearest, graph.search(query_vectors, 80))
            ]
        )
        >= 0.9
    )


def test_search_step_does_not_materialize_all_vector_pairs_at_once():
    vectors = np.random.default_rng(3).normal(size=(400, 512))
    graph = build_graph(vectors, degree=16, beam=16)
    tracemalloc.start()
    try:
        graph.search(vectors[:256], 16)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * vectors.nbytes


@pytest.mark.parametrize("nodes", [1, 2, 200])
def test_graph_with_ties_duplicates_and_padding_is_independent_of_gather_size(
    monkeypatch, nodes
):
    vectors = np.random.default_rng(4).integers(-2, 3, size=(nodes, 3)).astype(float)
    results = []
    for gather_size in (1, 100, 2**30):
        monkeypatch.setattr("arrivalcast.llm.hnsw._GATHERED", gather_size)
        graph = build_graph(vectors, degree=4, beam=8)
        results.append(
            [table.tolist() for table in (*graph.layers, graph.search(vectors, 8))]
        )
    assert results[0] == results[1] == results[2]


def test_stored_index_handles_invalid_vectors_ties_and_duplicates(spark, tmp_path):
    rng = np.random.default_rng(1)
    valid_rows = [
        *((n, rng.integers(1, 4, size=3).astype(float).tolist()) for n in range(40)),
        *((n, [3.0, 3.0, 3.0]) for n in range(100, 160)),
        (-5, [-1.0, -1e30, -1.0]),
        (200, [1.0, 2.0]),
        (201, [-2.0, 0.0]),
        (202, [7.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [9.0, None, 9.0],
        [9.0, float("nan"), 9.0],
        [9.0, -float("inf"), 9.0],
    ]
    vectors_df = documents(
        spark,
        [*valid_rows, valid_rows[0], (None, [9.0, 9.0, 9.0]), *enumerate(invalid, 300)],
        SCHEMA,
    )
    # Use more shards than tasks so that some partitions contain two shards.
    build_index(vectors_df, str(tmp_path / "index"), shard_rows=10)
    result_df = search_index(
        spark.read.parquet(str(tmp_path / "index")), vectors_df, k=5
    )
    assert_same_rows(result_df, compute_reference_neighbours(valid_rows, valid_rows, 5))


@pytest.mark.parametrize(
    "degree", [2, 8], ids=["a graph beyond mending", "a beam too narrow"]
)
def test_low_recall_is_detected_and_corrected_with_one_index_shuffle(
    spark, capsys, degree
):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(6000, 128))))
    vectors_df = documents(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in rows], SCHEMA
    )
    index_df = build_index(vectors_df, degree=degree, beam=16)
    queries_df = vectors_df.filter("vec_id < 100")
    expected = {row[::2] for row in compute_reference_neighbours(rows, rows[:100], 5)}
    baseline_df, high_recall_df = (
        search_index(index_df, queries_df, k=5, beam=6, recall=recall)
        for recall in (0, 0.95)
    )
    recalls = [
        len(expected & set(collect_rows(df.select("query_id", "vec_id"))))
        / len(expected)
        for df in (baseline_df, high_recall_df)
    ]
    assert recalls[0] < 0.6 and recalls[1] >= 0.9

    high_recall_df.explain()
    # Only the queries are replicated, not the index.
    assert capsys.readouterr().out.count("Generate explode") == 1


def test_recall_on_sample_data(spark, data_root):
    rows = collect_rows(
        queries.read_table(spark, str(data_root / "sf0.1"), "embeddings").select(
            "vec_id", "embedding"
        )
    )
    rows = [(vec_id, np.array(vector)) for vec_id, vector in rows]
    expected = compute_reference_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    actual = collect_rows(queries.nearest_neighbours(spark, str(data_root / "sf0.1")))
    vectors = dict(rows)
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    assert all(
        abs(score - vectors[query_id] @ vectors[vec_id]) < 1e-14
        for query_id, _, vec_id, score in actual
    )


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = documents(spark, [], SCHEMA)
    vectors_df = documents(spark, [(1, [1.0]), (2, [2.0])], SCHEMA)
    assert search_index(build_index(empty_df), vectors_df, k=3).isEmpty()
    assert search_index(build_index(vectors_df), empty_df, k=3).isEmpty()
