"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are rows with an integer ``vec_id`` and an array ``embedding``. Rows with a null id are ignored, as are vectors
that are null, empty or all zeros, or that contain a null or non-finite value. Only vectors of the same dimension are
compared. Identical rows are deduplicated. Different vectors with the same id are all indexed, and as queries they
share one ranking.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from arrivalcast.llm.frames import as_table
from arrivalcast.llm.hnsw import HnswGraph, build_graph
from arrivalcast.llm.text import lengths_to_offsets
from arrivalcast.operators.partitioning import get_shuffle_partitions, spread
from arrivalcast.storage.scratch import write_table

_INDEX_SCHEMA = "dimensions int, shard int, node int, vec_ids array<long>, vector array<double>, neighbours array<array<int>>"
# Ensures that even a small index is built in parallel.
_MIN_SHARDS = 4
_QUERY_BATCH_SIZE = 1024
# Number of queries per batch that are also searched by brute force, to estimate the graph's recall.
_NUM_PROBES = 64
_MAX_BEAM_DOUBLINGS = 4
# Index memory budget per search task, and the per-node overhead excluding its vector.
_LANE_BYTES, _NODE_BYTES = 128 * 2**20, 160
# Sentinel shard id that sorts queries after all index nodes.
_QUERY_SHARD_ID = 2**31 - 1


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    shard_rows: int = 16_384,
    degree: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Build an index of the vectors and write it to a table at ``path``, or to scratch space.

    Rows are hash-partitioned into shards, so duplicate vectors are spread evenly. Within a shard they share a node.

    Returns:
        One row per node: ``dimensions``, ``shard``, ``node``, the ``vec_ids`` that share its ``vector``, and its
        ``neighbours`` on each of its layers.
    """
    if shard_rows < 1 or degree < 2 or beam < 1:
        raise ValueError("shard_rows and beam must be positive, and degree at least 2")

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, inverse_indices = np.unique(
            _to_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        graph = build_graph(unique_vectors[permutation], degree, beam)
        node_ids = np.argsort(permutation)[inverse_indices]
        node_vec_pairs = np.unique(
            np.column_stack([node_ids, rows["vec_id"].to_numpy()]), axis=0
        )
        neighbours = [
            [layer[node] for layer in graph.layers if node < len(layer)]
            for node in range(len(unique_vectors))
        ]
        return pa.table(
            {
                "dimensions": rows["dimensions"][: len(unique_vectors)],
                "shard": rows["shard"][: len(unique_vectors)],
                "node": np.arange(len(unique_vectors), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(node_vec_pairs[:, 0])),
                    node_vec_pairs[:, 1],
                ),
                "vector": pa.array(list(graph.vectors)),
                "neighbours": pa.array(neighbours, pa.list_(pa.list_(pa.int32()))),
            }
        )

    valid_vectors = _get_valid_vectors(vectors)
    shard_counts = {
        dimensions: max(_MIN_SHARDS, -(-num_rows // shard_rows))
        for dimensions, num_rows in _count_rows_by_dimensions(valid_vectors).items()
    }
    sharded_vectors = spread(
        valid_vectors.withColumn("shard", _hash_partition_id(shard_counts)),
        ["dimensions", "shard"],
    )
    index = sharded_vectors.groupBy("dimensions", "shard").applyInArrow(
        build_shard, _INDEX_SCHEMA
    )
    return write_table(index, path) if path else as_table(index, "graphs")


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 160, recall: float = 0.95
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding vectors with the query's own id.

    The index is shuffled once, into partitions of as many shards as fit in a task's memory budget. The queries are
    replicated to every partition and searched in batches, and each partition emits only the top ``k`` per query.

    Args:
        beam: initial beam width. A wider beam improves recall but takes longer.
        recall: minimum recall for each shard. It is estimated on a sample of every query batch, and the beam width
            doubles until it is met. If the widest beam still falls short, the shard falls back to a brute-force scan.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the exact inner product as ``score``. Ties go to the smaller id.
    """
    if k < 1 or not 0 <= recall <= 1:
        raise ValueError("k must be positive, and recall from 0 to 1")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, dimension_group in groupby(_group_by_shard(batches), itemgetter(0)):
            loaded_shards = []
            for shard_id, shard_group in groupby(dimension_group, itemgetter(1)):
                shard_batches = map(itemgetter(2), shard_group)
                if shard_id != _QUERY_SHARD_ID:
                    loaded_shards.append(
                        _Shard(
                            pa.Table.from_batches(list(shard_batches)),
                            k + 1,
                            beam,
                            recall,
                        )
                    )
                    continue
                for query_batch in shard_batches:
                    for start in range(0, len(query_batch), _QUERY_BATCH_SIZE):
                        yield _search_shards(
                            loaded_shards,
                            query_batch.slice(start, _QUERY_BATCH_SIZE),
                            k,
                        )

    shuffle_partitions = get_shuffle_partitions(index.sparkSession)
    index_stats = index.groupBy("dimensions").agg(F.max("shard") + 1, F.count("*"))
    partition_counts = {
        dimensions: min(
            num_shards,
            max(
                shuffle_partitions,
                -(-num_nodes * (8 * dimensions + _NODE_BYTES) // _LANE_BYTES),
            ),
        )
        for dimensions, num_shards, num_nodes in index_stats.collect()
    }
    valid_queries = _get_valid_vectors(queries).withColumns(
        {"shard": lit(_QUERY_SHARD_ID), "node": F.hash("vec_id", "vector")}
    )
    df = index.withColumn("lane", col("shard") % _parts(partition_counts))
    df = df.unionByName(
        valid_queries.withColumn("lane", _explode_partition_ids(partition_counts)),
        allowMissingColumns=True,
    )
    df = df.repartitionById(max(partition_counts.values(), default=1), "lane")
    sorted_df = df.sortWithinPartitions("dimensions", "shard", "node", "vec_id")
    candidates = sorted_df.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _Shard:
    """A graph loaded in a search task. Tracks the beam width needed to meet ``recall`` for the ``top_k`` nodes."""

    def __init__(self, nodes: pa.Table, top_k: int, beam: int, recall: float):
        self._graph = _graph(nodes)
        self._vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, top_k)
        self._count = min(top_k, len(nodes))
        self._beams = [
            max(beam, top_k) << doublings
            for doublings in range(_MAX_BEAM_DOUBLINGS + 1)
        ]
        self._recall = recall

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, vector ids and scores for the top nodes. Sums in a fixed order so equal vectors tie."""
        nodes = self._candidates(queries)
        scores = np.zeros(nodes.shape)
        for node_components, query_components in zip(self._graph.vectors.T, queries.T):
            scores += node_components.take(nodes) * query_components[:, None]
        min_vec_ids = pc.list_element(self._vec_ids, 0).to_numpy()
        top_indices = np.lexsort([min_vec_ids[nodes], -scores, nodes < 0])[
            :, : self._count
        ]
        nodes = np.take_along_axis(nodes, top_indices, axis=1)
        scores = np.take_along_axis(scores, top_indices, axis=1)
        vec_id_lists = self._vec_ids.take(nodes[nodes >= 0])
        parent_indices = vec_id_lists.value_parent_indices().to_numpy()
        return (
            np.nonzero(nodes >= 0)[0][parent_indices],
            vec_id_lists.flatten().to_numpy(),
            scores[nodes >= 0][parent_indices],
        )

    def _candidates(self, queries: np.ndarray) -> np.ndarray:
        exact_scores = queries[:_NUM_PROBES] @ self._graph.vectors.T
        is_true_neighbour = (
            exact_scores
            >= np.partition(exact_scores, -self._count, axis=1)[:, -self._count, None]
        )
        while self._beams:
            nodes = self._graph.search(queries, self._beams[0])
            hits = np.take_along_axis(
                is_true_neighbour, nodes[:_NUM_PROBES], axis=1
            ) & (nodes[:_NUM_PROBES] >= 0)
            if (
                np.minimum(hits.sum(axis=1), self._count).mean()
                >= self._recall * self._count
            ):
                return nodes
            del self._beams[0]
        query_batches = np.array_split(queries, -(-len(queries) // _NUM_PROBES))
        return np.vstack(
            [
                np.argsort(-batch @ self._graph.vectors.T)[:, : 2 * self._count].copy()
                for batch in query_batches
            ]
        )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return df.distinct().withColumn("dimensions", size("vector"))


def _count_rows_by_dimensions(valid_vectors: DataFrame) -> dict[int, int]:
    return dict(valid_vectors.groupBy("dimensions").count().collect())


def _parts(partition_counts: Mapping[int, int]) -> Column:
    cases = (
        when(col("dimensions") == dimensions, count)
        for dimensions, count in partition_counts.items()
    )
    return coalesce(*cases, lit(None).cast("int"))


def _hash_partition_id(partition_counts: Mapping[int, int]) -> Column:
    return pmod(xxhash64("vec_id", "vector"), _parts(partition_counts)).cast("int")


def _explode_partition_ids(partition_counts: Mapping[int, int]) -> Column:
    return explode(sequence(lit(0), _parts(partition_counts) - 1))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _graph(nodes: pa.Table) -> HnswGraph:
    layer_counts = pc.list_value_length(nodes["neighbours"]).to_numpy()
    neighbours_by_level = (
        nodes["neighbours"][: np.count_nonzero(layer_counts > level)]
        for level in range(layer_counts[0])
    )
    layers = [
        _to_matrix(pc.list_element(lists, level))
        for level, lists in enumerate(neighbours_by_level)
    ]
    return HnswGraph(_to_matrix(nodes["vector"]), layers)


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield ``(dimensions, shard, rows)`` for each contiguous slice of a batch that shares those two keys."""
    for batch in batches:
        keys = np.column_stack([batch["dimensions"], batch["shard"]])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in pairwise([*starts, len(batch)]):
            yield *keys[start], batch.slice(start, end - start)


def _search_shards(
    shards: Sequence[_Shard], query_batch: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Search ``shards`` sequentially, maintaining a running top ``k`` for each query."""
    queries = _to_matrix(pa.chunked_array([query_batch["vector"]]))
    query_ids = query_batch["vec_id"].to_numpy()
    top_results = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for shard in shards:
        query_indices, vec_ids, scores = map(
            np.concatenate, zip(top_results, shard.nearest(queries))
        )
        order = np.lexsort([vec_ids, -scores, query_indices])
        order = order[vec_ids[order] != query_ids[query_indices[order]]]
        top_indices = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < k
        ]
        top_results = (
            query_indices[top_indices],
            vec_ids[top_indices],
            scores[top_indices],
        )
    return pa.record_batch(
        {
            "query_id": query_ids[top_results[0]],
            "vec_id": top_results[1],
            "score": top_results[2],
        }
    )
