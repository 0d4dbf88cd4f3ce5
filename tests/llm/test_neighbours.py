from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from hireloom.llm import queries
from hireloom.llm.partition_router import partition_graph, build_knn_graph
from tests.helpers import to_sorted_tuples


def generate_clustered_vectors(count, seed=1):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    points += 0.2 * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_knn(vectors, k=5):
    """Return the exact k nearest neighbours as (negated cosine, id) for ids divisible by 50."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return {
        query_id: sorted(
            zip(
                -(unit_vectors[ids != query_id] * query_vector).sum(1),
                ids[ids != query_id],
                strict=True,
            )
        )[:k]
        for query_id, query_vector in zip(ids, unit_vectors, strict=True)
        if query_id % 50 == 0
    }


def recall(results, vectors):
    ground_truth = brute_force_knn(vectors)
    retrieved = defaultdict(set)
    for query_id, _, vec_id, score in results:
        a = np.array(vectors[query_id], float)
        b = np.array(vectors[vec_id], float)
        assert score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-14)
        retrieved[query_id].add(vec_id)
    return np.mean(
        [
            neighbour_id in retrieved[query_id]
            for query_id, top_k in ground_truth.items()
            for _, neighbour_id in top_k
        ]
    )


def test_partitions_are_balanced_with_low_edge_cut():
    unit_vectors = generate_clustered_vectors(2_000)
    edges = np.stack(
        [np.repeat(np.arange(2_000), 10), build_knn_graph(unit_vectors, 10).ravel()]
    )
    partition_ids = partition_graph(unit_vectors, edges, 12)
    assert np.ptp(np.bincount(partition_ids, minlength=12)) <= 2
    assert (partition_ids[edges[0]] != partition_ids[edges[1]]).mean() < 0.15


def test_recall_on_shared_embeddings(spark, medium_dir):
    rows = pq.read_table(f"{medium_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    assert (
        recall(to_sorted_tuples(queries.nearest_neighbours(spark, medium_dir)), vectors)
        >= 0.9
    )
