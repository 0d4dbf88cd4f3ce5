"""Cluster postings that match no title rule, to discover missing role families.

Implements k-means on DataFrames. Vectors stay in their blocks and centroids are stored as one row
per term, so the vocabulary can be any size. Each iteration shuffles only the partial sums per block
and term, and the cluster assignments.
"""

from collections.abc import Collection, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.keys import seeded_draw
from hireloom.functions.roles import OTHER
from hireloom.operators.labeling import SEED
from hireloom.operators.terms import build_tfidf_vectors, with_terms
from hireloom.sources.tables import local_table
from hireloom.support.blocks import Block, TermVectors, sum_by_term
from hireloom.support.scratch import materialize, stores_only_result
from hireloom.support.sparse import send_with_tasks

send_with_tasks(__name__)

# The fit converges when at most this fraction of postings is closer to another cluster's centroid.
REASSIGNMENT_TOLERANCE = 0.03

_INIT_SAMPLES_PER_CLUSTER = 16

_NO_CLUSTER = -1
_ASSIGNMENT_SCHEMA = "nearest array<bigint>, sums array<array<double>>"
_DISTANCE_SCHEMA = (
    f"cluster array<bigint>, distance array<double>, {_ASSIGNMENT_SCHEMA}"
)


def init_cluster_assignments(
    weights: DataFrame, num_clusters: int, seed: int
) -> dict[str, int]:
    """Return initial clusters, keyed by id, for a sample of postings with distinct unit vectors.

    Centroids are selected greedily from the sample, each maximising the total cosine similarity
    between the sampled postings and their nearest centroid.
    """
    # Round to nine decimal places with rint, avoiding the slow decimal conversion in round.
    entry_hash = seeded_draw("start", seed, "term", F.rint(F.col("weight") * 1e9) / 1e9)
    sample_rows = (
        weights.groupBy("job_id")
        .agg(F.bit_xor(entry_hash).alias("draw"))
        .groupBy("draw")
        .agg(F.min("job_id"))
        .orderBy("draw")
        .take(_INIT_SAMPLES_PER_CLUSTER * num_clusters)
    )
    spark = weights.sparkSession
    ids = [job_id for _, job_id in sample_rows]
    sample_index = F.broadcast(
        local_table(spark, enumerate(ids), "number int, job_id string")
    )
    vectors = materialize(
        weights.join(sample_index, "job_id").select("term", "number", "weight")
    )
    similarities = np.zeros((len(ids), len(ids)))
    for row, column, similarity in (
        vectors.join(vectors.toDF("term", "other", "other_weight"), "term")
        .groupBy("number", "other")
        .agg(F.round(F.sum(F.col("weight") * F.col("other_weight")), 9))
        .collect()
    ):
        similarities[row, column] = similarity
    max_similarity = np.full(len(ids), -1.0)
    assignments = np.zeros(len(ids), int)
    for cluster_id in range(min(num_clusters, len(ids))):
        centroid_similarity = similarities[
            np.maximum(similarities, max_similarity).sum(axis=1).argmax()
        ]
        assignments[centroid_similarity > max_similarity] = cluster_id
        max_similarity = np.maximum(centroid_similarity, max_similarity)
    return dict(zip(ids, assignments.tolist(), strict=True))


def _start(
    block: Block, starters: Mapping[str, int], clusters: int
) -> dict[str, np.ndarray]:
    assignments = np.array(
        [starters.get(job_id, _NO_CLUSTER) for job_id in block.ids.to_pylist()]
    )
    membership_mask = assignments == np.arange(clusters)[:, None]
    return {
        "nearest": assignments,
        "sums": block.weights().column_sums(membership_mask),
    }


def _compute_centroid_distances(
    block: Block, sizes: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each posting's ``distance`` to its ``cluster`` centroid and its ``nearest`` cluster.

    The squared distance from a unit vector x to a centroid c is 1 - 2 x.c + c.c, and ``lengths``
    holds the squared norms c.c. The returned ``sums`` add up the vectors nearest to each cluster.
    """
    weights = block.weights()
    assignments = block["nearest"]
    centroids = block["sums"] / np.maximum(sizes, 1)[:, None]
    squared_distances = 1 - 2 * weights.row_sums(centroids) + lengths[:, None]
    squared_distances[sizes == 0] = np.inf
    # Round so that floating-point summation order cannot split equal vectors across clusters.
    nearest = squared_distances.round(9).argmin(axis=0)
    return {
        "cluster": assignments,
        "distance": np.sqrt(
            np.maximum(squared_distances[assignments, np.arange(len(assignments))], 0)
        ),
        "nearest": nearest,
        "sums": weights.column_sums(nearest == np.arange(len(sizes))[:, None]),
    }


def _fit_k_means(vectors: TermVectors, clusters: int, seed: int) -> DataFrame:
    initial_assignments = init_cluster_assignments(vectors.entries(), clusters, seed)
    if not initial_assignments:
        return vectors.postings.limit(0).selectExpr(
            "job_id", "0 AS cluster", "0d AS distance"
        )
    sizes = np.bincount(list(initial_assignments.values()), minlength=clusters)
    result = vectors.run_pass(
        partial(_start, starters=initial_assignments, clusters=clusters),
        _ASSIGNMENT_SCHEMA,
    )
    while True:
        cluster_sums = sum_by_term(result, clusters)
        means = (
            F.col("sums")[i] / max(size, 1) for i, size in enumerate(sizes.tolist())
        )
        squared_norms = np.array(
            cluster_sums.agg(*(F.sum(mean**2) for mean in means)).first()
        )
        inputs = (
            result.select("block", "nearest"),
            vectors.hand_out(result, cluster_sums),
        )
        compute_distances = partial(
            _compute_centroid_distances, sizes=sizes, lengths=squared_norms
        )
        result = vectors.run_pass(compute_distances, _DISTANCE_SCHEMA, *inputs)
        distances_df = result.select(
            F.inline(F.arrays_zip("ids", "cluster", "distance", "nearest"))
        )
        old_clusters, new_clusters, counts = np.array(
            distances_df.groupBy("cluster", "nearest").count().collect()
        ).T
        sizes = np.bincount(new_clusters, counts, clusters)
        if (
            counts[old_clusters != new_clusters].sum()
            <= REASSIGNMENT_TOLERANCE * counts.sum()
            and _NO_CLUSTER not in old_clusters
        ):
            return distances_df.selectExpr(
                "ids AS job_id", "int(cluster) AS cluster", "distance"
            )


@stores_only_result
def cluster_unmatched_postings(
    postings: DataFrame,
    stop_words: Collection[str],
    clusters: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` of each posting with role ``other``.

    Expects materialized staged postings. TF-IDF weights use the vocabulary of all postings. A
    posting without any vocabulary term has a null cluster and distance.
    """
    unmatched_df = postings.filter(F.col("role_family") == OTHER)
    # Unmatched postings are sparse across partitions, so repartition them to fill the blocks.
    terms_df = with_terms(unmatched_df.repartition("job_id"), stop_words)
    with build_tfidf_vectors(
        terms_df, corpus=with_terms(postings, stop_words)
    ).cached() as vectors:
        assignments_df = _fit_k_means(vectors, clusters, seed)
    return unmatched_df.select("job_id", "title").join(assignments_df, "job_id", "left")
