"""Approximate nearest-neighbour search by cosine similarity, over learned partitions.

Each vector is assigned to its most probable partition. A query probes its several most probable
partitions and is scored exactly against their vectors, then the top results are merged.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.llm.batches import map_column
from hireloom.llm.partition_router import Router, fit_router
from hireloom.llm.tables import deduplicate_by_id
from hireloom.support.scratch import materialize

# Approximate maximum number of vectors, and of queries, compared in one task.
BLOCK_VECTORS = 10_000
_QUERY_BATCH_SIZE = 256
# Upper bound on the floating-point error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id", "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").alias("embedding"),
        )
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    The scaling prevents overflow and underflow when computing norms.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_per_group(groups: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indices of each group from ``order``, which must sort by group."""
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def _rerank(queries: pa.Table, vectors: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return the ``k`` nearest neighbours within a block of vectors for each query in a block."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(vectors):
        ids = vectors["vec_id"].to_numpy()
        matrix = _to_scaled_matrix(vectors["embedding"], dimension)
        # Duplicate vectors tie, so keep only the first k + 1; one of them may be the query itself.
        _, group_ids = np.unique(
            matrix.view(f"V{8 * dimension}").ravel(), return_inverse=True
        )
        candidates = _top_k_per_group(group_ids, np.lexsort((ids, group_ids)), k + 1)
        ids, matrix = ids[candidates], matrix[candidates]
        unit_vectors = _l2_normalize(matrix)
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            query_ids = batch["vec_id"].to_numpy()
            query_matrix = _to_scaled_matrix(batch["embedding"], dimension)
            approx_scores = _l2_normalize(query_matrix) @ unit_vectors.T
            approx_scores[query_ids[:, None] == ids] = -np.inf
            cutoff = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
                :, [-min(k, len(ids))]
            ]
            query_idx, vector_idx = np.nonzero(
                approx_scores > cutoff - _ROUNDING_TOLERANCE
            )
            # Rescore each pair separately so that rounding does not depend on the block shape.
            left = query_matrix[query_idx]
            right = matrix[vector_idx]
            norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            scores = (left * right).sum(axis=1) / norm_products
            top_k = _top_k_per_group(
                query_idx, np.lexsort((ids[vector_idx], -scores, query_idx)), k
            )
            results.append(
                (query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k])
            )
    columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _route_vectors(
    vectors: DataFrame, dimension: int, route: Callable[[np.ndarray], list]
) -> DataFrame:
    """Filter to vectors of the given dimension and add the ``partitions`` chosen by ``route``."""
    partitions = map_column(
        F.col("embedding"),
        lambda batch: route(_l2_normalize(_to_scaled_matrix(batch, dimension))),
        "array<long>",
    )
    return vectors.filter(F.size("embedding") == dimension).withColumn(
        "partitions", partitions
    )


def _explode_partitions(
    routed: DataFrame, n_partitions: int
) -> tuple[DataFrame, np.ndarray]:
    """Return one row per routed vector and ``partition``, and the row count of each partition."""
    exploded = routed.select(
        "vec_id", "embedding", F.explode("partitions").alias("partition")
    )
    sizes = dict(exploded.groupBy("partition").count().collect())
    return exploded, np.array(
        [sizes.get(partition_id, 0) for partition_id in range(n_partitions)]
    )


def _block_count(sizes: np.ndarray) -> Column:
    """Return the number of blocks that a row's ``partition`` is split into."""
    block_size = min(BLOCK_VECTORS, 2 * sizes.sum() // len(sizes) + 1)
    return F.lit(sizes // block_size + 1)[F.col("partition").cast("int")]


@dataclass(frozen=True)
class PartitionIndex:
    """A router and the materialized ``vectors`` that it has assigned to partitions.

    Input tables have ``vec_id`` and ``embedding`` columns. Rows are ignored if the id or the vector
    is null, or the vector is empty, zero, not of the most common dimension, or has a null or
    non-finite component. Rows that share an id are deduplicated, keeping the vector that sorts
    last. A search returns no rows if there are no vectors or no queries.
    """

    router: Router
    vectors: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        partitions: int = 128,
        sample_size: int = 10_000,
        recall: float = 0.98,
        neighbours: int = 5,
        seed: int = 0,
    ) -> "PartitionIndex":
        """Fit the router on at most ``sample_size`` vectors, then index every vector.

        Queries will probe enough partitions to reach the target ``recall`` of their nearest
        ``neighbours``, as measured on held-out sample vectors. Allow about 50 or more sample
        vectors per partition; ``partitions`` is reduced if the sample is too small.
        """
        if partitions < 1 or sample_size < 1 or not 0 < recall <= 1:
            raise ValueError(
                "partitions and sample_size must be positive, recall within (0, 1]"
            )
        vectors = _filter_valid_vectors(vectors)
        dimension = (
            vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1
        )
        eligible = vectors.filter(F.size("embedding") == dimension)
        # Downsample first so that the many tasks of a large table don't each send a full sample.
        sample_key = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 53)) / (
            1 << 53
        )
        downsampled = eligible.filter(
            sample_key < 2 * sample_size / max(eligible.count(), 1)
        )
        sample = (
            downsampled.orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()["embedding"]
        )
        unit_vectors = _l2_normalize(_to_scaled_matrix(sample, dimension))
        distinct_idx = np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
        router = fit_router(unit_vectors[distinct_idx], partitions, neighbours, recall)
        indexed = _route_vectors(
            vectors, dimension, lambda batch: list(router.ranked(batch, 1))
        )
        return cls(router, materialize(indexed))

    def search(
        self, queries: DataFrame, k: int = 5, probes: int | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` of each query's top ``k``.

        A query never matches the vector with its own id, and ties go to the smaller ``vec_id``.
        The search is exact when ``probes`` equals the number of partitions. A query probes extra
        partitions if the first ones hold too few vectors. Large partitions and their queries are
        split into blocks.
        """
        if k < 1 or (probes is not None and probes < 1):
            raise ValueError("k and probes must be positive")
        router = self.router
        dimension, n_partitions = router.weights.shape
        indexed, sizes = _explode_partitions(self.vectors, n_partitions)

        def route(unit_vectors: np.ndarray) -> list:
            ranked = router.ranked(unit_vectors, n_partitions)
            min_probes = (sizes[ranked].cumsum(axis=1) <= k).sum(axis=1) + 1
            probe_counts = np.maximum(min_probes, probes or router.probes)
            return [
                order[:count] for order, count in zip(ranked, probe_counts, strict=True)
            ]

        routed = materialize(
            _route_vectors(_filter_valid_vectors(queries), dimension, route)
        )
        query_probes, query_counts = _explode_partitions(routed, n_partitions)

        def hash_to_block(n_blocks: Column) -> Column:
            return F.pmod(F.xxhash64("vec_id"), n_blocks)

        def explode_blocks(n_blocks: Column) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))

        def group_by_tile(df: DataFrame, query_block: Column, vector_block: Column):
            tiled = df.select(
                "*", query_block.alias("row"), vector_block.alias("column")
            )
            return tiled.groupBy("partition", "row", "column")

        query_blocks = _block_count(query_counts)
        vector_blocks = _block_count(sizes)
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            group_by_tile(
                query_probes, hash_to_block(query_blocks), explode_blocks(vector_blocks)
            )
            .cogroup(
                group_by_tile(
                    indexed, explode_blocks(query_blocks), hash_to_block(vector_blocks)
                )
            )
            .applyInArrow(
                lambda tile_queries, tile_vectors: _rerank(
                    tile_queries, tile_vectors, dimension, k
                ),
                "query_id long, vec_id long, score double",
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )
