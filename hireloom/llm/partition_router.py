"""Learn a partitioning of the vector space from a sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax
classifier is then trained to predict a vector's partition, which generalizes to the whole space.
"""

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 15
_BLOCK_ROWS = 512
_SMOOTHING_STEPS = 40
_SWAP_ROUNDS = 10
_TRAINING_STEPS = 60


@dataclass(frozen=True)
class Router:
    """A linear partition classifier; ``probes`` is how many partitions a query should search."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int = 1

    def ranked(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` partitions for each unit vector, most probable first."""
        logits = unit_vectors @ self.weights + self.bias
        if k == 1:
            return logits.argmax(axis=1)[:, None]
        return np.argsort(-logits, axis=1, kind="stable")[:, :k]


def build_knn_graph(
    unit_vectors: np.ndarray, k: int, n_rows: int | None = None
) -> np.ndarray:
    """Return the indices of the ``k`` nearest other vectors for each of the first ``n_rows``."""
    n_rows = n_rows or len(unit_vectors)
    k = min(k, len(unit_vectors) - 1)
    blocks = []
    for start in range(0, n_rows, _BLOCK_ROWS):
        distances = (
            -unit_vectors[start : min(start + _BLOCK_ROWS, n_rows)] @ unit_vectors.T
        )
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(blocks)


def _bisect_graph(
    unit_vectors: np.ndarray, edges: np.ndarray, left_size: int
) -> np.ndarray:
    """Bisect the graph with a small edge cut, returning a mask of the ``left_size`` left nodes.

    The projection onto the first principal component is smoothed along the edges to approximate
    the spectral cut. Nodes with more neighbours on the other side are then swapped in pairs.
    """
    n_nodes = len(unit_vectors)

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges.ravel(), values[edges[::-1].ravel()], n_nodes)

    centred = unit_vectors - unit_vectors.mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(_SMOOTHING_STEPS):
        projection = centred @ (projection @ centred)
        projection /= np.linalg.norm(projection) or 1
    degrees = sum_neighbours(np.ones(n_nodes)) + 1
    for _ in range(_SMOOTHING_STEPS):
        projection = (projection + sum_neighbours(projection)) / degrees
        projection -= projection.mean()
    side = np.full(n_nodes, -1.0)
    side[np.argsort(projection, kind="stable")[:left_size]] = 1
    for _ in range(_SWAP_ROUNDS):
        gains = -side * sum_neighbours(side)
        by_gain = np.argsort(-gains, kind="stable")
        left = by_gain[side[by_gain] > 0]
        right = by_gain[side[by_gain] < 0]
        left, right = left[: len(right)], right[: len(left)]
        should_swap = gains[left] + gains[right] > 0
        side[left[should_swap]], side[right[should_swap]] = -1, 1
    return side > 0


def partition_graph(
    unit_vectors: np.ndarray, edges: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Return a partition label for each node, using recursive bisection.

    ``edges`` has shape (2, n). Partition sizes differ by about one.
    """
    labels = np.zeros(len(unit_vectors), int)
    if n_partitions > 1:
        half = n_partitions // 2
        is_left = _bisect_graph(
            unit_vectors, edges, len(unit_vectors) * half // n_partitions
        )
        for mask, offset, count in (
            (is_left, 0, half),
            (~is_left, half, n_partitions - half),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = offset + partition_graph(
                unit_vectors[mask], subgraph_edges, count
            )
    return labels


def _fit_softmax(unit_vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Fit softmax regression to ``targets`` with Adam, on centred and uniformly scaled inputs."""
    mean = unit_vectors.mean(axis=0)
    scale = unit_vectors.std(axis=0).mean() + 1e-6
    inputs = np.column_stack(
        [(unit_vectors - mean) / scale, np.ones(len(unit_vectors))]
    ).astype(np.float32)
    weights, moment1, moment2 = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    learning_rate = 0.5 / inputs.shape[1] ** 0.5
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            / len(inputs)
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            learning_rate
            * moment1
            / (1 - 0.8**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    raw_weights = weights[:-1].astype(float) / scale
    return Router(raw_weights, weights[-1] - mean @ raw_weights)


def fit_router(
    sample: np.ndarray, partitions: int, neighbours: int, recall: float
) -> Router:
    """Fit a router on distinct unit vectors in random order.

    The first fifth is held out for validation. ``probes`` is the minimum number of partitions at
    which these vectors reach the target ``recall`` of their true ``neighbours`` within the sample.
    """
    n_held_out = len(sample) // 5
    partitions = min(partitions, (len(sample) - n_held_out) // GRAPH_NEIGHBOURS)
    if partitions < 2:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    sample = sample.astype(np.float32)
    train_vectors = sample[n_held_out:]
    graph = build_knn_graph(train_vectors, GRAPH_NEIGHBOURS)
    nodes = np.arange(len(train_vectors))
    edges = np.stack([np.repeat(nodes, graph.shape[1]), graph.ravel()])
    labels = partition_graph(train_vectors, edges, partitions)

    # Use each neighbourhood's partition distribution as a soft label, since those are the
    # partitions that a nearby query should probe.
    neighbour_labels = labels[np.column_stack([nodes, graph])]
    targets = np.zeros((len(train_vectors), partitions), np.float32)
    np.add.at(
        targets, (nodes[:, None], neighbour_labels), 1 / neighbour_labels.shape[1]
    )
    router = _fit_softmax(train_vectors, targets)

    assignments = router.ranked(sample, 1)[:, 0]
    partition_ranks = np.argsort(router.ranked(sample[:n_held_out], partitions), axis=1)
    true_neighbours = build_knn_graph(sample, neighbours, n_held_out)
    probe_ranks = np.take_along_axis(
        partition_ranks, assignments[true_neighbours], axis=1
    )
    probes = int(np.quantile(probe_ranks, recall, method="higher")) + 1
    return Router(router.weights, router.bias, probes)
