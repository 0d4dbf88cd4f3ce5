"""L2-regularized logistic regression on sparse, unscaled features.

Spark's built-in solver shuffles a dense copy of the model from every partition on every iteration,
a cost that grows with row count times vocabulary size. This solver caches the rows in blocks. Each
task returns a partial gradient for only the features it has seen, and L-BFGS runs on their sum.
"""

import logging
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hireloom.support.sparse import SparseRows, send_with_tasks

send_with_tasks(__name__)

log = logging.getLogger(__name__)

MAX_ITERATIONS = 2000
TOLERANCE = 1e-7

# Above this many partitions, partial aggregates are merged on the executors before collection.
MAX_PARTIAL_AGGREGATES = 32

_BLOCK_ROWS = 1_000
_LBFGS_HISTORY_SIZE = 10
# Approximate loss curvature of a fitted row. Only scales the steps; the optimum is unaffected.
_CURVATURE = 0.02

# Overall totals, feature indices, and a matrix of sums with one column per listed feature.
PartialAggregate = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Block:
    """A block of labeled rows whose column indices refer to the block-local ``features`` array."""

    labels: np.ndarray
    weights: np.ndarray
    features: np.ndarray
    rows: SparseRows


def class_coefficients(model: LogisticRegressionModel) -> np.ndarray:
    """Return one row of coefficients per class; a binary model's two rows have opposite signs."""
    matrix = model.coefficientMatrix.toArray()
    return np.vstack([-matrix, matrix]) if model.numClasses == 2 else matrix


def _to_block_rdd(df: DataFrame) -> RDD:
    dtypes = {
        "labels": "i4",
        "weights": "f8",
        "sizes": "i4",
        "indices": "i4",
        "values": "f8",
    }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                labels, weights, indices, values = batch.slice(
                    start, _BLOCK_ROWS
                ).columns
                sizes = indices.value_lengths()
                arrays = (labels, weights, sizes, indices.flatten(), values.flatten())
                yield pa.record_batch(
                    [[arr.to_numpy().tobytes()] for arr in arrays], list(dtypes)
                )

    def unpack(packed: Row) -> _Block:
        labels, weights, sizes, indices, values = map(
            np.frombuffer, packed, dtypes.values()
        )
        features, columns = np.unique(indices, return_inverse=True)
        columns = columns.astype(np.min_scalar_type(len(features)))
        return _Block(
            labels, weights, features, SparseRows(sizes, columns, values, len(features))
        )

    vector = F.unwrap_udt("features")
    flat_df = df.select(
        F.col("label").cast("int"), "weight", vector["indices"], vector["values"]
    )
    schema = ", ".join(f"{name} binary" for name in dtypes)
    packed = flat_df.toDF("label", "weight", "indices", "values").mapInArrow(
        pack, schema
    )
    return packed.rdd.map(unpack)


def _merge_partials(
    partials: Iterable[PartialAggregate], shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    totals, sums = 0.0, np.zeros(shape)
    for subtotals, features, partial_sums in partials:
        totals = totals + subtotals
        for row, partial_row in zip(sums, partial_sums, strict=True):
            row[features] += partial_row
    return totals, sums


def _aggregate_blocks(
    blocks: RDD, map_block: Callable[[_Block], PartialAggregate], shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``map_block`` to every block and return the combined totals and per-feature sums."""

    def combine(partials: Iterable[PartialAggregate]) -> Iterator[PartialAggregate]:
        totals, sums = _merge_partials(partials, shape)
        nonzero = np.flatnonzero(sums.any(axis=0)).astype(np.int32)
        yield totals, nonzero, sums[:, nonzero]

    partials = blocks.map(map_block).mapPartitions(combine)
    if blocks.getNumPartitions() > MAX_PARTIAL_AGGREGATES:
        keyed = partials.mapPartitionsWithIndex(
            lambda index, items: ((index, x) for x in items)
        )
        partials = (
            keyed.partitionBy(MAX_PARTIAL_AGGREGATES, int)
            .values()
            .mapPartitions(combine)
        )
    return _merge_partials(partials.collect(), shape)


def _moments(block: _Block) -> PartialAggregate:
    """Return a block's total weight and the weighted sums of its features and their squares."""
    powers = (block.rows, replace(block.rows, values=block.rows.values**2))
    sums = np.vstack([rows.column_sums(block.weights[None]) for rows in powers])
    return block.weights.sum(), block.features, sums


def _log_loss(
    block: _Block,
    contrasts: np.ndarray,
    coefficients: np.ndarray,
    intercepts: np.ndarray,
) -> PartialAggregate:
    """Return a block's log loss, followed by its intercept and coefficient gradients."""
    scores = (
        block.rows.row_sums(coefficients.take(block.features, axis=1))
        + intercepts[:, None]
    )
    margins = np.einsum("kc,cr->kr", contrasts, scores)
    margins -= margins.max(axis=0)
    exp_margins = np.exp(margins)
    label_index = (block.labels, np.arange(len(block.labels)))
    loss = (
        block.weights * (np.log(exp_margins.sum(axis=0)) - margins[label_index])
    ).sum()
    errors = exp_margins / exp_margins.sum(axis=0)
    errors[label_index] -= 1
    grads = np.einsum("kc,kr->cr", contrasts, errors * block.weights)
    return (
        np.append(loss, grads.sum(axis=1)),
        block.features,
        block.rows.column_sums(grads),
    )


def _contrast_matrix(num_classes: int) -> np.ndarray:
    """Return the matrix that maps ``num_classes - 1`` scores to per-class margins.

    A binary model has a single log-odds score. With more classes, each feature's optimal
    coefficients sum to zero, so they are fitted in an orthonormal basis of the sum-to-zero
    subspace, which leaves the L2 penalty unchanged.
    """
    if num_classes == 2:
        return np.array([[0.0], [1.0]])
    return np.linalg.qr(np.ones((num_classes, 1)), "complete")[0][:, 1:]


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Avoid BLAS, whose threads would compete with Spark tasks on the same machine.
    return float(np.einsum("ij,ij->", left, right, dtype=float))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion (Nocedal, 1980)."""
    direction = -gradient.astype(np.float32)
    alphas = []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    if history:
        _, grad_diff, curvature = history[-1]
        direction *= curvature / _dot(grad_diff, grad_diff)
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - _dot(grad_diff, direction) / curvature) * step
    return direction


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
    gradient_tol: float,
) -> np.ndarray:
    """Minimize a convex objective with L-BFGS until the gradient norm is within tolerance."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for iteration in range(max_iterations):
        if _dot(gradient, gradient) <= gradient_tol**2:
            log.info("The fit took %d iterations", iteration)
            return params
        step = _lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        # Near the optimum, rounding can mask a loss decrease, so also check the gradient.
        while (
            new_loss > loss + 1e-4 * _dot(gradient, step)
            and _dot(new_gradient, step) > 0
        ):
            step /= 4
            new_loss, new_gradient = objective(params + step)
        grad_diff = (new_gradient - gradient).astype(np.float32)
        if (curvature := _dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    log.warning("The fit was stopped after %d iterations", max_iterations)
    return params


def _solve(
    blocks: RDD,
    num_classes: int,
    num_features: int,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the coefficients and intercept of every class."""
    contrasts = _contrast_matrix(num_classes)
    shape = (num_classes - 1, num_features)
    total_weight, (sums, squares) = _aggregate_blocks(
        blocks, _moments, (2, num_features)
    )
    # Precondition: center and scale the features so the curvature is similar along each one.
    means = sums / total_weight
    scales = (
        np.append(1 + _CURVATURE * (squares - sums * means), _CURVATURE * total_weight)
        ** -0.5
    )

    def unscale_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        coefficients = params[:, :-1] * scales[:-1]
        return coefficients, params[:, -1] * scales[-1] - (coefficients * means).sum(
            axis=1
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients, intercepts = unscale_params(params)
        broadcast_model = blocks.context.broadcast((coefficients, intercepts))
        try:
            totals, grads = _aggregate_blocks(
                blocks,
                lambda block: _log_loss(block, contrasts, *broadcast_model.value),
                shape,
            )
        finally:
            broadcast_model.destroy()
        grads += coefficients - totals[1:, None] * means
        penalty = _dot(coefficients, coefficients) / 2
        return totals[0] + penalty, np.column_stack([grads, totals[1:]]) * scales

    initial_params = np.zeros((num_classes - 1, num_features + 1))
    solution = _minimize(
        objective, initial_params, max_iterations, tolerance * total_weight
    )
    coefficients, intercepts = unscale_params(solution)
    return contrasts @ coefficients, contrasts @ intercepts


def fit_logistic_regression(
    df: DataFrame,
    num_classes: int,
    num_features: int,
    total_weight: float,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> LogisticRegressionModel:
    """Fit a model that minimizes the weighted log loss plus half the squared coefficient norm.

    ``df`` is read once and must have sparse ``features`` of size ``num_features``, a ``weight``
    and a ``label`` indexed consecutively from 0. ``tolerance`` bounds the gradient of the mean
    loss. Spark also defines its objective on the mean loss, so the returned model's ``regParam``
    is ``1 / total_weight``.
    """
    blocks = _to_block_rdd(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        coefficients, intercepts = _solve(
            blocks, num_classes, num_features, max_iterations, tolerance
        )
    finally:
        blocks.unpersist()
    if num_classes == 2:
        coefficients = coefficients[1:]
        intercepts = intercepts[1:]
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        LogisticRegression().uid,
        DenseMatrix(*coefficients.shape, coefficients.ravel(), isTransposed=True),
        DenseVector(intercepts),
        num_classes,
        num_classes != 2,
    )
    model = LogisticRegressionModel(java_model)
    model.set(model.regParam, 1 / total_weight)
    return model
