"""Multinomial logistic regression on hashed categorical features that converges quickly even with large sample weights.

The loss has much higher curvature for frequent classes than for rare ones, and the gap grows with data volume.
Spark ML scales features but not classes, so it needs more and more iterations. This implementation also aggregates
per-class curvature in each pass and uses it to precondition L-BFGS. Training data stays on the executors.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlight.tasks import map_batches, ship_library

_BLOCK_EXAMPLES = 4096
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_STEPS = 3
_SUFFICIENT_DECREASE = 1e-4
_SOLVER_MAX_ITERATIONS = 30
_SOLVER_TOLERANCE = 1e-4
_DAMPING = 0.03


class FitResult(NamedTuple):
    """Result of a fit. ``weights`` has one row per class and one column per bucket, plus a final intercept column."""

    weights: np.ndarray
    iterations: int


class _Sums(NamedTuple):
    """Aggregated loss, gradient and per-class curvature for the ordered ``pairs`` of co-occurring buckets."""

    loss: float
    gradient: np.ndarray
    pairs: np.ndarray
    curvature: np.ndarray

    def plus(self, other: "_Sums") -> "_Sums":
        pairs, pair_indices = np.unique(
            np.concatenate((self.pairs, other.pairs)), return_inverse=True
        )
        curvature = _scatter_add(
            np.hstack((self.curvature, other.curvature)),
            pair_indices[:, None],
            len(pairs),
        )
        return _Sums(
            self.loss + other.loss, self.gradient + other.gradient, pairs, curvature
        )


def fit_softmax(
    train_df: DataFrame,
    width: int,
    prior_weight: float,
    tolerance: float,
    max_iterations: int,
) -> FitResult:
    """Minimise the total log loss plus an L2 penalty of ``prior_weight`` times half the sum of squared coefficients.

    Intercepts are not penalised. Each example needs a fixed-length ``buckets`` array of indices below ``width``, a
    ``label`` and a ``count``. Labels must be consecutive from 0. Fitting stops when the relative decrease in loss is
    within ``tolerance``.
    """
    ship_library(train_df.sparkSession)
    sc = train_df.sparkSession.sparkContext
    _, class_totals, example_counts = np.array(
        sorted(train_df.groupBy("label").agg(F.sum("count"), F.count("*")).collect())
    ).T
    num_partitions = min(
        int(example_counts.sum()) // _BLOCK_EXAMPLES + 1, sc.defaultParallelism
    )
    label_counts_df = (
        train_df.repartition(num_partitions, "buckets")
        .groupBy("buckets")
        .agg(F.collect_list(F.array("label", "count")))
    )
    blocks = label_counts_df.rdd.mapPartitions(
        partial(_iter_blocks, classes=len(class_totals), width=width)
    ).cache()

    def objective(weights: np.ndarray) -> _Sums:
        return blocks.map(lambda block: _block_sums(weights, *block)).treeReduce(
            _Sums.plus
        )

    initial_weights = np.zeros((len(class_totals), width + 1))
    initial_weights[:, width] = np.log(class_totals)
    try:
        return _minimise_lbfgs(
            objective,
            initial_weights,
            np.append(np.full(width, prior_weight), 0.0),
            tolerance,
            max_iterations,
        )
    finally:
        blocks.unpersist()


def predict_class(
    rows: DataFrame, weights: np.ndarray, classes: Sequence[str], column: str
) -> DataFrame:
    """Replace each row's ``buckets`` with the name of its most probable class. Ties go to the lowest class index."""
    schema = (
        rows.drop("buckets").withColumn(column, F.lit("")).schema.toNullable().toDDL()
    )
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(weights)
    return map_batches(
        rows,
        _classify,
        schema,
        weights=broadcast_weights,
        classes=list(classes),
        column=column,
    )


def _classify(
    batches: Iterable[pa.RecordBatch],
    weights: Broadcast,
    classes: list[str],
    column: str,
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        buckets = batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
        predictions = (
            _compute_logits(weights.value, buckets) + weights.value[:, -1:]
        ).argmax(axis=0)
        yield batch.drop_columns(["buckets"]).append_column(
            column, pa.array(classes).take(predictions)
        )


def _iter_blocks(
    rows: Iterator[Row], classes: int, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket indices (including the intercept's) and per-class counts for each block of examples."""
    while block := list(islice(rows, _BLOCK_EXAMPLES)):
        counts = np.zeros((classes, len(block)))
        for index, (_, label_counts) in enumerate(block):
            for label, count in label_counts:
                counts[label, index] += count
        yield np.array([[*buckets, width] for buckets, _ in block]), counts


def _compute_logits(weights: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return sum(weights.take(term, axis=1) for term in buckets.T)


def _scatter_add(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    """For each class, accumulate every example's value at each of its ``indices``."""
    return np.stack(
        [
            np.bincount(indices.ravel(), row.repeat(indices.shape[1]), size)
            for row in values
        ]
    )


def _block_sums(weights: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> _Sums:
    num_features = weights.shape[1]
    scores = _compute_logits(weights, buckets)
    scores -= scores.max(axis=0)
    scores -= np.log(np.exp(scores).sum(axis=0))
    probs = np.exp(scores)
    expected = probs * counts.sum(axis=0)
    pairs, pair_indices = np.unique(
        buckets[:, :, None] * num_features + buckets[:, None, :], return_inverse=True
    )
    # The exact curvature, expected * (1 - probs), lets steps overshoot when a class is near-certain or underpredicted.
    hessian_weights = (expected + np.maximum(counts - expected, 0) / 2) * (
        1 - 0.9 * probs
    )
    curvature = _scatter_add(
        hessian_weights, pair_indices.reshape(len(buckets), -1), len(pairs)
    )
    return _Sums(
        -np.vdot(counts, scores),
        _scatter_add(expected - counts, buckets, num_features),
        pairs,
        curvature,
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], _Sums],
    weights: np.ndarray,
    l2_penalty: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> FitResult:
    """Run L-BFGS with a backtracking line search (Nocedal and Wright, "Numerical Optimization", chapter 7)."""

    def penalised_objective(point: np.ndarray) -> _Sums:
        sums = objective(point)
        return sums._replace(
            loss=sums.loss + np.vdot(l2_penalty * point, point) / 2,
            gradient=sums.gradient + l2_penalty * point,
        )

    current = penalised_objective(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_CONVERGENCE_STEPS)
    for iteration in range(max_iterations):
        step = _search_direction(current, l2_penalty, history)
        if (
            losses[0] - current.loss <= tolerance * current.loss
            or current.loss + np.vdot(current.gradient, step) >= current.loss
        ):
            return FitResult(weights, iteration)
        while (
            trial := penalised_objective(weights + step)
        ).loss > current.loss + _SUFFICIENT_DECREASE * np.vdot(current.gradient, step):
            step /= 4
        if np.vdot(step, grad_delta := trial.gradient - current.gradient) > 0:
            history.append((step, grad_delta))
        losses.append(current.loss)
        weights, current = weights + step, trial
    return FitResult(weights, max_iterations)


def _search_direction(
    current: _Sums,
    l2_penalty: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    step, alphas = -current.gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(np.vdot(weight_delta, step) / np.vdot(weight_delta, grad_delta))
        step -= alphas[-1] * grad_delta
    step = _apply_preconditioner(step, current, l2_penalty)
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (
            alpha - np.vdot(grad_delta, step) / np.vdot(weight_delta, grad_delta)
        ) * weight_delta
    # Centre the step: shifting all classes equally leaves the probabilities unchanged and only increases the penalty.
    return step - step.mean(axis=0)


def _apply_preconditioner(
    rhs: np.ndarray, sums: _Sums, l2_penalty: np.ndarray
) -> np.ndarray:
    """Approximately solve each class's sparse system by conjugate gradient, damping classes far from their optimum."""
    row_indices, col_indices = np.divmod(sums.pairs, len(l2_penalty))
    active_rows, row_starts = np.unique(row_indices, return_index=True)
    class_damping = l2_penalty + _DAMPING * np.abs(sums.gradient).max(
        axis=1, keepdims=True
    )
    solutions = np.zeros_like(rhs)
    for solution, residual, curvature, damping in zip(
        solutions, rhs.copy(), sums.curvature, class_damping
    ):
        diagonal = damping + np.bincount(
            active_rows, curvature[row_indices == col_indices], len(l2_penalty)
        )
        direction = residual / diagonal
        rho = initial_rho = residual @ direction
        for _ in range(_SOLVER_MAX_ITERATIONS):
            if rho <= initial_rho * _SOLVER_TOLERANCE:
                break
            hessian_product = damping * direction
            hessian_product[active_rows] += np.add.reduceat(
                curvature * direction[col_indices], row_starts
            )
            step_size = rho / (direction @ hessian_product)
            solution += step_size * direction
            residual -= step_size * hessian_product
            prev_rho = rho
            rho = residual @ (residual / diagonal)
            direction = residual / diagonal + rho / prev_rho * direction
    return solutions
