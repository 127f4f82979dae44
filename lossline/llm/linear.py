"""Linear models over sparse feature vectors, trained on a bounded sample and applied to all rows in Spark.

A vector is a struct of ``indices`` and ``values``. Index 0 is the bias term, which is not regularised.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, lit, zip_with

from lossline.llm.arrays import segment_ids
from lossline.models.newton import MAX_PASSES, log_loss_terms, minimise, sigmoid

VECTOR_TYPE = "struct<indices array<int>, values array<double>>"
EXAMPLES_PER_BLOCK = 1024
TOLERANCE = 1e-4
# A dense Hessian is quadratic in the number of features, so larger models use a Hessian-free solver.
MAX_DENSE_FEATURES = 256


class ModelSpec(NamedTuple):
    """A model's feature count and L2 regularisation strength, relative to the summed loss."""

    n_features: int
    ridge: float


def _dense_blocks(
    vectors: pa.ChunkedArray, n_features: int
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(vectors), EXAMPLES_PER_BLOCK):
        rows = slice(start, start + EXAMPLES_PER_BLOCK)
        indices, values = vectors[rows].combine_chunks().flatten()
        flat_indices = indices.flatten().to_numpy() * len(indices) + segment_ids(
            indices.value_lengths().to_numpy()
        )
        yield rows, np.bincount(
            flat_indices, values.flatten().to_numpy(), n_features * len(indices)
        ).reshape(n_features, -1)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve ``A @ x = target`` with Jacobi-preconditioned conjugate gradients.

    ``A`` must be positive definite and is given by its matrix-vector product ``matvec`` and its ``diagonal``.
    """
    preconditioner = 1 / np.where(diagonal > 0, diagonal, 1)
    solution = np.zeros_like(target)
    residual = target
    direction = preconditioner * target
    error = initial_error = residual @ direction
    for _ in range(10 * len(target)):
        if error <= TOLERANCE**2 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / prev_error * direction
    return solution


def _solve_sparse(
    vectors: pa.ChunkedArray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with Newton's method, halving any step that increases the loss.

    Memory use is proportional to the number of stored values.
    """
    indices, values = vectors.combine_chunks().flatten()
    rows = segment_ids(indices.value_lengths().to_numpy())
    columns, values = (
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )

    def matvec(coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * coefficients[columns], len(labels))

    def rmatvec(row_weights: np.ndarray, entries: np.ndarray = values) -> np.ndarray:
        return np.bincount(columns, entries * row_weights[rows], len(penalty))

    def compute_newton_step(trial: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        hessian_weights = weights * probabilities * (1 - probabilities)
        gradient = rmatvec(weights * (probabilities - labels)) + penalty * trial
        diagonal = rmatvec(hessian_weights, values**2) + penalty
        return _conjugate_gradients(
            lambda v: rmatvec(hessian_weights * matvec(v)) + penalty * v,
            diagonal,
            -gradient,
        )

    best_loss, (best, step) = np.inf, np.zeros((2, len(penalty)))
    for _ in range(MAX_PASSES):
        trial = best + step
        margins = matvec(trial)
        loss = (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + penalty @ trial**2 / 2
        )
        if loss <= best_loss * (1 + 1e-10):
            best = trial
            best_loss = loss
            step = compute_newton_step(trial, sigmoid(margins))
        else:
            step = step / 2
        if (abs(step) <= TOLERANCE * np.maximum(1, abs(best))).all():
            return best + step
    raise ArithmeticError(f"The logistic fit did not converge in {MAX_PASSES} passes.")


def _fit_model(specs: Mapping[str, ModelSpec], examples: pa.Table) -> pa.Table:
    name = examples["model"][0].as_py()
    labels = examples["label"].to_numpy()
    weights = examples["weight"].to_numpy()
    n_features, ridge = specs[name]
    penalty = ridge * (np.arange(n_features) > 0)
    if n_features > MAX_DENSE_FEATURES:
        return pa.table(
            {
                "model": [name],
                "weights": [
                    _solve_sparse(examples["features"], labels, weights, penalty)
                ],
            }
        )

    def compute_loss_terms(trial: np.ndarray) -> np.ndarray:
        blocks = _dense_blocks(examples["features"], n_features)
        return sum(
            log_loss_terms(design, labels[rows], weights[rows], trial[0])
            for rows, design in blocks
        )

    coefficients = minimise(
        compute_loss_terms, np.zeros((1, n_features)), penalty, TOLERANCE
    )
    return pa.table({"model": [name], "weights": list(coefficients)})


def fit_logistic(
    examples: DataFrame, specs: Mapping[str, ModelSpec]
) -> dict[str, list[float]]:
    """Fit a logistic regression of ``label`` on ``features`` for each ``model`` and return its coefficients.

    Rows are weighted by ``weight``. Each model is fitted in a single task, so its examples must be a bounded sample.
    """
    grouped = examples.select("model", "features", "label", "weight").groupBy("model")
    return dict(
        grouped.applyInArrow(
            lambda group: _fit_model(specs, group),
            "model string, weights array<double>",
        ).collect()
    )


def margin(vector: Column, weights: Sequence[float]) -> Column:
    weights_col = from_json(lit(json.dumps(list(weights))), "array<double>")
    terms = zip_with(
        vector["indices"],
        vector["values"],
        lambda index, value: weights_col[index] * value,
    )
    return aggregate(terms, lit(0.0), lambda total, term: total + term)
