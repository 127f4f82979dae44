"""Newton's method for fitting several logistic regressions at once.

These models have few coefficients and many rows, so a single pass computes the exact gradient and Hessian for all of
them. About ten passes converge to full precision, whereas MLlib's first-order solver takes a hundred per model.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_PASSES = 100


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def log_loss_terms(
    design: np.ndarray, target: np.ndarray, weight: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the weighted log loss, gradient and Hessian as one flat array. ``design`` has one column per record."""
    margin = coefficients @ design
    softplus = np.logaddexp(0, margin)
    probability = np.exp(margin - softplus)
    weighted_design = design * np.sqrt(weight * probability * (1 - probability))
    loss = weight @ (softplus - target * margin)
    gradient = design @ (weight * (probability - target))
    return np.concatenate(
        [[loss], gradient, (weighted_design @ weighted_design.T).ravel()]
    )


def minimise(
    loss_fn: Callable[[np.ndarray], np.ndarray],
    initial_coefs: np.ndarray,
    penalty: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Return the coefficients, one row per fit, that minimise log loss plus ``penalty @ coefficients**2 / 2``.

    ``loss_fn`` returns the summed :func:`log_loss_terms` of each fit. A step that increases the loss is halved. The
    final step is below ``tolerance``, leaving an error of about ``tolerance`` squared.
    """
    n_fits, n_coefs = initial_coefs.shape
    best = initial_coefs.copy()
    best_loss = np.full(n_fits, np.inf)
    step = np.zeros_like(initial_coefs)
    for _ in range(MAX_PASSES):
        trial = best + step
        for fit, terms in enumerate(loss_fn(trial).reshape(n_fits, -1)):
            loss = terms[0] + penalty @ trial[fit] ** 2 / 2
            if loss <= best_loss[fit] * (1 + 1e-10):
                gradient = terms[1 : n_coefs + 1] + penalty * trial[fit]
                hessian = terms[n_coefs + 1 :].reshape(n_coefs, n_coefs) + np.diag(
                    penalty
                )
                best[fit], best_loss[fit], step[fit] = (
                    trial[fit],
                    loss,
                    -np.linalg.lstsq(hessian, gradient)[0],
                )
            else:
                step[fit] /= 2
        if (abs(step) <= tolerance * np.maximum(1, abs(best))).all():
            return best + step
    raise ArithmeticError(f"The logistic fit did not converge in {MAX_PASSES} passes.")
