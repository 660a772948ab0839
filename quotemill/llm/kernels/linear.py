"""Fit a linear model to a bounded sample using the truncated Newton method."""

from collections.abc import Callable

import numpy as np

# Maps margins to the element-wise loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_TOLERANCE = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_probability = sigmoid(-margins)
    return (
        np.logaddexp(0, -margins),
        -error_probability,
        error_probability * (1 - error_probability),
    )


def fit_linear(
    features: np.ndarray, loss: Loss, loss_weight: float | np.ndarray
) -> np.ndarray:
    """Return the weights w that minimise ||w||^2 / 2 + sum(loss_weight * loss(features @ w)).

    Callers must negate the feature rows of negative examples. Iteration stops once the relative
    decrease in the objective is within `_TOLERANCE`.
    """

    def objective(weights: np.ndarray) -> float:
        return float(
            weights @ weights / 2
            + np.sum(loss_weight * loss(features @ weights)[0], dtype=float)
        )

    weights = np.zeros(features.shape[1], features.dtype)
    value = objective(weights)
    while True:
        _, slopes, curvatures = (
            np.asarray(loss_weight * x, features.dtype)
            for x in loss(features @ weights)
        )
        gradient = weights + slopes @ features
        step = _newton_step(features, curvatures, gradient)
        while (new_value := objective(weights + step)) > value:
            step /= 2
        if value - new_value <= _TOLERANCE * value:
            return weights + step
        weights, value = weights + step, new_value


def _newton_step(
    features: np.ndarray, curvatures: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, to a relative residual norm of 1%."""
    if 2 * np.count_nonzero(curvatures) < len(features):
        features = features[curvatures > 0]
        curvatures = curvatures[curvatures > 0]
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = -gradient
    while (residual_norm_sq := residual @ residual) > _TOLERANCE * (
        gradient @ gradient
    ):
        hessian_product = direction + (curvatures * (features @ direction)) @ features
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
