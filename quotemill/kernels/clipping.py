"""Outlier removal by iterative sigma clipping. Borderline cases use exact integer arithmetic."""

from fractions import Fraction

import numpy as np
import pandas as pd

# Floating-point comparisons are unreliable within this relative distance of the clipping threshold.
_BOUNDARY_TOLERANCE = 1e-9


def sigma_clip_batch(histories: pd.Series, num_sigmas: float) -> pd.DataFrame:
    """Sigma-clip each integer array.

    Returns one row per array with the number of values dropped, the number of passes that dropped
    any values, and the standard deviation of the remaining values.
    """
    results = [_sigma_clip(history, num_sigmas) for history in histories]
    return pd.DataFrame(results, columns=["dropped", "passes", "deviation"])


def _sigma_clip(values: np.ndarray, num_sigmas: float) -> tuple[int, int, float | None]:
    inliers, passes = np.sort(values), 0
    while len(inliers) >= 2:
        centred = (inliers - inliers[len(inliers) // 2]).astype(np.float64)
        centred -= centred.mean()
        stddev = float(np.sqrt(centred @ centred / (len(inliers) - 1)))
        excess = np.abs(centred) - num_sigmas * stddev
        is_borderline = np.abs(excess).min() < _BOUNDARY_TOLERANCE * stddev
        inlier_mask = (
            _exact_inlier_mask(inliers, num_sigmas) if is_borderline else excess <= 0
        )
        if inlier_mask.all():
            return len(values) - len(inliers), passes, stddev
        inliers, passes = inliers[inlier_mask], passes + 1
    return len(values) - len(inliers), passes, None


def _exact_inlier_mask(values: np.ndarray, num_sigmas: float) -> np.ndarray:
    exact_values = values.astype(object)
    count = len(values)
    squares = (count * exact_values - exact_values.sum()) ** 2
    return (count - 1) * squares <= Fraction(num_sigmas) ** 2 * squares.sum()
