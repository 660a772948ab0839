"""Batched maximum-likelihood estimation of GARCH(1,1) models.

Squared returns are scaled to a mean of 1. The optimiser works on (log level, share, beta), where
omega = level * (1 - beta) and alpha = share * (1 - beta), which reduces the model's constraints to
box constraints. It is initialised by grid search and takes damped Fisher-scoring steps, accepting
only those that reduce the deviance.
"""

import numpy as np
import pandas as pd

from quotemill.kernels.padding import iter_padded_batches

FIT_COLUMNS = ["omega", "alpha", "beta", "log_likelihood", "next_volatility"]

_LOWER_BOUNDS = np.array([[-60.0], [0.0], [0.0]])
_UPPER_BOUNDS = np.array([[20.0], [1 - 1e-6], [1 - 1e-5]])

# The likelihood often has several local maxima, so the optimiser is run from each of these betas.
_INITIAL_BETAS = (0.0, 0.5, 0.8, 0.88, 0.95, 0.99)
_INITIAL_ALPHAS = (0.005, 0.02, 0.05, 0.1, 0.4, 0.95)

# A series has converged when this many steps reduce its deviance by less than the tolerance.
_STEPS_PER_CONVERGENCE_CHECK = 8
_TOLERANCE = 1e-6
_MAX_DAMPING = 1e9


def fit_garch_batch(
    histories: pd.Series, tolerance: float = _TOLERANCE
) -> pd.DataFrame:
    """Fit GARCH(1,1) to each array of date-ordered returns. No array may be all zeros."""
    fits = np.empty((len(histories), len(FIT_COLUMNS)))
    for row_indices, returns, valid_mask in iter_padded_batches(histories):
        lengths = valid_mask.sum(axis=0)
        scale = np.square(returns).sum(axis=0) / lengths
        squares = np.square(returns) / scale
        params, deviance = _multi_start_search(squares, valid_mask, tolerance)

        omega, alpha, beta = _to_garch_parameters(params)
        next_variance = _conditional_variances(squares, params)[
            lengths, np.arange(len(row_indices))
        ]
        log_likelihood = -(deviance + lengths * np.log(2 * np.pi * scale)) / 2
        fits[row_indices] = np.c_[
            omega * scale, alpha, beta, log_likelihood, np.sqrt(next_variance * scale)
        ]
    return pd.DataFrame(fits, columns=FIT_COLUMNS)


def _multi_start_search(
    squares: np.ndarray, valid_mask: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    # A single bad tick inflates the mean, so also try the median as the initial level.
    medians = np.nanmedian(np.where(valid_mask, squares, np.nan), axis=0).clip(1e-20)
    coarse_fits = []
    for beta in _INITIAL_BETAS:
        shares = [alpha / (1 - beta) for alpha in _INITIAL_ALPHAS if alpha + beta < 1]
        grid = [
            np.array(np.broadcast_arrays(np.log(level * (1 - share)), share, beta))
            for share in shares
            for level in (np.ones_like(medians), medians)
        ]
        initial_params = _select_best_candidate(
            [
                (
                    params,
                    _deviance(
                        squares, valid_mask, _conditional_variances(squares, params)
                    ),
                )
                for params in grid
            ]
        )
        coarse_fits.append(
            _optimise_until_converged(
                squares, valid_mask, initial_params, 100 * tolerance
            )
        )
    return _optimise_until_converged(
        squares, valid_mask, _select_best_candidate(coarse_fits), tolerance
    )


def _select_best_candidate(
    candidates: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Return the parameters with the lowest deviance for each series."""
    params, deviances = map(np.array, zip(*candidates, strict=True))
    return params[deviances.argmin(axis=0), :, np.arange(deviances.shape[1])].T


def _optimise_until_converged(
    squares: np.ndarray,
    valid_mask: np.ndarray,
    initial_params: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise each series until it converges or fails to improve even at maximum damping."""
    params = initial_params.copy()
    active = np.arange(initial_params.shape[1])
    deviance = _deviance(squares, valid_mask, _conditional_variances(squares, params))
    damping = np.full(len(active), 0.01)
    while active.size:
        previous_deviance = deviance[active]
        params[:, active], deviance[active], damping[active] = _run_damped_steps(
            squares[:, active],
            valid_mask[:, active],
            params[:, active],
            damping[active],
        )
        improvement = previous_deviance - deviance[active]
        active = active[
            (improvement > tolerance)
            | ((improvement == 0) & (damping[active] < _MAX_DAMPING))
        ]
    return params, deviance


def _run_damped_steps(
    squares: np.ndarray, valid_mask: np.ndarray, params: np.ndarray, damping: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    variances = _conditional_variances(squares, params)
    deviance = _deviance(squares, valid_mask, variances)
    for _ in range(_STEPS_PER_CONVERGENCE_CHECK):
        trial_params = (
            params
            + _fisher_scoring_step(squares, valid_mask, params, variances[:-1], damping)
        ).clip(_LOWER_BOUNDS, _UPPER_BOUNDS)
        trial_variances = _conditional_variances(squares, trial_params)
        trial_deviance = _deviance(squares, valid_mask, trial_variances)
        improved = trial_deviance < deviance
        params = np.where(improved, trial_params, params)
        deviance = np.where(improved, trial_deviance, deviance)
        variances = np.where(improved, trial_variances, variances)
        damping = np.where(improved, damping / 4, damping * 8).clip(1e-6, _MAX_DAMPING)
    return params, deviance, damping


def _fisher_scoring_step(
    squares: np.ndarray,
    valid_mask: np.ndarray,
    params: np.ndarray,
    variances: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Compute a damped Fisher-scoring step, holding parameters at an active bound fixed."""
    level = np.exp(params[0])
    share = params[1]
    beta = params[2]
    forcing_terms = [
        level * (1 - beta),
        squares * (1 - beta),
        variances - level - share * squares,
    ]
    jacobian = _solve_linear_recurrence(
        np.stack(np.broadcast_arrays(*forcing_terms), axis=1), beta, 0.0
    )[:-1]
    jacobian *= (valid_mask / variances)[:, None]

    score = np.einsum("tis,ts->is", jacobian, squares / variances - 1)
    is_free = ~np.where(score > 0, params >= _UPPER_BOUNDS, params <= _LOWER_BOUNDS)
    jacobian *= is_free
    fisher_info = np.einsum("tis,tjs->sij", jacobian, jacobian)
    fisher_info += np.eye(3) * (fisher_info + 1e-6) * damping[:, None, None]
    step = np.linalg.solve(fisher_info, (score * is_free).T[..., None])[..., 0].T
    return step / np.maximum(1, np.abs(step[0]) / 3)


def _to_garch_parameters(
    params: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_level, share, beta = params
    return np.exp(log_level) * (1 - beta), share * (1 - beta), beta


def _conditional_variances(squares: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Compute the conditional variance of each return, plus the one-step-ahead forecast."""
    omega, alpha, beta = _to_garch_parameters(params)
    return _solve_linear_recurrence(omega + alpha * squares, beta, 1.0)


def _deviance(
    squares: np.ndarray, valid_mask: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return -2 times the log-likelihood, omitting the constant term."""
    return ((np.log(variances[:-1]) + squares / variances[:-1]) * valid_mask).sum(
        axis=0
    )


def _solve_linear_recurrence(
    forcing: np.ndarray, beta: np.ndarray, initial: float
) -> np.ndarray:
    """Solve x[0] = initial, x[t + 1] = forcing[t] + beta * x[t] by recursive doubling."""
    series = np.concatenate([np.full_like(forcing[:1], initial), forcing])
    lag, weight = 1, beta
    while lag < len(series) and weight.any():
        series[lag:] += weight * series[:-lag]
        lag = lag * 2
        weight = np.where(weight > 1e-40, weight * weight, 0)
    return series
