"""Batched segmentation of return series into calm and stressed volatility regimes."""

import numpy as np
import pandas as pd

from quotemill.kernels.padding import iter_padded_batches

# Squared returns are capped at this multiple of their median, about four sigma for normal returns.
_SQUARED_RETURN_CAP_RATIO = 35
# Variances are relative to the series mean. The floor keeps the cost of a flat period finite.
_VARIANCE_FLOOR = 0.01
_INITIAL_VARIANCES = (0.7, 2.0)


def detect_regimes_batch(
    histories: pd.Series, min_spell_length: int, min_ratio: float
) -> pd.Series:
    """Return the ordered regime spells of each return series, with their first and last indices."""
    spells = [[] for _ in histories]
    for row_indices, returns, valid_mask in iter_padded_batches(histories):
        capped_squares = _winsorised_squares(returns, valid_mask)
        is_stressed = _classify_stressed_days(
            capped_squares, valid_mask, min_spell_length, min_ratio
        )
        for column, (row, length) in enumerate(
            zip(row_indices, valid_mask.sum(axis=0), strict=True)
        ):
            states = is_stressed[:length, column]
            boundaries = [0, *(np.flatnonzero(states[1:] != states[:-1]) + 1), length]
            spells[row] = [
                {
                    "first": start,
                    "last": end - 1,
                    "is_stressed": bool(states[start]),
                    "deviation": (
                        returns[start:end, column].std(ddof=1) if length > 1 else None
                    ),
                    "capped_size": np.sqrt(capped_squares[start:end, column].mean()),
                }
                for start, end in zip(boundaries, boundaries[1:], strict=False)
            ]
    return pd.Series(spells, dtype=object)


def _winsorised_squares(returns: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    squares = np.square(returns)
    nonzero_squares = np.ma.masked_array(squares, mask=~valid_mask | (squares == 0))
    return np.minimum(
        squares,
        _SQUARED_RETURN_CAP_RATIO * np.ma.median(nonzero_squares, axis=0).filled(0),
    )


def _classify_stressed_days(
    squares: np.ndarray, valid_mask: np.ndarray, min_spell_length: int, min_ratio: float
) -> np.ndarray:
    """Flag stressed days by alternating Viterbi decoding and variance estimation.

    A series is labelled entirely calm if its likelihood gain or volatility ratio is too small.
    """
    lengths = valid_mask.sum(axis=0)
    means = squares.sum(axis=0) / lengths
    squares = squares / np.where(means > 0, means, 1)
    penalty = np.log(lengths)

    variances = np.outer(_INITIAL_VARIANCES, np.ones(len(lengths)))
    # The cost never increases, so the paths converge; only an exact tie could cause a cycle.
    is_stressed = np.zeros_like(valid_mask)
    seen_paths = set()
    while (packed_paths := np.packbits(is_stressed).tobytes()) not in seen_paths:
        seen_paths.add(packed_paths)
        is_stressed = _viterbi_path(
            _negative_log_likelihood(squares[:, None], variances),
            lengths,
            penalty,
            min_spell_length,
        )
        for state, state_mask in enumerate((valid_mask & ~is_stressed, is_stressed)):
            mean = (squares * state_mask).sum(axis=0) / state_mask.sum(axis=0).clip(1)
            variances[state] = np.where(
                state_mask.any(axis=0), mean.clip(_VARIANCE_FLOOR), variances[state]
            )

    path_variances = np.where(is_stressed, variances[1], variances[0])
    gain = (
        (
            _negative_log_likelihood(squares, 1.0)
            - _negative_log_likelihood(squares, path_variances)
        )
        * valid_mask
    ).sum(axis=0)
    switch_counts = ((is_stressed[1:] != is_stressed[:-1]) & valid_mask[1:]).sum(axis=0)
    is_significant = (gain > (switch_counts + 0.5) * penalty) & (
        variances[1] >= min_ratio**2 * variances[0]
    )
    return is_stressed & is_significant & (switch_counts > 0)


def _negative_log_likelihood(
    squares: np.ndarray, variances: np.ndarray | float
) -> np.ndarray:
    """Compute the Gaussian negative log-likelihood of each return, omitting the constant term."""
    return (np.log(variances) + squares / variances) / 2


def _viterbi_path(
    costs: np.ndarray, lengths: np.ndarray, penalty: np.ndarray, min_spell_length: int
) -> np.ndarray:
    """Return the minimum-cost state sequence with no spell shorter than `min_spell_length`.

    `costs` has shape (day, state, series).
    """
    num_days, _, num_series = costs.shape
    cumulative_costs = np.concatenate(
        [np.zeros((1, 2, num_series)), costs.cumsum(axis=0)]
    )
    best_costs = cumulative_costs.copy()
    switched = np.zeros(cumulative_costs.shape, dtype=bool)
    for day in range(2 * min_spell_length, num_days + 1):
        stay_cost = best_costs[day - 1] + costs[day - 1]
        switch_cost = (
            best_costs[day - min_spell_length, ::-1]
            + penalty
            + cumulative_costs[day]
            - cumulative_costs[day - min_spell_length]
        )
        switched[day], best_costs[day] = switch_cost < stay_cost, np.minimum(
            stay_cost, switch_cost
        )

    series_indices = np.arange(num_series)
    state = best_costs[lengths, :, series_indices].argmin(axis=1)
    end = lengths
    day_indices = np.arange(num_days + 1)[:, None]
    path = np.zeros((num_days, num_series), dtype=bool)
    while end.any():
        last_switch = (
            day_indices * (switched[:, state, series_indices] & (day_indices <= end))
        ).max(axis=0)
        start = (last_switch - min_spell_length).clip(0)
        path |= (state == 1) & (day_indices[:-1] >= start) & (day_indices[:-1] < end)
        state, end = 1 - state, start
    return path
