"""Zero-padded batching of histories, so that each time step is vectorised across funds."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

_MAX_CELLS = 50_000


def iter_padded_batches(
    histories: pd.Series,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row_indices, values, valid_mask) for batches of similar-length histories.

    The matrices have shape (time, series). Padding is 0 in `values` and false in `valid_mask`.
    """
    lengths = histories.map(len).to_numpy(dtype=int)
    remaining = np.argsort(-lengths, kind="stable")
    while remaining.size:
        max_length = lengths[remaining[0]]
        row_indices, remaining = np.split(remaining, [max(1, _MAX_CELLS // max_length)])
        valid_mask = np.arange(max_length) < lengths[row_indices, None]
        values = np.zeros(valid_mask.shape)
        values[valid_mask] = np.concatenate(histories.iloc[row_indices].to_list())
        yield row_indices, values.T.copy(), valid_mask.T.copy()
