"""Split a text into overlapping segments so that identical windows always get the same key.

A window's key is its minimizer: the smallest hash among its n-grams. Consecutive windows usually
share a minimizer, and each such run forms a segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 16
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)

# Texts are processed in blocks of this many windows, which also bounds the segment length.
_BLOCK = MAX_WINDOW = 1 << (_POSITION_BITS - 1)


class Segment(NamedTuple):
    """Byte range [`start`, `end`). It can contain duplicate windows only if the minimizer `recurs`."""

    start: int
    end: int
    key: int
    recurs: bool


class Segmenter:
    """Splits a text so that every window of `window` bytes belongs to exactly one segment."""

    def __init__(self, window: int, ngram_length: int) -> None:
        self.window, self.gram = window, ngram_length
        self._places = np.arange(1 << _POSITION_BITS, dtype=np.uint64)
        self._powers = np.uint64(_HASH_BASE) ** self._places
        self._inverses = np.uint64(pow(_HASH_BASE, -1, 1 << 64)) ** self._places

    def segments(self, data: bytes) -> Iterator[Segment]:
        symbols = np.frombuffer(data, np.uint8)
        for block_start in range(0, len(data) - self.window + 1, _BLOCK):
            hashes = self._gram_hashes(
                symbols[block_start : block_start + _BLOCK + self.window - 1]
            )
            minimizers = self._lowest_per_window(hashes)
            run_offsets = np.flatnonzero(
                np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
            )
            keys = (
                hashes[minimizers[run_offsets] & _POSITION_MASK].view(np.int64).tolist()
            )
            starts = [
                *(block_start + run_offsets).tolist(),
                block_start + len(minimizers),
            ]
            first_run = 0
            for run, key in enumerate(keys):
                if run + 1 == len(keys) or keys[run + 1] != key:
                    end = starts[run + 1] + self.window - 1
                    yield Segment(starts[first_run], end, key, recurs=run > first_run)
                    first_run = run + 1

    def _gram_hashes(self, symbols: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        hashes = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        hashes *= self._inverses[: len(hashes)]
        return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)

    def _lowest_per_window(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with its first position packed into the low bits."""
        minimizers = (hashes & ~_POSITION_MASK) | self._places[: len(hashes)]
        covered = 1
        ngrams_per_window = self.window - self.gram + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        return minimizers
