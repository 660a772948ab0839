"""Word and sentence splitting, dictionary-encoded so each distinct word is processed once."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
MEMO_BYTES = 48 << 20

_ENDS_SENTENCE = r"""[.!?…。！？]["'”’»)\]]*$"""


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` into `vocabulary`, plus line and text start offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    line_offsets: np.ndarray
    text_offsets: np.ndarray


class WordCache:
    """Per-worker cache of a function's result for each word, reset once it exceeds `MEMO_BYTES`."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self._known: tuple[pa.Array, pa.Array] | None = None

    def apply(self, func: Callable[[pa.Array], pa.Array], words: pa.Array) -> pa.Array:
        """Return `func(words)`, computing only the cache misses. `words` must be distinct."""
        if (
            self._known is None
            or sum(column.nbytes for column in self._known) > MEMO_BYTES
        ):
            self._known = words, func(words)
            return self._known[1]
        keys, values = self._known
        matches = pc.index_in(keys, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(keys) + np.arange(len(misses))
        self._known = pa.concat_arrays([keys, misses]), pa.concat_arrays(
            [values, func(misses)]
        )
        return self._known[1].take(indices)


def iter_text_batches(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in batches of about `size` bytes to limit memory. Nulls become empty."""
    texts = texts.fill_null("")
    batch_ids = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // size
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    ):
        yield texts[start:end]
    # Workers are reused across tasks and would otherwise hold their peak memory in later stages.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    lines = pc.split_pattern(texts, "\n")
    words = pc.ascii_split_whitespace(lines.flatten())
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    line_offsets = words.offsets.to_numpy()
    is_blank = (pc.binary_length(encoded.dictionary).to_numpy() == 0)[codes]
    line_offsets = line_offsets - np.searchsorted(
        np.flatnonzero(is_blank), line_offsets
    )
    text_offsets = line_offsets[lines.offsets.to_numpy()]
    return EncodedWords(
        encoded.dictionary, codes[~is_blank], line_offsets, text_offsets
    )


def sentence_offsets(words: EncodedWords) -> np.ndarray:
    """Return sentence starts and the final end, splitting at terminal punctuation and line ends."""
    is_terminal = pc.match_substring_regex(words.vocabulary, _ENDS_SENTENCE)
    is_boundary = np.concatenate(
        [[True], is_terminal.to_numpy(zero_copy_only=False)[words.codes]]
    )
    is_boundary[words.line_offsets] = True
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def subdivide_offsets(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Insert boundaries into ascending `offsets` so that no segment exceeds `max_length`."""
    num_parts = -(-np.diff(offsets) // max_length)
    part_indices = concat_ranges(np.zeros_like(num_parts), num_parts)
    return np.append(
        np.repeat(offsets[:-1], num_parts) + max_length * part_indices, offsets[-1]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique`."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
