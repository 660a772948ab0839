"""The gap-weighted subsequence kernel of Lodhi et al. (2002) for words and sentences.

A word's features are its three-character subsequences, including a boundary marker at each end.
A subsequence may skip up to two characters, and its weight decays with each one, so an insertion
preserves most of the similarity. The normalised kernel is raised to a power to suppress spurious
matches. The kernel between two sentences is the sum over all pairs of their distinct words.
"""

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.kernels.words import (
    distinct,
    concat_ranges,
    sentence_offsets,
    split_words,
    subdivide_offsets,
)

_SUBSEQUENCE_LENGTH = 3
_DECAY = 0.8
_MAX_SKIPPED = 2
_KERNEL_DEGREE = 3
_WORDS_PER_BATCH = 512
_HASH_BASE = 0x2545F4914F6CDD1D

# Sentences with more words than this are split into multiple sentences.
_MAX_SENTENCE_LENGTH = 24
_MIN_SPACED_LETTERS = 4


class Sentences(NamedTuple):
    """Distinct (`sentence`, `word`) index pairs, and the source text index of each sentence."""

    vocabulary: pa.Array
    sentence: np.ndarray
    word: np.ndarray
    text_of: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of lowercase, letter-only words, rejoining spaced-out letters."""
    words = split_words(texts)
    letters = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"\PL+", "")

    single_letters = np.flatnonzero(
        (pc.utf8_length(letters).to_numpy() == 1)[words.codes]
    )
    is_start = (np.diff(single_letters, prepend=-2) > 1) | np.isin(
        single_letters, words.line_offsets
    )
    lengths = np.diff(np.flatnonzero(np.append(is_start, True)))
    is_spaced = lengths >= _MIN_SPACED_LETTERS
    codes = words.codes.copy()
    joined = []
    for start, length in zip(
        single_letters[is_start][is_spaced], lengths[is_spaced], strict=True
    ):
        joined.append("".join(letters.take(codes[start : start + length]).to_pylist()))
        codes[start : start + length] = len(letters) + len(joined) - 1
    encoded = pa.concat_arrays(
        [letters, pa.array(joined, letters.type)]
    ).dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()[codes]

    offsets = subdivide_offsets(sentence_offsets(words), _MAX_SENTENCE_LENGTH)
    pairs = distinct(
        np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets)) | codes
    )
    text_indices = np.searchsorted(words.text_offsets, offsets[:-1], "right") - 1
    return Sentences(vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, text_indices)


class Landmarks:
    """Landmark words for kernel evaluation, with an inverted index on their subsequences."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        rows, features, values = _subsequence_features(words)
        order = np.argsort(features, kind="stable")
        keys, starts, counts = np.unique(
            features[order], return_index=True, return_counts=True
        )
        self._known = pd.Index(keys)
        self._starts = starts
        self._counts = counts
        self._owners = rows[order]
        self._values = values[order]

    def project(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by `weights`, in batches to limit memory."""
        starts = range(0, max(len(words), 1), _WORDS_PER_BATCH)
        batches = (words[start : start + _WORDS_PER_BATCH] for start in starts)
        return np.concatenate([self._kernel(batch) @ weights for batch in batches])

    def _kernel(self, words: list[str]) -> np.ndarray:
        rows, features, values = _subsequence_features(words)
        matches = self._known.get_indexer(features)
        rows = rows[matches >= 0]
        values = values[matches >= 0]
        matches = matches[matches >= 0]
        counts = self._counts[matches]
        num_cols = len(self.words)
        postings = concat_ranges(self._starts[matches], counts)
        flat_indices = np.repeat(rows * num_cols, counts) + self._owners[postings]
        products = np.repeat(values, counts) * self._values[postings]
        similarity = np.bincount(flat_indices, products, len(words) * num_cols).astype(
            np.float32
        )
        return math.prod([similarity] * _KERNEL_DEGREE).reshape(len(words), num_cols)


def _subsequence_features(
    words: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse L2-normalised vectors as (word index, subsequence hash, value) arrays."""
    padded = "".join(f" {word} " for word in words).encode("utf-32-le")
    code_points = np.frombuffer(padded, "<u4").astype(np.int64)
    word_ids = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    parts = []
    for offsets in combinations(
        range(1, _SUBSEQUENCE_LENGTH + _MAX_SKIPPED), _SUBSEQUENCE_LENGTH - 1
    ):
        starts = np.flatnonzero(word_ids[: -offsets[-1]] == word_ids[offsets[-1] :])
        hashes = code_points[starts]
        for offset in offsets:
            hashes = hashes * _HASH_BASE + code_points[starts + offset]
        parts.append(
            (hashes, (word_ids[starts] << 40) | (offsets[-1] + 1 - _SUBSEQUENCE_LENGTH))
        )
    hashes, entries = map(np.concatenate, zip(*parts, strict=True))

    # Bit-pack the word index, feature ID and skip count so that a single sort groups the entries.
    feature_ids, features = pd.factorize(hashes)
    entries = np.sort(entries | (feature_ids << 4))
    group_starts = np.flatnonzero(np.diff(entries >> 4, prepend=-1))
    values = np.add.reduceat((_DECAY ** np.arange(16))[entries & 15], group_starts)
    rows = entries[group_starts] >> 40
    feature_ids = (entries[group_starts] >> 4) & ((1 << 36) - 1)
    return (
        rows,
        features[feature_ids],
        values / np.sqrt(np.bincount(rows, values**2))[rows],
    )
