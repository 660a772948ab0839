"""Word shingling and signature generation for finding candidate pairs in a set similarity join."""

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.kernels.words import distinct, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_CELL = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for two texts to match.

    `class_limits` only affects candidate generation. A shingle whose document frequency is at most
    the first limit is indexed on its own. Shingles above it are indexed in pairs, those above a
    second limit in triples, and so on.
    """

    words: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (32,)

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)


def hash_shingles(texts: pa.Array, width: int) -> pa.Array:
    """Return distinct 64-bit shingle hashes per text. Fewer than `width` words form one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(vocab_bytes, categorize=False)[words.codes]
    shingle_sets = []
    for start, end in pairwise(words.text_offsets.tolist()):
        span = max(min(width, end - start), 1)
        shingles = hashes[start : end - span + 1]
        for step in range(1, span):
            shingles = (
                shingles * _HASH_MULTIPLIER
                + hashes[start + step : end - span + 1 + step]
            )
        shingle_sets.append(distinct(shingles.view(np.int64)))
    return pa.array(shingle_sets, pa.list_(pa.int64()))


def compute_signatures(
    set_size: int, tokens: list[int], frequencies: list[int], config: SimilarityConfig
) -> dict[int, int]:
    """Return a set's prefix-filter signatures, each mapped to a lower bound on missing tokens.

    The bound is the number of tokens a candidate must lack if it shares no earlier signature.
    `tokens` holds only the tokens that also occur in other sets, in ascending order of frequency.

    Each class of frequent tokens is hash-partitioned into buckets, and class k yields the
    k-combinations within a bucket, keeping the signature count linear in `set_size`. Two sets can
    share up to k - 1 tokens per bucket without sharing a signature, so the prefix is extended to
    compensate. The smaller set of a pair determines the bucket count.
    """
    limits = config.class_limits
    min_overlap = config.least_overlap(set_size)
    tokens_per_bucket = max(_TOKENS_PER_CELL, (len(limits) + 1) ** 2)
    tiers = range(min_overlap.bit_length() - 1, set_size.bit_length())
    signatures: dict[int, int] = {}
    for num_buckets in {
        config.least_overlap(1 << tier) // tokens_per_bucket for tier in tiers
    }:
        buckets = defaultdict(list)
        num_missing = set_size - len(tokens)
        for token, frequency in zip(tokens, frequencies, strict=True):
            if num_missing > set_size - min_overlap:
                break
            class_index = bisect_left(limits, frequency) if num_buckets else 0
            bucket = buckets[class_index, token % num_buckets] if class_index else []
            for previous_tokens in combinations(bucket, class_index):
                signature = hash((*previous_tokens, token))
                signatures[signature] = min(
                    num_missing, signatures.get(signature, num_missing)
                )
            num_missing += len(bucket) >= class_index
            bucket.append(token)
    return signatures


def meets_jaccard_threshold(
    left: bytes, right: bytes, config: SimilarityConfig
) -> bool:
    """Check the exact Jaccard similarity against the threshold, using words rather than hashes."""
    left_set = _build_shingle_set(left, config.words)
    right_set = _build_shingle_set(right, config.words)
    overlap = len(left_set & right_set)
    return 100 * overlap >= config.percent * (len(left_set) + len(right_set) - overlap)


def _build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[step:] for step in range(min(width, len(words)))), strict=False)
    )
