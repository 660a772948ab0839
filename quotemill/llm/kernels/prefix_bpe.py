"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, 2023). Among the tokens that are suffixes of a given prefix,
exactly one is therefore compatible with the last token of the preceding bytes. A table of these
last tokens is enough to recover the encoding of every prefix.
"""

import math
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quotemill.llm.kernels.words import WordCache, lengths_to_offsets

_MAX_CACHED_PAIRS = 300_000


class Vocabulary:
    """BPE token ranks and the pre-tokenization regex, whose matches are encoded separately."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.memo = WordCache()
        self._verdicts: dict[tuple[int | None, int], bool] = {}

    def can_follow(self, left: int | None, right: int) -> bool:
        """Return whether BPE reproduces the pair from its bytes. `left=None` starts a pre-token."""
        is_valid = self._verdicts.get((left, right))
        if is_valid is None:
            if len(self._verdicts) >= _MAX_CACHED_PAIRS:
                self._verdicts.clear()
            pair = [self.tokens[rank] for rank in (left, right) if rank is not None]
            is_valid = self._verdicts[left, right] = (
                self._merged(b"".join(pair)) == pair
            )
        return is_valid

    def _merged(self, data: bytes) -> list[bytes]:
        parts = [data[index : index + 1] for index in range(len(data))]
        while len(parts) > 1:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


class PrefixTable:
    """The last token of every prefix of `data`. Appending never changes existing entries."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self._last: list[int | None] = [None]

    def append(self, suffix: bytes) -> None:
        get_rank = self.vocabulary.ranks.get
        can_follow = self.vocabulary.can_follow
        self.data += suffix
        data, last_tokens = self.data, self._last
        for end in range(len(last_tokens), len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = get_rank(data[start:end])
                if token is not None and can_follow(last_tokens[start], token):
                    last_tokens.append(token)
                    break

    def change_to(self, data: bytes) -> None:
        """Update the table for `data`, reusing the entries for the common prefix."""
        prefix_length = 0
        for old, new in zip(self.data, data, strict=False):
            if old != new:
                break
            prefix_length += 1
        self.data = data[:prefix_length]
        del self._last[prefix_length + 1 :]
        self.append(data[prefix_length:])

    def ids(self) -> list[int]:
        """Return the token IDs for `data`. An exact vocabulary match is encoded as one token."""
        if self.data and self.data in self.vocabulary.ranks:
            return [self.vocabulary.ranks[self.data]]
        ids = []
        end = len(self.data)
        tokens = self.vocabulary.tokens
        while end:
            ids.append(token := self._last[end])
            end -= len(tokens[token])
        return ids[::-1]


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text as token IDs, sorting distinct pre-tokens to reuse common prefixes."""

    def encode_pretokens(unique_pretokens: pa.Array) -> pa.Array:
        order = pc.sort_indices(unique_pretokens).to_numpy()
        table = PrefixTable(vocabulary)
        ids = []
        offsets = [0]
        for pretoken in unique_pretokens.take(order).to_pylist():
            table.change_to(pretoken)
            ids += table.ids()
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.int32)).take(
            np.argsort(order)
        )

    splits = [
        pa.array(vocabulary.pattern.findall(text), pa.binary())
        for text in texts.to_pylist()
    ]
    pretokens = (
        pa.chunked_array(splits, pa.binary()).combine_chunks().dictionary_encode()
    )
    ids = vocabulary.memo.apply(encode_pretokens, pretokens.dictionary).take(
        pretokens.indices
    )
    text_offsets = ids.offsets.take(lengths_to_offsets([len(text) for text in splits]))
    return pa.ListArray.from_arrays(text_offsets, ids.values)


def reencode_text(vocabulary: Vocabulary, old_ids: list[int], text: str) -> list[int]:
    """Encode `text`, reusing a previous version's IDs for unchanged pre-tokens at either end."""
    old_tokens = [vocabulary.tokens[token] for token in old_ids]
    old, new = (
        [pretoken.encode() for pretoken in vocabulary.pattern.findall(version)]
        for version in (b"".join(old_tokens).decode(), text)
    )
    prefix = commonprefix([old, new])
    suffix = commonprefix([old[len(prefix) :][::-1], new[len(prefix) :][::-1]])
    ends = lengths_to_offsets([len(token) for token in old_tokens])
    start, stop = np.searchsorted(
        ends, [sum(map(len, prefix)), ends[-1] - sum(map(len, suffix))]
    )
    table, changed_ids = PrefixTable(vocabulary), []
    for pretoken in new[len(prefix) : len(new) - len(suffix)]:
        table.change_to(pretoken)
        changed_ids.append(table.ids())
    return [*old_ids[:start], *chain.from_iterable(changed_ids), *old_ids[stop:]]


def decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """Decode each list of token IDs to bytes, preserving null lists as nulls."""
    tokens = np.array(vocabulary.tokens, object)
    decoded = [
        b"".join(tokens[row.values.to_numpy()]) if row.is_valid else None for row in ids
    ]
    return pa.array(decoded, pa.binary())
