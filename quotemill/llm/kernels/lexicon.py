"""Cached tokenization that encodes each distinct word once rather than on every occurrence."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quotemill.llm.kernels.words import (
    WordCache,
    lengths_to_offsets,
    sentence_offsets,
    split_words,
)

_WORDS_PER_CALL = 100
_PROBE_TEXT = "It's  one line,\n and\t2 more."

# Most words match this pattern. If the probes show that the tokenizer only lowercases them and
# splits off trailing punctuation, they are passed directly to its model, which is 4x faster.
_PLAIN_WORD_PATTERN = r"^[A-Za-z]+[.,]?$"
_PLAIN_WORD_PROBES = (ascii_lowercase, f"{ascii_uppercase}.", "CamelCase,", "a")


class CachedWordTokenizer:
    """Wrapper that caches token ids per word for a tokenizer that discards whitespace."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self.tokenizer = tokenizer
        self.end_id = end_id
        per_word_ids = [
            token_id
            for word in _PROBE_TEXT.split()
            for token_id in self._encode(word).ids
        ]
        if self._encode(_PROBE_TEXT).ids != per_word_ids:
            raise ValueError(
                "The tokenizer must encode each word alone and drop white space"
            )
        max_token_id = max(end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._memo = WordCache()
        self._has_shortcut = all(
            self._encode_plain(word) == self._encode(word).ids
            for word in _PLAIN_WORD_PROBES
        )

    def tokenize(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's packed token ids (ending in `end_id`), token count and sentence ends."""
        words = split_words(texts)
        ids = self._memo.apply(self._ids_of, words.vocabulary).take(words.codes)
        word_starts = ids.offsets.to_numpy()
        flat_ids = ids.values.to_numpy()
        text_starts = word_starts[words.text_offsets]
        sentence_bounds = word_starts[sentence_offsets(words)]
        terminated_ids = np.insert(flat_ids, text_starts[1:], self.end_id)
        token_counts = np.diff(text_starts) + 1
        packed_ids = [
            chunk.tobytes()
            for chunk in np.split(terminated_ids, lengths_to_offsets(token_counts)[1:])[
                :-1
            ]
        ]
        slice_starts = np.searchsorted(sentence_bounds, text_starts, "right")
        slice_ends = np.searchsorted(sentence_bounds, text_starts)
        sentence_ends = [
            sentence_bounds[slice_starts[i] : slice_ends[i + 1]] - text_starts[i]
            for i in range(len(texts))
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(packed_ids, pa.binary()),
                pa.array(token_counts, pa.int64()),
                pa.array(sentence_ends, pa.list_(pa.int32())),
            ],
            ["token_ids", "doc_tokens", "sentence_ends"],
        )

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _encode_plain(self, word: str) -> list[int]:
        parts = (word,) if word.isalpha() else (word[:-1], word[-1])
        return [
            token.id
            for part in parts
            for token in self.tokenizer.model.tokenize(part.lower())
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & self._has_shortcut
        other_words = words.filter(~is_plain)
        plain_words = words.filter(is_plain).to_pylist()
        batch_starts = range(0, max(len(other_words), 1), _WORDS_PER_CALL)
        ids = [
            self._encode_words(other_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        ids.append(pa.array(map(self._encode_plain, plain_words), ids[0].type))
        order = np.argsort(is_plain, kind="stable")
        return pa.concat_arrays(ids).take(np.argsort(order))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._encode(" ".join(words.to_pylist()))
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, self.dtype))
