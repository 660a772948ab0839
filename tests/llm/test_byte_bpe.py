"""Test byte-level BPE against tiktoken as the reference implementation."""

import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    load_vocabulary,
    reencode,
    round_trip,
)
from quotemill.llm.kernels import words
from quotemill.llm.kernels.prefix_bpe import (
    PrefixTable,
    Vocabulary,
    encode_texts,
    reencode_text,
)
from quotemill.llm.queries import BYTE_RANKS_FILE, get_tokenizer_path
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

TEXT_FRAGMENTS = [
    "the",
    "ing",
    "a",
    "aa",
    "'s",
    "'LL",
    "é",
    "漢",
    "🙂",
    "12",
    "٣",
    "--",
    "=",
    ".",
    "\x00",
]
SPACES = [" ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", " ", "​", "́"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS + SPACES), max_size=30).map("".join)


@cache
def vocabularies(name: str = BYTE_RANKS_FILE) -> tuple[Vocabulary, tiktoken.Encoding]:
    vocab = load_vocabulary(get_tokenizer_path(name))
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": vocab.ranks,
        "special_tokens": {},
    }
    return vocab, tiktoken.Encoding(name, **options)


def test_token_ids_match_tiktoken_and_round_trip(frame):
    vocab, reference = vocabularies()
    long_word = "".join(random.Random(0).choices("abcdé", k=20_000))
    rows = [
        *EDGE_CASE_ROWS,
        (7, generate_text(1, 30_000)),
        (8, long_word),
        (9, "-" * 3000),
        (10, " " * 3000),
    ]
    actual = decode(encode(frame(rows), vocab), vocab).collect()
    assert (
        len(actual) == len(rows) and actual == round_trip(frame(rows), vocab).collect()
    )
    for row in actual:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_encoding_matches_tiktoken_on_generated_texts(name, texts):
    vocab, reference = vocabularies(name)
    actual = encode_texts(vocab, pa.array(texts, pa.string())).to_pylist()
    assert actual == [reference.encode_ordinary(text) for text in texts]


def test_prefix_table_encodes_every_prefix():
    vocab, reference = vocabularies()
    table = PrefixTable(vocab)
    word = "unbelievablenessesaaaaaaaaaaing"
    for end, letter in enumerate(word, 1):
        table.append(letter.encode())
        assert table.ids() == reference.encode_ordinary(word[:end])


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_reencode_after_edit_matches_full_encode(prefix, old, new, suffix):
    vocab, reference = vocabularies()
    old_ids = reference.encode_ordinary(prefix + old + suffix)
    text = prefix + new + suffix
    assert reencode_text(vocab, old_ids, text) == reference.encode_ordinary(text)


def test_reencode_after_append_matches_full_encode(frame):
    vocab, reference = vocabularies()
    appended_df = encode(frame(EDGE_CASE_ROWS), vocab).withColumn(
        "text", F.concat("text", F.lit("ing on"))
    )
    for row in reencode(appended_df, vocab).collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 45)
    word_cache, cache_misses = words.WordCache(), []

    def compute_lengths(uncached_words: pa.Array) -> pa.Array:
        cache_misses.append(uncached_words.to_pylist())
        return pa.array([len(word) for word in cache_misses[-1]], pa.int64())

    for batch in (["a", "bb"], ["ccc", "a", "dddd"], ["a"]):
        assert word_cache.apply(compute_lengths, pa.array(batch)).to_pylist() == [
            len(word) for word in batch
        ]
    assert cache_misses == [["a", "bb"], ["ccc", "dddd"], ["a"]]
