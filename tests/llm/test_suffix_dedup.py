"""Tests for substring deduplication against a brute-force count of every window."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.kernels.bwt import (
    build_shard,
    remove_intervals,
    find_repeated_intervals,
)
from quotemill.llm.kernels.minimizers import Segmenter
from quotemill.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.brute_force import repeated_spans
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00a\xff"), min_size=12, max_size=60
).map(bytes)


def assert_matches_brute_force(
    frame, rows: list[tuple], window: int, **options
) -> None:
    texts = [(text or "").encode() for _, text in rows]
    expected = Counter()
    for (doc_id, _), text, spans in zip(
        rows, texts, repeated_spans(texts, window), strict=True
    ):
        removed = {offset for span in spans for offset in range(*span)}
        kept_bytes = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )
        expected[doc_id, tuple(spans), kept_bytes] += 1
    actual = find_repeats(frame(rows), window, **options).collect()
    assert (
        Counter((r.doc_id, tuple(r.spans), bytes(r.kept_bytes)) for r in actual)
        == expected
    )


def test_spans_have_exact_byte_offsets(frame):
    ascii_text = generate_text(3, 400, "abcdefg")
    texts = [
        f"{generate_text(seed, 90)} {generate_text(1, 120)} {generate_text(-seed - 99, 9)}"
        for seed in range(10, 20)
    ]
    texts += [
        f"<{ascii_text[:400]}>",
        f"[{ascii_text[:400]}]",
        f"<{ascii_text[500:899]}>",
        f"[{ascii_text[500:899]}]",
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "ab" * 50_000,
        generate_text(4, 100),
        generate_text(4, 100),
        generate_text(5, 100) * 2,
    ]
    texts += [
        f"é{generate_text(6, 100)}é",
        f"ĩ{generate_text(6, 100)}è",
        generate_text(8, 20_000),
        generate_text(8, 6_000),
    ]
    assert_matches_brute_force(frame, [*EDGE_CASE_ROWS, *enumerate(texts, 100)], 400)


def test_frequent_passage_is_split_across_buckets(frame, cluster_like):
    passage = generate_text(1, 12)
    texts = [
        f"{generate_text(n, 9)}{passage[n % 7 :]}{generate_text(n + 900, 9)}"
        for n in range(2, 150)
    ]
    assert_matches_brute_force(
        frame, [*EDGE_CASE_ROWS, *enumerate(texts, 100)], 24, bucket_bytes=64
    )


def test_remove_repeats_keeps_valid_utf8_and_drops_emptied_documents(frame):
    rows = [
        (1, f"one é{'ab' * 5}é two"),
        (2, f"three ĩ{'ab' * 5}è"),
        (3, "ab" * 5),
        (4, None),
    ]
    deduped_df = remove_repeats(frame(rows, spans=["a", "b", "c", "d"]), window=10)
    assert sorted(deduped_df.collect()) == [
        (1, "one  two", "a"),
        (2, "three ", "b"),
        (4, None, "d"),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=3), min_size=1),
    st.integers(1, 12),
)
def test_repeats_from_merged_bwt_shards_match_brute_force(shards, window):
    texts = [text for shard in shards for text in shard]
    bwt_shards = [build_shard(shard, np.ones(len(shard), int)) for shard in shards]
    intervals = list(zip(*find_repeated_intervals(bwt_shards, window), strict=True))
    spans = [
        remove_intervals(
            text,
            [(start, end) for text_index, start, end in intervals if text_index == i],
        )["spans"]
        for i, text in enumerate(texts)
    ]
    assert spans == repeated_spans(texts, window)


def test_bwt_matches_textbook_example():
    assert build_shard([b"ban", b"ana"], np.ones(2, int)).transform == b"annb\x00aa"


@given(SMALL_ALPHABET_BYTES, st.integers(1, 8), st.integers(1, 8))
def test_equal_windows_get_equal_keys(text, size_a, size_b):
    ngram_size, window = sorted([size_a, size_b])
    keys, starts = {}, []
    for segment in Segmenter(window, ngram_size).segments(text):
        window_starts = range(segment.start, segment.end - window + 1)
        windows = [text[start : start + window] for start in window_starts]
        assert all(
            keys.setdefault(content, segment.key) == segment.key for content in windows
        )
        assert segment.recurs or len(set(windows)) == len(windows)
        starts += window_starts
    assert starts == list(range(len(text) - window + 1))


def test_rejects_zero_length_window(frame):
    with pytest.raises(ValueError, match="window"):
        find_repeats(frame([]), window=0)
