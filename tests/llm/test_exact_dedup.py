"""Test that exact deduplication is correct regardless of Bloom filter size."""

import hashlib
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from quotemill.llm import exact_dedup
from quotemill.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    mark_copies,
)
from tests.llm.brute_force import lower_ascii
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

LONG_TEXT = generate_text(1, 50_000, "abc")
TEXTS = [
    "Été Hot",
    "Été hot",
    "été hot",
    "K",
    "k",
    "K",
    "a b",
    "a  b",
    LONG_TEXT,
    LONG_TEXT.upper(),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate([*TEXTS, *["a flood"] * 60], 100),
    (None, "A FLOOD"),
]


@pytest.mark.parametrize("filter_words", [1, MAX_FILTER_WORDS])
def test_duplicate_groups_match_brute_force(frame, cluster_like, filter_words):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in ROWS:
        groups[lower_ascii(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (i, ids[0], len(ids), rank == 0, digest) for rank, i in enumerate(ids)
        )

    actual = mark_copies(frame(ROWS), filter_words).drop("text")
    assert Counter(map(tuple, actual.collect())) == expected


def test_bloom_filter_excludes_most_unique_texts_from_grouping(frame):
    rows = [(n, f"text {n % 2900}") for n in range(3000)]
    with patch.object(exact_dedup, "_group", wraps=exact_dedup._group) as group_spy:
        deduped_df = drop_exact_duplicates(frame(rows, kept=["mine"] * len(rows)))
    assert 200 <= group_spy.call_args.args[0].count() < 220
    assert sorted(deduped_df.collect()) == [(*row, "mine") for row in rows[100:]]
