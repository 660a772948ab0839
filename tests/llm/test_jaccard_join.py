"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from quotemill.llm.kernels.shingles import SimilarityConfig, compute_signatures
from tests.llm.brute_force import jaccard_components
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    base = generate_text(0, 120)
    texts = [apply_random_edits(base, rng.randint(1, 6), rng) for _ in range(150)]
    texts += [
        f"{generate_text(seed, 10 + seed % 30)} {generate_text(1, 100)}"
        for seed in range(100, 160)
    ]
    texts += [
        make_numbered_words(1000 + 10 * step, 1100 + 10 * step) for step in range(6)
    ]
    # Sharing 75 of 100 shingles meets the similarity threshold; sharing 74 does not.
    texts += [
        make_numbered_words(0, 104),
        make_numbered_words(0, 79),
        make_numbered_words(200, 304),
        make_numbered_words(200, 278),
    ]
    texts += [
        "Two Words",
        "two\twords",
        "two words more",
        "ÉCOLE x",
        "école x",
        base,
        base,
    ]
    texts += [
        generate_text(7, 20_000),
        apply_random_edits(generate_text(7, 20_000), 100, rng),
        "a " * 500,
        "a " * 9,
    ]
    return [*EDGE_CASE_ROWS, (4, EDGE_CASE_ROWS[3][1].upper()), *enumerate(texts, 100)]


def test_clusters_match_brute_force(frame, cluster_like):
    rows = make_corpus()
    actual = cluster_near_duplicates(frame(rows)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert Counter(map(tuple, actual.collect())) == Counter(jaccard_components(rows))


def test_keeps_exactly_one_row_per_cluster(frame):
    rows = [
        *EDGE_CASE_ROWS,
        (9, make_numbered_words(0, 100)),
        (8, make_numbered_words(0, 99)),
        (None, make_numbered_words(0, 98)),
    ]
    docs = frame(rows, first_id=list(range(len(rows))))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert {row.first_id for row in deduped_df.collect()} in (
        {0, 1, 2, 3, 4, duplicate_id, 7, 8, 9, 11} for duplicate_id in (5, 6)
    )


@settings(max_examples=400, deadline=None)
@given(
    common=st.integers(1, 150),
    extra=st.tuples(st.integers(0, 40), st.integers(0, 40)),
    limits=st.sampled_from([(), (2,), (5,), (3, 6)]),
    seed=st.integers(0, 10**6),
)
def test_sets_at_threshold_share_signature_within_overlap_bounds(
    common, extra, limits, seed
):
    rng = random.Random(seed)
    config = SimilarityConfig(
        percent=100 * common // (common + sum(extra)), class_limits=limits
    )

    def make_tokens(count: int, min_frequency: int) -> list[tuple[int, int]]:
        return [
            (rng.randint(min_frequency, 9), rng.getrandbits(62)) for _ in range(count)
        ]

    shared, signatures = make_tokens(common, 2), []
    for count in extra:
        frequencies, hashes = zip(
            *sorted(t for t in shared + make_tokens(count, 1) if t[0] > 1)
        )
        signatures.append(
            compute_signatures(common + count, hashes, frequencies, config)
        )
    left, right = signatures
    assert any(
        left[key] <= extra[0] and right[key] <= extra[1] for key in left.keys() & right
    )


def test_frequent_tokens_are_indexed_in_pairs_with_linear_signature_count():
    rng = random.Random(0)
    tokens = [rng.getrandbits(62) for _ in range(20_000)]
    single_signatures = {hash((token,)) for token in tokens}
    assert (
        compute_signatures(20_000, tokens, [2] * 20_000, SimilarityConfig()).keys()
        <= single_signatures
    )
    pair_signatures = compute_signatures(
        20_000, tokens, [1_000] * 20_000, SimilarityConfig()
    )
    assert not pair_signatures.keys() & single_signatures and len(
        pair_signatures
    ) < 3 * len(tokens)


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
