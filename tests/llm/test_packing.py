"""Test that sequence packing preserves all token IDs in order and minimizes the cost of cuts."""

from functools import partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm.kernels.cuts import CutCosts, find_optimal_cuts
from quotemill.llm.packing import assemble_sequences, pack_documents, tokenize
from quotemill.llm.queries import WORD_TOKENIZER_FILE, get_tokenizer_path
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def unpack_tokens(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u2").tolist()


def test_packed_sequences_preserve_token_ids_in_order(frame):
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    texts = [generate_text(seed, 5 * seed) for seed in range(1, 40)]
    texts += [
        generate_text(0, 20_000),
        "no stop " * 900,
        "x" * 5000,
        "a ́b ́ ΑΣ Σ it'S İİ x",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)][::-1]
    packed = pack_documents(
        tokenize(frame(rows), path, end_id=1), window=512, windows_per_run=16
    )
    chunks = sorted(
        packed.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    documents, sequences = [], {}
    for chunk in chunks:
        if chunk.start == 0:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        ids, sequence = unpack_tokens(chunk.token_ids), sequences.setdefault(
            chunk.sequence_id, []
        )
        assert (chunk.doc_id, chunk.start) == (documents[-1][0], len(documents[-1][2]))
        assert (chunk.offset, chunk.length) == (len(sequence), len(ids))
        documents[-1][2].extend(ids)
        sequence.extend(ids)

    encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    docs_with_eos = [(i, [*encode(text or "").ids, 1]) for i, text in rows]
    assert sorted(documents, key=repr) == sorted(
        ((i, len(ids), ids) for i, ids in docs_with_eos), key=repr
    )
    non_null_ids = sorted(i for i, _ in rows if i is not None)
    assert [i for i, _, _ in documents] == [None, None, *non_null_ids]
    assert list(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) <= 512
    assert sum(map(len, sequences.values())) > 0.94 * 512 * len(sequences)

    assembled = assemble_sequences(packed, window=512).collect()
    assert {
        row.sequence_id: unpack_tokens(row.token_ids) for row in assembled
    } == sequences
    assert all(
        row.padding == 512 - len(sequences[row.sequence_id]) for row in assembled
    )


@pytest.mark.parametrize(
    ("penalty", "expected"),
    [(9, [[1] * 6 + [2] * 3, [2] * 3 + [3] * 6]), (11, [[1] * 6, [2] * 6, [3] * 6])],
)
def test_splits_document_only_if_saved_padding_exceeds_penalty(
    frame, penalty, expected
):
    """Splitting the second document after its first sentence saves one 10-token window."""
    docs = frame(
        [(3, ""), (1, ""), (2, ""), (4, "")],
        token_ids=[[3] * 6, [1] * 6, [2] * 6, None],
        doc_tokens=[6, 6, 6, None],
        sentence_ends=[None, [], [3], None],
    )
    chunks = pack_documents(docs, window=10, costs=CutCosts(between_sentences=penalty))
    assert [
        row.token_ids for row in sorted(assemble_sequences(chunks, 10).collect())
    ] == expected


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(segments):
    offsets = [0, *accumulate(length for length, _ in segments)]
    penalty_by_offset = dict(
        zip(offsets, [0, *(penalty for _, penalty in segments)], strict=True)
    )

    def compute_cost(cuts) -> float:
        fits = all(end - start <= 8 for start, end in pairwise(cuts))
        return (
            sum(8 - (b - a) + penalty_by_offset[b] for a, b in pairwise(cuts))
            if fits
            else np.inf
        )

    candidates = (
        c for count in range(len(segments)) for c in combinations(offsets[1:-1], count)
    )
    actual = find_optimal_cuts(offsets, list(penalty_by_offset.values()), 8)
    assert (actual[0], actual[-1]) == (0, offsets[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *cuts, offsets[-1]]) for cuts in candidates
    )


def test_rejects_tokenizer_that_encodes_whitespace(frame):
    with pytest.raises(ValueError, match="white space"):
        tokenize(frame([]), get_tokenizer_path("byte_bpe_50k.json"), end_id=1)
