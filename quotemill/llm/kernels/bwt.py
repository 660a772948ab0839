"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them to find repeated substrings.

The merge follows Holt and McMillan (2014): it refines the interleave (the merged order of the
shards' rows) using increasingly long prefixes. Rows in the same block after refinement to depth d
share a d-byte prefix (Egidi and Manzini, 2017). Here, each pass multiplies the depth.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np

from quotemill.llm.kernels.words import lengths_to_offsets

# Symbols are byte values plus one; 0 is reserved for the end-of-text sentinel.
_SYMBOL_BITS = 9
_KEY_BITS = 63
_SYMBOLS_PER_KEY = _KEY_BITS // _SYMBOL_BITS


class Shard(NamedTuple):
    """The BWT of concatenated segments, with each segment's first row, length and copy count."""

    transform: bytes
    first_rows: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray


def build_shard(segments: list[bytes], copy_counts: np.ndarray) -> Shard:
    _raise_mmap_threshold()
    text = np.frombuffer(b"".join(segments), np.uint8)
    lengths = np.array([len(segment) for segment in segments])
    ranks = _suffix_ranks(text)
    transform = np.zeros(len(ranks), np.uint8)
    transform[ranks[1:]] = text
    return Shard(
        transform.tobytes(),
        ranks[lengths_to_offsets(lengths)[:-1]],
        lengths,
        copy_counts,
    )


def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so glibc reuses smaller ones instead of remapping them.

    The passes create many short-lived arrays and would otherwise spend a third of their time
    remapping memory.
    """
    np.empty(30 << 20, np.uint8)


def _suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank all suffixes, including the empty one, comparing longer prefixes until no ties remain."""
    size = len(text) + 1
    symbols = np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(_SYMBOLS_PER_KEY, np.int64)]
    )
    keys = _pack_sort_keys(
        (symbols[offset : offset + size] for offset in range(_SYMBOLS_PER_KEY)),
        _SYMBOL_BITS,
    )

    ranks, depth, bits = np.empty(size, np.int64), _SYMBOLS_PER_KEY, size.bit_length()
    tied, rows = np.arange(size), np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[tied] = np.maximum.accumulate(rows * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied, rows, parts = tied[still_tied], rows[still_tied], range(_KEY_BITS // bits)
        keys = _pack_sort_keys(
            (ranks.take(tied + part * depth, mode="clip") for part in parts), bits
        )
        depth *= len(parts)
    return ranks


def _pack_sort_keys(parts: Iterable[np.ndarray], bits: int) -> np.ndarray:
    """Pack `parts` into integer keys that sort like tuples. Each part must fit in `bits` bits."""
    return reduce(lambda acc, part: (acc << bits) | part, parts)


def find_repeated_intervals(shards: list[Shard], window: int) -> tuple[np.ndarray, ...]:
    """Return (segment, start, end) arrays for runs of windows that occur more than once overall.

    Segments are numbered consecutively across shards and weighted by their copy counts.
    """
    _raise_mmap_threshold()
    shard_offsets = lengths_to_offsets([len(shard.transform) for shard in shards])
    shards_with_offsets = list(zip(shards, shard_offsets, strict=False))
    first_symbols, next_rows = map(
        np.concatenate,
        zip(
            *(_build_inverse_lf_map(*pair) for pair in shards_with_offsets), strict=True
        ),
    )
    blocks = compute_merged_blocks(first_symbols, next_rows, window)

    window_counts = np.concatenate([shard.lengths for shard in shards]) - window + 1
    first_rows = np.concatenate(
        [shard.first_rows + offset for shard, offset in shards_with_offsets]
    )
    window_blocks = blocks[_traverse_suffix_rows(next_rows, first_rows, window_counts)]
    copy_counts = np.repeat(
        np.concatenate([shard.copies for shard in shards]), window_counts
    )
    is_repeated = np.bincount(window_blocks, copy_counts)[window_blocks] > 1

    # Pad before each segment and after the last so that runs cannot cross segment boundaries.
    boundaries = np.flatnonzero(
        np.diff(np.insert(is_repeated, lengths_to_offsets(window_counts), False))
    )
    padded_offsets = lengths_to_offsets(window_counts + 1)
    segment_ids = np.searchsorted(padded_offsets, boundaries[::2], "right") - 1
    return (
        segment_ids,
        boundaries[::2] - padded_offsets[segment_ids],
        boundaries[1::2] - padded_offsets[segment_ids] + window - 1,
    )


def _build_inverse_lf_map(
    shard: Shard, row_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and the row of its next suffix (the inverse LF mapping)."""
    symbols = np.frombuffer(shard.transform, np.uint8).astype(np.uint16) + 1
    symbols[shard.first_rows[0]] = 0
    next_rows = np.argsort(symbols, kind="stable")
    first_symbols = symbols[next_rows].astype(np.int64)
    next_rows[0] = 0
    return first_symbols, next_rows + row_offset


def compute_merged_blocks(
    first_symbols: np.ndarray, next_rows: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return each row's block id in the merged order.

    Rows share a block if their first `prefix_length` symbols match. Each pass splits the blocks by
    the block ids of later suffixes, using as many as fit in a sort key.
    """
    blocks, depth, jumps = first_symbols, 1, {1: next_rows}
    while depth < prefix_length:
        bits = int(blocks.max()).bit_length()
        offsets = {
            min(part * depth, prefix_length - depth)
            for part in range(1, _KEY_BITS // bits)
        }
        lookahead_blocks = [
            blocks.take(_compose_jumps(jumps, offset)) for offset in sorted(offsets)
        ]
        blocks, depth = _dense_rank(
            _pack_sort_keys([blocks, *lookahead_blocks], bits)
        ), depth + max(offsets)
    return blocks


def _compose_jumps(jumps: dict[int, np.ndarray], stride: int) -> np.ndarray:
    """Return the jump table that advances each row by `stride` symbols, memoized in `jumps`."""
    if stride not in jumps:
        longest = max(
            cached_stride for cached_stride in jumps if cached_stride < stride
        )
        jumps[stride] = jumps[longest].take(_compose_jumps(jumps, stride - longest))
    return jumps[stride]


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key.

    Each shard's rows are already sorted, so the stable sort only merges one run per shard.
    """
    interleave = np.argsort(keys, kind="stable")
    keys = keys[interleave]
    ranks = np.zeros(len(keys), np.int64)
    ranks[interleave[1:]] = np.cumsum(keys[1:] != keys[:-1])
    return ranks


def _traverse_suffix_rows(
    next_rows: np.ndarray, first_rows: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the rows of each segment's first `counts` suffixes, in text order."""
    longest_first = np.argsort(-counts)
    rows = first_rows[longest_first]
    offsets = lengths_to_offsets(counts)[longest_first]
    suffix_rows = np.empty(counts.sum(), np.int64)
    for step, num_active in enumerate(
        np.searchsorted(-counts[longest_first], -np.arange(counts.max()))
    ):
        suffix_rows[offsets[:num_active] + step] = rows[:num_active]
        rows = next_rows[rows[:num_active]]
    return suffix_rows


def remove_intervals(data: bytes, intervals: list[tuple[int, int]]) -> dict:
    """Remove `intervals` from `data`; return the merged `spans` and the remaining bytes and text."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(intervals):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
    remaining_chunks = [
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]
    text = "".join(chunk.decode(errors="ignore") for chunk in remaining_chunks)
    return {"spans": spans, "kept_bytes": b"".join(remaining_chunks), "kept_text": text}
