"""Split a sequence of documents into windows at minimum cost, preserving token order."""

from collections import deque
from dataclasses import dataclass

import numpy as np

from quotemill.llm.kernels.words import distinct, subdivide_offsets


@dataclass(frozen=True)
class CutCosts:
    """Cut penalties, measured in padding tokens. Cuts at document boundaries have no penalty.

    Sentences longer than `longest_sentence` tokens may also be cut at multiples of that length.
    """

    between_sentences: int = 8
    inside_sentence: int = 32
    longest_sentence: int = 64


def find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, window: int, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions, including both ends of the sequence, and their penalties."""
    boundaries = distinct(np.concatenate([doc_offsets, sentence_ends]))
    positions = subdivide_offsets(boundaries, min(costs.longest_sentence, window))
    penalties = np.full(len(positions), costs.inside_sentence)
    penalties[np.searchsorted(positions, boundaries)] = costs.between_sentences
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions, penalties


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> np.ndarray:
    """Return the cuts that minimise padding plus penalties, including the first and last position.

    Uses dynamic programming over all i within one window of j:

        cost[j] = min(cost[i] + positions[i]) + window - positions[j] + penalties[j]

    A monotonic queue ordered by cost[i] + positions[i] keeps the best i at the front.
    """
    queue = deque([(positions[0], 0)])
    predecessors = [0] * len(positions)
    for end in range(1, len(positions)):
        while positions[end] - positions[queue[0][1]] > window:
            queue.popleft()
        min_value, predecessors[end] = queue[0]
        value = min_value + window + penalties[end]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return np.array([positions[cut] for cut in reversed(path)])
