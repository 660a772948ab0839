"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import Counter
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def jaccard_components(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) for each row."""
    shingles = [shingle_set(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(component: int) -> int | None:
        ids = (
            row[0]
            for row, label in zip(rows, labels, strict=True)
            if label == component
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(s), get_min_doc_id(label))
        for row, s, label in zip(rows, shingles, labels, strict=True)
    ]


def repeated_spans(texts: list[bytes], window: int) -> list[list[tuple[int, int]]]:
    """Return the maximal byte spans covered by repeated windows in each text."""
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    spans = []
    for text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                covered[start : start + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def text_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, key in enumerate(trigrams)
        if counts[key] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 50 or 100 * len(covered) > 50 * len(words),
    )


def subsequence_kernel(first: str, second: str, decay: float = 0.8) -> float:
    """Return the cubed cosine similarity of two words' 3-subsequences (at most 2 skipped chars)."""

    def extract_features(word: str) -> Counter:
        features = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            if (skipped := indices[2] - indices[0] - 2) <= 2:
                features[tuple(f" {word} "[i] for i in indices)] += decay**skipped
        return features

    def dot(a: str, b: str) -> float:
        return sum(
            value * extract_features(b)[key]
            for key, value in extract_features(a).items()
        )

    norm = (dot(first, first) * dot(second, second)) ** 0.5
    return (dot(first, second) / norm) ** 3 if norm else 0.0
