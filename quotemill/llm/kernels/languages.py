"""Language identification with two levels of one-vs-one linear SVMs over hashed byte n-grams."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from quotemill.llm.kernels.linear import fit_linear, squared_hinge

UNDETERMINED = "und"

_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 4
_LOSS_WEIGHT = 10.0
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def ngram_features(text: str) -> np.ndarray:
    """Return the square roots of the hashed 1- to 4-gram relative frequencies (a unit vector)."""
    symbols = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY), np.uint8
    )
    is_letter = symbols != _SPACE
    symbols = symbols[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])].astype(
        np.uint32
    )
    ngrams = symbols
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
        counts += np.bincount(buckets, minlength=len(counts))
        ngrams = (ngrams[:-1] << 8) | symbols[length:]
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of `names`, in `combinations` order. The first is the positive class."""

    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        classes = sorted(set(labels.tolist()))
        weights = []
        for positive, negative in combinations(classes, 2):
            signed_features = np.concatenate(
                [features[labels == positive], -features[labels == negative]]
            )
            weights.append(fit_linear(signed_features, squared_hinge, _LOSS_WEIGHT))
        return cls(
            classes, np.array(weights, np.float32).reshape(-1, features.shape[1])
        )

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the highest minimum pairwise margin and that margin's probability.

        A class that wins all its pairwise comparisons is always selected. Ties go to the first
        class. Under squared hinge loss, the margin estimates 2 * probability - 1.
        """
        min_margins = dict.fromkeys(self.names, 1.0)
        margins = (self.weights @ features).tolist()
        for (positive, negative), margin in zip(
            combinations(self.names, 2), margins, strict=True
        ):
            min_margins[positive] = min(min_margins[positive], margin)
            min_margins[negative] = min(min_margins[negative], -margin)
        prediction = max(min_margins, key=min_margins.__getitem__)
        return prediction, max(0.0, (1 + min_margins[prediction]) / 2)


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical classifier that predicts the language family, then the language within it."""

    families: OneVsOneClassifier | None
    languages: dict[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        texts: list[str],
        languages: list[str],
        family_by_language: Mapping[str, str],
    ) -> Self:
        valid_indices = [i for i, text in enumerate(texts) if has_letter(text)]
        if not valid_indices:
            return cls(None, {})
        features = np.array([ngram_features(texts[i]) for i in valid_indices])
        labels = np.array([languages[i] for i in valid_indices], object)
        families = np.array(
            [family_by_language.get(label, label) for label in labels], object
        )
        classifiers_by_family = {
            family: OneVsOneClassifier.fit(
                features[families == family], labels[families == family]
            )
            for family in set(families)
        }
        return cls(OneVsOneClassifier.fit(features, families), classifiers_by_family)

    def identify(self, text: str | None) -> tuple[str, float]:
        if self.families is None or not has_letter(text):
            return UNDETERMINED, 0.0
        features = ngram_features(text)
        family, family_probability = self.families.winner(features)
        language, language_probability = self.languages[family].winner(features)
        return language, family_probability * language_probability
