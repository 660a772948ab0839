"""A Bradley-Terry model of text quality: P(a beats b) = sigmoid(strength(a) - strength(b))."""

import math
from dataclasses import dataclass
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits, whitespace
from typing import Self

import numpy as np

from quotemill.llm.kernels.linear import fit_linear, logistic

_LOSS_WEIGHT_PER_TEXT = 1.0
_MIN_SCALE = 0.05

# Each character class contributes one feature, based on its relative frequency in the text.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    whitespace,
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "#*$%&",
    "<>{}[]=",
    "@/\\_~^+",
    "\"'()-",
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in char_class for byte in range(256)] for char_class in _CHAR_CLASSES],
    float,
)


def style_features(text: str) -> np.ndarray:
    """Compute character-class, length and repetition features that require no vocabulary."""
    data = text.encode()
    words = data.lower().split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_count = max(len(words), 1)
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    char_class_counts = _CHAR_CLASS_MATRIX @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256
    )
    return np.array(
        [
            *np.sqrt(char_class_counts / max(len(data), 1)),
            math.log(word_count),
            1 / math.sqrt(word_count),
            math.log1p(len(text) / word_count),
            math.log1p(word_count / max(len(lines), 1)),
            math.log1p(len(set(words))) / math.log1p(word_count),
            math.sqrt(sum(map(eq, words, words[1:])) / word_count),
            1 - (len(trigrams) + 1) / max(word_count - 1, 1),
            1 - (len(set(lines)) + 1) / (len(lines) + 1),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model over style features, with a strength of 0 at the decision boundary."""

    weights: np.ndarray
    border: float

    @classmethod
    def fit(cls, texts: list[str], winners: np.ndarray, losers: np.ndarray) -> Self:
        """Fit on preference pairs in which `texts[winners[i]]` is preferred to `texts[losers[i]]`."""
        if not len(winners):
            return cls(np.zeros_like(style_features("")), 0.0)
        features = np.array([style_features(text) for text in texts])
        scales = np.maximum(features.std(axis=0), _MIN_SCALE)
        differences = (features[winners] - features[losers]) / scales
        loss_weight = _LOSS_WEIGHT_PER_TEXT * len(texts) / len(winners)
        weights = fit_linear(differences, logistic, loss_weight) / scales
        return cls(
            *_calibrate_weights(
                weights, features[winners] @ weights, features[losers] @ weights
            )
        )

    def strength(self, text: str | None) -> float:
        return float(style_features(text or "") @ self.weights - self.border)


def _calibrate_weights(
    weights: np.ndarray, winner_scores: np.ndarray, loser_scores: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return weights and a threshold that map scores to log-odds of winning, preserving order."""
    median = np.median([winner_scores, loser_scores])
    class_features = [
        np.column_stack([scores - median, np.ones(len(scores))])
        for scores in (winner_scores, loser_scores)
    ]
    slope, intercept = fit_linear(
        np.concatenate([class_features[0], -class_features[1]]), logistic, 1.0
    )
    return slope * weights, float(slope * median - intercept)
