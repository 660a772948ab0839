"""Toxicity classification with a sentence-level SVM on Nystroem subsequence-kernel features."""

import random
from dataclasses import dataclass, field
from itertools import pairwise
from string import ascii_lowercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.kernels.linear import fit_linear, logistic, sigmoid, squared_hinge
from quotemill.llm.kernels.subsequences import Landmarks, Sentences, split_sentences
from quotemill.llm.kernels.words import WordCache, distinct

_LOSS_WEIGHT = 1.0
_STEM_LENGTHS = (3, 4, 5, 6, 7, 9, 12)
_SENTENCES_PER_BATCH = 2_000

# Sentences above this margin add to a text's toxicity; clearly clean ones score -1 or below.
_MARGIN_THRESHOLD = -0.5


@dataclass(frozen=True)
class SentenceSVM:
    """Sentence classifier whose margin is `bias` plus a weighted sum of landmark kernel values."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    memo: WordCache = field(default_factory=WordCache)

    @classmethod
    def fit(
        cls, sentences: Sentences, is_toxic: np.ndarray, landmark_count: int
    ) -> Self:
        """Fit on all sentences of clean texts and the toxic-text sentences with an indicator word."""
        is_indicator = _find_toxic_indicators(sentences, is_toxic)
        labels = np.where(is_toxic[sentences.text_of], 0, -1)
        labels[sentences.sentence[is_indicator]] = 1

        toxic_word_ids = sentences.word[is_indicator]
        clean_word_ids = sentences.word[labels[sentences.sentence] < 0]
        landmarks = _select_landmarks(
            sentences.vocabulary, toxic_word_ids, clean_word_ids, landmark_count
        )
        whitening = _inverse_matrix_sqrt(
            landmarks.project(landmarks.words, np.eye(len(landmarks.words)))
        )
        augmented_words = _augment_with_insertions(
            sentences.vocabulary.take(toxic_word_ids).to_pylist()
        )
        features = _build_signed_features(
            sentences, labels, augmented_words, landmarks, whitening
        )
        weights = fit_linear(features, squared_hinge, _LOSS_WEIGHT)
        return cls(landmarks, whitening @ weights[:-1], float(weights[-1]))

    def evidence(self, sentences: Sentences, text_count: int) -> np.ndarray:
        """Return calibration features per text: log toxicity, log sentence count and an intercept."""
        word_scores = self.memo.apply(
            lambda words: pa.array(
                self.landmarks.project(words.to_pylist(), self.weights)
            ),
            sentences.vocabulary,
        )
        margins = (
            np.bincount(sentences.sentence, word_scores.to_numpy()[sentences.word])
            + self.bias
        )
        # Squaring makes one clear insult outweigh the many weak matches in a long text.
        excess = (margins - _MARGIN_THRESHOLD).clip(0)
        toxicity = np.bincount(sentences.text_of, (1 + excess) ** 2 - 1, text_count)
        sentence_counts = np.bincount(sentences.text_of, minlength=text_count)
        return np.column_stack(
            [np.log1p(toxicity), np.log1p(sentence_counts), np.ones(text_count)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM with a logistic `calibration` that maps its output to per-text probabilities."""

    machine: SentenceSVM
    calibration: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], landmark_count: int) -> Self:
        examples = list(dict.fromkeys(zip(texts, labels, strict=True)))
        sentences = split_sentences(
            pa.array([text for text, _ in examples], pa.string())
        )
        is_toxic = np.array([label for _, label in examples], bool)
        svm = SentenceSVM.fit(sentences, is_toxic, landmark_count)
        signed_features = (
            svm.evidence(sentences, len(examples)) * np.where(is_toxic, 1, -1)[:, None]
        )
        svm.memo.clear()
        return cls(svm, fit_linear(signed_features, logistic, _LOSS_WEIGHT))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability; 0 if it has no words or no toxic word was learned."""
        features = self.machine.evidence(split_sentences(texts), len(texts))
        is_scorable = (features[:, 1] > 0) & bool(self.machine.landmarks.words)
        return sigmoid(features @ self.calibration) * is_scorable


def _find_toxic_indicators(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the (sentence, word) pairs that explain their text's toxic label.

    A word's weight is the log-likelihood ratio that nearly all texts containing its stem are toxic,
    maximised over stem lengths. An indicator needs at least half the maximum weight in its text.
    Unless the text is a single sentence, it must also exceed what chance would allow for that many
    words. This keeps the model from learning from mislabelled texts.
    """
    text_ids = sentences.text_of[sentences.sentence]
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    log_ratios = np.where(is_toxic, np.log(0.9 / base_rate + 0.1), np.log(0.1))
    weights = np.full(len(text_ids), -np.inf)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            sentences.vocabulary, 0, length
        ).dictionary_encode()
        stem_ids = stems.indices.to_numpy()[sentences.word]
        text_stem_keys = distinct((text_ids << 32) | stem_ids)
        weights = np.maximum(
            weights,
            np.bincount(text_stem_keys & 0xFFFFFFFF, log_ratios[text_stem_keys >> 32])[
                stem_ids
            ],
        )

    max_weights = np.zeros(len(is_toxic))
    np.maximum.at(max_weights, text_ids, weights)
    is_significant = weights - log_ratios[text_ids] >= np.log(
        np.bincount(text_ids)[text_ids]
    )
    is_single_sentence = np.bincount(sentences.text_of)[text_ids] == 1
    return (
        is_toxic[text_ids]
        & (2 * weights >= max_weights[text_ids])
        & (is_significant | is_single_sentence)
    )


def _select_landmarks(
    vocabulary: pa.Array,
    toxic_word_ids: np.ndarray,
    clean_word_ids: np.ndarray,
    count: int,
) -> Landmarks:
    """Select the most frequent toxic words, plus frequent, similar clean words as hard negatives."""

    def select_top_words(scores: np.ndarray, limit: int) -> list[str]:
        order = np.argsort(-scores, kind="stable")[:limit]
        return vocabulary.take(order[scores[order] > 0]).to_pylist()

    toxic_words = select_top_words(np.bincount(toxic_word_ids), count - count // 3)
    similarity = Landmarks(toxic_words).project(
        vocabulary.to_pylist(), np.ones(len(toxic_words))
    )
    clean_counts = np.bincount(clean_word_ids, minlength=len(vocabulary))
    return Landmarks(
        list(
            dict.fromkeys(
                toxic_words
                + select_top_words(
                    similarity**2 * clean_counts, count - len(toxic_words)
                )
            )
        )
    )


def _augment_with_insertions(words: list[str]) -> list[str]:
    """Generate additional toxic examples by inserting a random letter into each word."""
    rng = random.Random(0)
    positions = (rng.randint(0, len(word)) for word in words)
    return [
        word[:position] + rng.choice(ascii_lowercase) + word[position:]
        for word, position in zip(words, positions, strict=True)
    ]


def _inverse_matrix_sqrt(gram_matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    above_tolerance = eigenvalues > 1e-5
    return (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)


def _build_signed_features(
    sentences: Sentences,
    labels: np.ndarray,
    toxic_words: list[str],
    landmarks: Landmarks,
    whitening: np.ndarray,
) -> np.ndarray:
    """Build Nystroem features with an intercept column, multiplying each row by its label.

    Rows for labelled sentences come first, followed by rows for `toxic_words`.
    """
    is_labelled = labels[sentences.sentence] != 0
    num_labelled = np.count_nonzero(labels)
    word_ids = sentences.word[is_labelled]
    offsets = np.flatnonzero(
        np.diff(sentences.sentence[is_labelled], prepend=-1, append=-2)
    )
    features = np.ones(
        (num_labelled + len(toxic_words), whitening.shape[1] + 1), np.float32
    )
    for start, end in pairwise(
        [*range(0, num_labelled, _SENTENCES_PER_BATCH), num_labelled]
    ):
        unique_ids, inverse = np.unique(
            word_ids[offsets[start] : offsets[end]], return_inverse=True
        )
        word_features = landmarks.project(
            sentences.vocabulary.take(unique_ids).to_pylist(), whitening
        )
        sentence_starts = offsets[start:end] - offsets[start]
        features[start:end, :-1] = np.add.reduceat(
            word_features[inverse], sentence_starts
        )
    features[:num_labelled] *= labels[labels != 0, None]
    features[num_labelled:, :-1] = landmarks.project(toxic_words, whitening)
    return features
