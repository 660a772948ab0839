"""Test held-out accuracy of the three classifiers. The insults are made up for the tests."""

import random

import numpy as np
import pytest

from quotemill.llm.kernels.linear import fit_linear, logistic, squared_hinge
from quotemill.llm.kernels.subsequences import Landmarks
from quotemill.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from quotemill.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    threshold_by_quantile,
)
from quotemill.llm.sampling import SampleLimits, sample_examples
from quotemill.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.brute_force import subsequence_kernel
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

# Synthetic languages; the first two differ by one syllable.
SYLLABLES = {
    "es": ["ca", "lo", "mi", "ra", "ción"],
    "pt": ["ca", "lo", "mi", "ra", "ção"],
    "de": ["sch", "ung", "ei", "ber", "keit"],
    "nl": ["sch", "ij", "oo", "ber", "heid"],
    "zz": ["жу", "ки", "ло"],
}
INSULTS = ["blorptwit", "dunderfump", "grubwazzock"]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def test_identifies_languages_within_and_across_families(frame):
    languages = [*SYLLABLES] * 30
    rows = [
        (100 + n, generate_text(n, 40, SYLLABLES[code]))
        for n, code in enumerate(languages)
    ]
    train_df = frame(
        [*rows[:100], *EDGE_CASE_ROWS], lang=[*languages[:100], "xx", "xx", *[None] * 8]
    )
    model = fit_language_model(train_df)
    assert {
        family: classifier.names for family, classifier in model.languages.items()
    } == {
        "germanic": ["de", "nl"],
        "romance": ["es", "pt"],
        "zz": ["zz"],
    }

    # The text starts in Spanish; only the long suffix makes it classify as Dutch.
    mixed_row = (
        999,
        f"{generate_text(1, 300, SYLLABLES['es'])} {generate_text(2, 50_000, SYLLABLES['nl'])}",
    )
    non_alpha_rows = [*EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS[-1]]
    test_df = frame([*rows[100:], mixed_row, *non_alpha_rows])
    actual = identify_language(test_df, model).collect()
    assert [row.lang_pred for row in actual] == [*languages[100:], "nl", *["und"] * 4]
    assert all(0.5 < row.score <= 1 for row in actual[:-4]) and actual[-1].score == 0
    assert drop_unidentified(test_df, model).collect() == [*rows[100:], mixed_row]


def test_language_id_handles_single_language_or_empty_training_set(frame):
    docs = frame([(1, "some words"), (2, None)], lang=["en", "de"])
    for train_df, expected in [(docs, ("en", 1.0)), (docs.limit(0), ("und", 0.0))]:
        actual = identify_language(docs, fit_language_model(train_df)).select(
            "lang_pred", "score"
        )
        assert actual.collect() == [expected, ("und", 0.0)]


def test_quality_model_learns_preferences_and_thresholds_by_quantile(spark, frame):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:12] * 40,
    ]
    texts = [generate_text(n, 30 + n % 90) for n in range(300)]
    rows = [
        (n, text if n % 4 else corruptions[n % 3](text))
        for n, text in enumerate(texts, 100)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n, _ in rows[:200]),
        (None, 1),
        (100, None),
        (9999, 0),
    ]
    docs = frame([*rows, (999, generate_text(1, 20_000)), *EDGE_CASE_ROWS])
    scored_df = score_quality(
        docs, fit_quality_model(docs, make_labels_df(spark, labels))
    )

    actual = threshold_by_quantile(scored_df).collect()
    assert len(actual) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    held_out = [row for row in actual if row.doc_id in range(300, 400)]
    assert sum(row.predicted == (row.doc_id % 4 > 0) for row in held_out) >= 97
    top_decile_df = threshold_by_quantile(scored_df, reject_share=0.9).filter(
        "predicted = 1"
    )
    assert top_decile_df.count() == pytest.approx(0.1 * len(actual), abs=2)


def test_detects_insults_when_obfuscated_or_late_in_long_text(spark, frame):
    def make_text(seed: int, insult: str = "", n_words: int = 60) -> str:
        syllables = ["ka", "lo", "mi", "der", "it", "un", "or", "wa"]
        return f"{generate_text(seed, n_words, syllables)} {insult} {generate_text(seed + 999, 10, syllables)}"

    rng = random.Random(0)
    rows = [
        (n, make_text(n, "" if n % 3 else rng.choice(INSULTS), 5 + n))
        for n in range(150)
    ]
    labels = [(n, int(n % 3 == 0 or n == 1)) for n in range(150)]
    model = fit_toxicity_model(
        frame([*rows, *EDGE_CASE_ROWS[3:5]]), make_labels_df(spark, labels)
    )

    obfuscated = [
        "BLORPTWIT!",
        "b.l.o.r.p.t.w.i.t",
        "d u n d e r f u m p",
        "dunderxfump",
    ]
    obfuscated += ["grubwaazzock", "grub-wazz0ock", "blorptwits"]
    toxic = [
        make_text(500 + n, insult) for n, insult in enumerate(INSULTS + obfuscated)
    ]
    toxic += [
        make_text(600, ". ".join(INSULTS), 20_000),
        make_text(601, INSULTS[1], 2_000),
        INSULTS[0],
    ]
    clean = [
        *(make_text(n) for n in range(700, 740)),
        make_text(800, n_words=20_000),
        *dict(EDGE_CASE_ROWS).values(),
    ]
    actual = score_toxicity(frame(list(enumerate(toxic + clean))), model).collect()
    assert [row.predicted for row in actual] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= row.score <= 1 for row in actual)
    assert all(row.score == 0 for row in actual if not (row.text or "").strip())


@pytest.mark.parametrize(
    "labels", [[], [(5, 0), (1, 0)], [(5, 1), (1, 1)], [(1, 1), (2, 0)]]
)
def test_degenerate_labels_produce_valid_scores(spark, frame, labels):
    docs = frame(EDGE_CASE_ROWS)
    labels = make_labels_df(spark, labels)
    toxicity = score_toxicity(docs, fit_toxicity_model(docs, labels))
    quality = threshold_by_quantile(
        score_quality(docs, fit_quality_model(docs, labels))
    )
    assert all(0 <= row.score <= 1 for row in toxicity.collect())
    assert [row.predicted for row in quality.collect()] == [1] * len(EDGE_CASE_ROWS)


def test_landmark_projection_matches_gap_weighted_subsequence_kernel():
    words = ["banana", "bandana", "nab", "a", "", "žluť🙂", "aaaaaaa"]
    actual = Landmarks(words).project(words, np.eye(len(words)))
    expected = [[subsequence_kernel(a, b) for b in words] for a in words]
    assert actual == pytest.approx(np.array(expected), abs=1e-6)


@pytest.mark.parametrize("loss", [logistic, squared_hinge])
def test_fit_linear_converges_to_near_zero_gradient(loss):
    features = np.random.default_rng(0).normal(0.3, 1, (200, 8))
    weights = fit_linear(features, loss, 2.0)
    assert np.abs(weights + 2.0 * loss(features @ weights)[1] @ features).max() < 0.02


def test_sample_is_bounded_balanced_and_independent_of_partitioning(frame):
    rows = [(n, f"text {n:05}") for n in range(2000)]
    docs = frame(
        rows, label=["rare" if n < 5 else None if n < 50 else "common" for n, _ in rows]
    )
    sample = sample_examples(docs, SampleLimits(rows=100))
    assert (
        sample.labels.count("rare") == 5 and 30 <= sample.labels.count("common") <= 95
    )
    assert sample == sample_examples(docs.repartition(7), SampleLimits(rows=100))
    assert (
        sample_examples(docs, SampleLimits(rows=100, text_bytes=205)).texts
        == sample.texts[:20]
    )
