"""Test line filtering rules on handwritten pages, and text metrics against brute-force counts."""

import random
from collections import Counter

from quotemill.llm.quality_rules import QualityRules, clean_lines
from tests.llm.brute_force import text_metrics
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def sentence(start: int, n_words: int) -> str:
    return " ".join(f"w{number:03}" for number in range(start, start + n_words)) + "."


def test_metrics_match_brute_force(frame):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é🙂",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += [
        generate_text(1, 100_000),
        "x " * 50_000,
        "a b c",
        "a b c\na b c",
        "a a a a",
    ]
    # Both thresholds are inclusive: exactly 50% repeated words passes, as does exactly 50 words.
    texts += [
        f"{sentence(0, 15)} {sentence(100, n_unique)} {sentence(0, 15)}"
        for n_unique in (29, 30)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, sentence(0, 49), sentence(0, 50)], 100),
    ]

    actual = clean_lines(frame(rows)).select("doc_id", *METRIC_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, *text_metrics(text)) for i, text in rows
    )


def test_rules_remove_matching_lines_and_preserve_prose(frame):
    valid_lines = [
        sentence(0, 60),
        "",
        'She asked: "Is 3 < 4?" and left',
        "这是一句话。",
        "Tea | coffee?",
    ]
    navigation = ["Home | News | About us.", "Start » Shop » Shoes"]
    boilerplate = ["© 2024 Example. All Rights Reserved."]
    punctuation = ["Latest posts", "BUY!! NOW!! $$$ cheap."]
    page = "\n".join(
        [*navigation, valid_lines[0], *punctuation, *valid_lines[1:], *boilerplate]
    )
    (actual,) = clean_lines(frame([(1, page)])).collect()

    assert actual.clean_text == "\n".join(valid_lines) and actual.kept
    assert (actual.n_navigation_lines, actual.n_boilerplate_lines) == (2, 1)
    assert actual.n_punctuation_lines == 2
    assert actual.lost_chars == len(
        "".join(navigation + boilerplate + punctuation).replace(" ", "")
    )


def test_rejects_document_exceeding_max_lost_percent(frame):
    """The sentence has 201 non-whitespace characters, so 134 more are exactly 40% of the total."""
    rows = [
        (lost_chars, f"{sentence(0, 50)}\n{'x' * lost_chars}")
        for lost_chars in (134, 135)
    ]
    assert clean_lines(frame(rows)).filter("kept").select("doc_id").collect() == [
        (134,)
    ]
    lenient_rules = QualityRules(max_lost_percent=50, boilerplate=())
    assert clean_lines(frame(rows), lenient_rules).filter("kept").count() == 2
