"""Rule-based quality filter: remove non-prose lines, then reject documents that lose too much text.

All rules are per-row array expressions, so no shuffle is needed. Processing a text of n words takes
O(n log n) time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import (
    WORD_PATTERN,
    AliasedDocuments,
    with_non_inlined_columns,
    has_word,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
NOISE_PATTERN = r"[#*$%&<>]|[!?]{2}"
MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"

# Pre-check: a line without these characters has no noise or menu separators, and a single
# character class is much faster to match than those two patterns.
_NOISE_OR_SEPARATOR_PATTERN = r"[#*$%&<>!?|/»·›•]"

# Phrases found in legal footers, consent banners, sharing widgets and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our",
    "share this",
    "click here",
    "lorem ipsum",
)

_REPEAT_WINDOW = 3
_START_BITS = 32
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level filter thresholds. Ratios are percentages."""

    separators_per_100_words: int = 20
    noise_per_100_words: int = 50
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_max_words: int = 25
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add `clean_text`, the `kept` flag and the underlying quality metrics.

    A line containing a word is removed by the first matching rule, counted in `n_<reason>_lines`:
    `navigation` (two or more menu separators at high density), `boilerplate` (a short line with a
    boilerplate phrase) or `punctuation` (no terminal punctuation, or a high symbol-to-word ratio).
    `word_chars` counts the code points in all words, and `lost_chars` those in removed words.

    `base_failed` flags texts with too few words, or too many words (`n_repeat_words`) in repeated
    3-word windows. `n_symbols` counts `SYMBOL_PATTERN` matches, and `n_dup_lines` counts lines that
    contain a word and duplicate an earlier line. All metrics are computed on the original text. A
    document is `kept` unless `base_failed` is set or the loss exceeds `max_lost_percent`.

    Rows are evaluated independently. Null text counts as empty: all metrics are 0, `kept` is false.
    """
    aliased = AliasedDocuments(docs)
    text = F.coalesce("text", F.lit(""))
    df = with_non_inlined_columns(
        aliased.rows, lines=F.transform(F.split(text, "\n"), _tokenize_line)
    )
    df = with_non_inlined_columns(
        df,
        words=F.flatten("lines.words"),
        judged=F.transform("lines", lambda line: _evaluate_line(line, rules)),
    )
    # A plain column lets the sort use codegen, and Catalyst inlines nothing into the next step.
    df = df.withColumn("marks", _sorted_window_hashes(F.col("words")))
    df = with_non_inlined_columns(
        df, windows=_candidate_duplicate_windows(F.col("words"), F.col("marks"))
    )

    nonblank_lines = F.filter("judged.line", has_word)
    removed_lines = F.filter("judged", lambda line: line.fault.isNotNull())
    df = with_non_inlined_columns(
        df,
        n_words=_array_length(F.col("words")),
        word_chars=_array_sum(F.col("judged.chars")),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=_array_length(nonblank_lines)
        - _array_length(F.array_distinct(nonblank_lines)),
        n_repeat_words=_count_repeated_words(F.col("windows")),
        lost_chars=_array_sum(removed_lines.chars),
        clean_text=F.array_join(
            F.filter("judged", lambda line: line.fault.isNull()).line, "\n"
        ),
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    exceeds_loss_limit = 100 * F.col("lost_chars") > rules.max_lost_percent * F.col(
        "word_chars"
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~exceeds_loss_limit,
        **{
            f"n_{reason}_lines": _count_occurrences(F.col("judged.fault"), reason)
            for reason in _REJECT_REASONS
        },
    }
    return aliased.restore(
        df.withColumns(result_cols),
        *_METRIC_COLUMNS,
        *result_cols,
        "lost_chars",
        "clean_text",
    )


def _tokenize_line(line: Column) -> Column:
    return F.struct(
        line.alias("line"),
        F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0).alias("words"),
        (~line.rlike(_NOISE_OR_SEPARATOR_PATTERN)).alias("is_plain"),
    )


def _evaluate_line(tokenized_line: Column, rules: QualityRules) -> Column:
    """Return a struct of `line`, `chars` in its words and `fault` (the reject reason, or null)."""
    line = tokenized_line.line
    num_words = _array_length(tokenized_line.words)

    def count_matches(pattern: str) -> Column:
        matches = F.regexp_count(line, F.lit(pattern)).cast("long")
        return F.when(tokenized_line.is_plain, 0).otherwise(matches)

    separator_limit = F.greatest(rules.separators_per_100_words * num_words, F.lit(100))
    phrases = F.lit(list(rules.boilerplate)).cast("array<string>")
    has_phrase = F.exists(phrases, lambda phrase: F.lower(line).contains(phrase))
    is_noisy = (
        100 * count_matches(NOISE_PATTERN) > rules.noise_per_100_words * num_words
    )
    reject_reason = (
        F.when(num_words == 0, None)
        .when(
            100 * count_matches(MENU_SEPARATOR_PATTERN) > separator_limit, "navigation"
        )
        .when((num_words <= rules.boilerplate_max_words) & has_phrase, "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )
    num_chars = F.length(F.concat_ws("", tokenized_line.words))
    return F.struct(
        line.alias("line"), num_chars.alias("chars"), reject_reason.alias("fault")
    )


def _sorted_window_hashes(words: Column) -> Column:
    """Return sorted longs packing each window's hash (high bits) and start index (low bits).

    Packing both into one integer keeps the sort fast.
    """

    def pack_window(start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*_word_window(words, start)), _START_BITS
        ).bitwiseOR(start)

    last_start = F.size(words) - _REPEAT_WINDOW
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    return F.sort_array(F.transform(starts, pack_window))


def _candidate_duplicate_windows(words: Column, hashes: Column) -> Column:
    """Return `words` and `start` for windows with a repeated hash, sorted to group duplicates."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        window_text = F.concat_ws(" ", *_word_window(words, start))
        return F.struct(window_text.alias("words"), start.alias("start"))

    candidates = _filter_adjacent_duplicates(
        hashes, lambda x: F.shiftright(x, _START_BITS)
    )
    return F.sort_array(F.transform(candidates, unpack_window))


def _count_repeated_words(windows: Column) -> Column:
    starts = _filter_adjacent_duplicates(windows, lambda window: window.words).start
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return _array_length(F.array_distinct(F.flatten(positions)))


def _word_window(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(_REPEAT_WINDOW)]


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the items of a sorted array whose key equals that of an adjacent item."""

    def has_duplicate(item: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
        )
        return (key(item) == prev_key) | (key(item) == next_key)

    return F.filter(sorted_items, has_duplicate)


def _array_length(items: Column) -> Column:
    return F.size(items).cast("long")


def _count_occurrences(items: Column, value: str) -> Column:
    return _array_length(F.filter(items, lambda item: item == value))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
