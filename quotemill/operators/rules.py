"""Row-level validation rules. Parquet enforces no constraints, so the jobs apply these."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.sources.tables import PRICE_COLUMNS, PRICE_FEED

# Maximum length, in characters, of each string column in the warehouse.
MAX_LENGTHS = {
    "symbol": 10,
    "etf_name": 100,
    "category": 50,
    "index_tracked": 100,
    "currency": 10,
}

# Exclusive upper bound on the absolute value of a stored price.
PRICE_LIMIT = 100_000_000


class Rule(NamedTuple):
    """A validation rule: the problem name, a SQL predicate matching violations, and the column."""

    problem: str
    condition: str
    column: str | None = None


def required(column: str) -> Rule:
    return Rule("missing", f"{column} IS NULL", column)


def max_length_rule(column: str) -> Rule:
    return Rule("too_long", f"length({column}) > {MAX_LENGTHS[column]}", column)


def fits_price(column: str) -> Rule:
    return Rule("overflow", f"abs({column}) >= {PRICE_LIMIT}", column)


FEED_RULES = [
    *map(required, PRICE_FEED.columns),
    max_length_rule("symbol"),
    *map(fits_price, PRICE_COLUMNS),
]
FUND_RULES = [max_length_rule(column) for column in MAX_LENGTHS]
RANGE_RULES = [
    Rule("open_outside_range", "open > high OR open < low"),
    Rule("close_outside_range", "close > high OR close < low"),
]
VALID_BAR_RULES = [Rule("low_not_positive", "low <= 0"), *RANGE_RULES]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates any of the rules; never null."""
    return F.expr(" OR ".join(f"({rule.condition})" for rule in rules)).eqNullSafe(True)


def violated_rules(rules: Sequence[Rule]) -> Column:
    """Return an array with the `column_name` and `problem` of every rule that a row violates."""
    violations = [
        F.when(
            F.expr(rule.condition),
            F.struct(
                F.lit(rule.column).cast("string").alias("column_name"),
                F.lit(rule.problem).alias("problem"),
            ),
        )
        for rule in rules
    ]
    return F.array_compact(F.array(*violations))


def find_violations(
    df: DataFrame, rules: Sequence[Rule], *id_cols: Column | str
) -> DataFrame:
    """Return one row per input row and violated rule: `id_cols`, `column_name` and `problem`."""
    return df.filter(violates_any(rules)).select(
        *id_cols, F.inline(violated_rules(rules))
    )
