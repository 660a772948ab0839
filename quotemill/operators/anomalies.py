"""Anomaly checks that span multiple bars: share splits and prices duplicated across funds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import fund_history_window
from quotemill.operators.rules import VALID_BAR_RULES, violates_any
from quotemill.operators.skew import Salting
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import BAR_KEY, PRICE_COLUMNS

# Split and reverse-split ratios, each mapped to its matching tolerance in percent.
# Small ratios have tight tolerances because ordinary market moves can be just as large.
SPLIT_RATIOS = {
    (5, 4): 1,
    (4, 3): 1,
    (3, 2): 2,
    (5, 2): 2,
    **{
        (numerator, 1): 3
        for numerator in (2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
    },
}


def detect_suspected_splits(prices: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Detect likely splits, which appear as overnight gains or losses in unadjusted prices.

    The price must change by one of `SPLIT_RATIOS` between consecutive bars at most `max_gap_days`
    apart (a long weekend by default). To exclude bad ticks, both bars must be valid and close within
    25% of their open. `old_shares` convert to `new_shares`, which is smaller in a reverse split.
    """
    is_valid = ~violates_any(VALID_BAR_RULES) & F.expr("abs(close - open) * 4 <= open")
    fund_window = fund_history_window()
    prev_close = F.col("previous_close")
    open_price = F.col("open")
    jumps = prices.withColumns(
        {
            "previous_close": F.lag(F.when(is_valid, F.col("close"))).over(fund_window),
            "gap": F.datediff("price_date", F.lag("price_date").over(fund_window)),
        }
    ).filter(
        is_valid
        & (F.col("gap") <= max_gap_days)
        & (6 * F.abs(open_price - prev_close) > open_price)
    )
    ratio = _match_split_ratio(
        F.greatest(prev_close, open_price), F.least(prev_close, open_price)
    )
    new_shares, old_shares = (
        F.col("ratio")[condition.cast("int")]
        for condition in (prev_close < open_price, prev_close > open_price)
    )
    return (
        jumps.withColumn("ratio", ratio)
        .filter("ratio IS NOT NULL")
        .select(
            *BAR_KEY,
            prev_close,
            open_price,
            new_shares.alias("new_shares"),
            old_shares.alias("old_shares"),
            (new_shares / old_shares).alias("shares_per_share"),
        )
    )


def _match_split_ratio(higher: Column, lower: Column) -> Column:
    """Return the [numerator, denominator] in `SPLIT_RATIOS` matching the price ratio, or null."""
    matches = [
        F.when(
            100 * F.abs(higher * denominator - lower * numerator)
            <= tolerance_pct * numerator * lower,
            F.lit([numerator, denominator]),
        )
        for (numerator, denominator), tolerance_pct in SPLIT_RATIOS.items()
    ]
    return F.coalesce(*matches)


def detect_duplicate_bars(prices: DataFrame, min_bars: int = 20) -> DataFrame:
    """Find funds with at least `min_bars` bars duplicated in other funds, e.g. by a symbol mix-up.

    To avoid generating all pairs, each duplicate bar is matched only to the lowest other symbol
    that shares it, and `same_as` is the most frequent match. Bars with no high-low range are
    excluded because inactive funds can match by chance.
    """
    match_keys = ["price_date", *PRICE_COLUMNS]
    bars = prices.filter("high > low").select("symbol", *match_keys)
    salting = Salting.measure(bars, match_keys, ["symbol"])
    bar_groups = bars.groupBy(*match_keys).agg(
        F.min("symbol").alias("partner"), F.count("*").alias("funds")
    )
    matches = salting.join(
        bars, bar_groups.filter("funds > 1"), only_if="symbol != partner"
    )
    matches = materialize(matches.drop("funds"))
    reverse_matches = matches.groupBy(
        F.col("partner").alias("symbol"), *match_keys
    ).agg(F.min("symbol"))
    return (
        matches.union(reverse_matches)
        .groupBy("symbol", "partner")
        .agg(
            F.count("*").alias("bars"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
        .groupBy("symbol")
        .agg(
            F.min(F.struct(-F.col("bars"), "partner"))["partner"].alias("same_as"),
            F.sum("bars").alias("equal_bars"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(F.col("equal_bars") >= min_bars)
    )
