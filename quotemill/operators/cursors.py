"""Incremental load cursors: the last loaded date (high-water mark) for each symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import Salting
from quotemill.sources.tables import BAR_KEY


def filter_after_cursor(feed: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return distinct records dated after their symbol's cursor, or all if it has no cursor."""
    symbol_salting = Salting.measure(feed, ["symbol"], ["feed_id"])
    records = feed.dropna(subset=BAR_KEY)
    if symbol_salting.is_hot is not None:
        # Duplicates get the same salt, so deduplicate hot keys before the join to avoid skew.
        records = (
            records.filter(symbol_salting.is_hot)
            .distinct()
            .union(records.filter(~symbol_salting.is_hot))
        )
    return symbol_salting.join(
        records, cursors, "left_anti", "price_date <= last_loaded_date"
    ).distinct()


def advance_cursors(
    cursors: DataFrame, bars: DataFrame, updated_at: Column
) -> DataFrame:
    """Advance each cursor to its symbol's latest bar, taking that bar's `updated_at` if it moves.

    A cursor never moves back, so backfills are safe.
    """
    latest = bars.groupBy("symbol").agg(
        F.max("price_date").alias("latest"),
        F.max_by(updated_at, "price_date").alias("stamp"),
    )
    should_advance = F.expr("last_loaded_date IS NULL OR latest > last_loaded_date")
    return cursors.join(latest, "symbol", "full").select(
        "symbol",
        F.greatest("last_loaded_date", "latest").alias("last_loaded_date"),
        F.when(should_advance, F.col("stamp"))
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
    )


def reconcile_cursors(cursors: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each symbol's cursor with its stored bars.

    A cursor that is behind causes bars to be reloaded; one that is ahead causes them to be skipped.
    """
    cursors = cursors.select("symbol", "last_loaded_date")
    cursor = F.col("last_loaded_date")
    latest_bar_date = F.col("latest_bar_date")
    stored_stats = (
        prices.join(cursors, "symbol", "left")
        .groupBy("symbol")
        .agg(
            F.max("price_date").alias("latest_bar_date"),
            F.count_if(cursor.isNull() | (F.col("price_date") > cursor)).alias(
                "later_bars"
            ),
        )
    )
    state = (
        F.when(cursor.isNull(), "no_cursor")
        .when(latest_bar_date.isNull(), "no_bars")
        .when(cursor < latest_bar_date, "behind")
        .when(cursor > latest_bar_date, "ahead")
        .otherwise("in_step")
    )
    return cursors.join(stored_stats, "symbol", "full").select(
        "symbol",
        cursor,
        latest_bar_date,
        state.alias("state"),
        F.coalesce("later_bars", F.lit(0)).alias("bars_after_cursor"),
    )
