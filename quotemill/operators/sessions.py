"""Gap detection and forward fill over trading sessions, defined as dates with a benchmark bar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import fund_history_window
from quotemill.operators.benchmark import BENCHMARK
from quotemill.sources.scratch import materialize


def find_missing_sessions(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Find each range of consecutive sessions missing between a fund's first and last bars.

    Gaps are derived from the session numbers of adjacent bars, avoiding a fund-session cross join.
    """
    session_index = _build_session_index(prices, benchmark)
    fund_window = fund_history_window()
    is_first_or_last = (
        F.lag("price_date").over(fund_window).isNull()
        | F.lead("price_date").over(fund_window).isNull()
    )
    # A bar on a non-session date does not split a gap, but can bound one as the first or last bar.
    bounds = (
        prices.select("symbol", "price_date")
        .join(session_index, "price_date")
        .withColumn("is_bound", F.col("is_session") | is_first_or_last)
        .filter("is_bound")
    )
    gaps = bounds.select(
        "symbol",
        (F.col("sessions_through") + 1).alias("first"),
        F.lead("sessions_before").over(fund_window).alias("last"),
    )
    return (
        gaps.filter("first <= last")
        .join(_get_session_dates(session_index, "first", "gap_start"), "first")
        .join(_get_session_dates(session_index, "last", "gap_end"), "last")
        .selectExpr(
            "symbol", "gap_start", "gap_end", "last - first + 1 AS missed_sessions"
        )
    )


def forward_fill_closing_prices(
    prices: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Forward-fill each fund's close over all sessions in its date range, and rebase it to 100."""
    session_index = _build_session_index(prices, benchmark)
    fund_window = fund_history_window()
    bars = prices.select("symbol", "price_date", "close").join(
        session_index, "price_date"
    )
    fill_ranges = bars.select(
        "symbol",
        F.col("price_date").alias("source_date"),
        "close",
        F.first("close").over(fund_window).alias("first_close"),
        (F.col("sessions_before") + 1).alias("first"),
        F.coalesce(
            F.lead("sessions_before").over(fund_window), "sessions_through"
        ).alias("last"),
    )
    rebased = F.try_divide(
        F.col("close").cast("double") * 100, F.col("first_close").cast("double")
    )
    return (
        fill_ranges.filter("first <= last")
        .withColumn("session", F.explode(F.sequence("first", "last")))
        .join(_get_session_dates(session_index, "session", "full_date"), "session")
        .select(
            "symbol",
            "full_date",
            "source_date",
            "close",
            (F.col("full_date") != F.col("source_date")).alias("is_filled"),
            rebased.alias("rebased_close"),
        )
    )


def _build_session_index(prices: DataFrame, benchmark: str) -> DataFrame:
    """Count sessions before and through each price date; the result is small enough to broadcast."""
    sessions_through = F.count_if("is_session").over(Window.orderBy("price_date"))
    dates = prices.groupBy("price_date").agg(
        F.max(F.col("symbol") == benchmark).alias("is_session")
    )
    sessions_before = sessions_through - F.col("is_session").cast("int")
    numbered = dates.withColumns(
        {"sessions_through": sessions_through, "sessions_before": sessions_before}
    )
    return F.broadcast(materialize(numbered))


def _get_session_dates(
    session_index: DataFrame, number_col: str, date_col: str
) -> DataFrame:
    sessions = session_index.filter("is_session")
    return sessions.select(
        F.col("sessions_through").alias(number_col), F.col("price_date").alias(date_col)
    )
