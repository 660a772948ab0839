"""Per-fund price trends: resampled bars, moving averages and drawdowns.

Prices are used as stored, including bad ticks, and are not adjusted for splits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import fund_history_window
from quotemill.functions.decimals import percent_change, overflow_safe_sum
from quotemill.sources.tables import BAR_KEY


def resample_bars(
    prices_df: DataFrame, grains: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Roll up daily bars to each grain, with the return from the period's first to last close."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.trunc("price_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    last_close = F.max_by("close", "price_date")
    return (
        prices_df.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.min_by("open", "price_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            last_close.alias("close"),
            overflow_safe_sum("volume").alias("total_volume"),
            F.count("*").alias("trading_days"),
            percent_change(F.min_by("close", "price_date"), last_close).alias(
                "return_pct"
            ),
        )
    )


def compute_moving_average_trend(
    prices_df: DataFrame, short_period: int = 20, long_period: int = 50
) -> DataFrame:
    """Compute short and long moving averages of the close, the trend direction and trend changes.

    Both periods are measured in bars.
    """
    history_window = fund_history_window()
    running_window = history_window.rowsBetween(Window.unboundedPreceding, 0)

    def rolling_sum(num_bars: int) -> Column:
        lagged_total = F.coalesce(
            F.lag("total", num_bars).over(history_window), F.lit(0)
        )
        return F.when(F.col("bars") >= num_bars, F.col("total") - lagged_total)

    # Cross-multiply the sums so that the comparison is exact for any pair of periods.
    scaled_diff = F.col("short_sum") * long_period - F.col("long_sum") * short_period
    trend = (
        F.when(scaled_diff > 0, "up")
        .when(scaled_diff < 0, "down")
        .when(scaled_diff == 0, "flat")
    )
    trend_changed = (F.col("trend") != F.lag("trend").over(history_window)).eqNullSafe(
        True
    )
    return (
        prices_df.select(*BAR_KEY, "close")
        .withColumns(
            {
                "total": F.sum("close").over(running_window),
                "bars": F.count("*").over(running_window),
            }
        )
        .withColumns(
            {
                "short_sum": rolling_sum(short_period),
                "long_sum": rolling_sum(long_period),
            }
        )
        .select(
            *BAR_KEY,
            "close",
            (F.col("short_sum") / short_period)
            .cast("decimal(14,6)")
            .alias("short_avg"),
            (F.col("long_sum") / long_period).cast("decimal(14,6)").alias("long_avg"),
            trend.alias("trend"),
        )
        .withColumn("turned", trend_changed)
    )


def compute_max_drawdown(prices_df: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown in percent, with its peak, trough and recovery dates.

    Non-positive closes are excluded. Ties resolve to the earliest drawdown.
    """
    close = F.col("close")
    peak = F.col("peak")
    price_date = F.col("price_date")
    running_window = fund_history_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = fund_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = F.struct(
        percent_change(peak, close).alias("change"),
        price_date.alias("trough_date"),
        "peak_date",
        peak,
    )
    has_recovered = (price_date > F.col("worst.trough_date")) & (
        close >= F.col("worst.peak")
    )
    return (
        prices_df.select(*BAR_KEY, close)
        .filter(close > 0)
        .withColumn("peak", F.max(close).over(running_window))
        .withColumn(
            "peak_date", F.max(F.when(close == peak, price_date)).over(running_window)
        )
        .withColumn("worst", F.min(drawdown).over(full_window))
        .groupBy(
            "symbol",
            (-F.col("worst.change")).alias("max_drawdown_pct"),
            F.col("worst.peak_date").alias("peak_date"),
            F.col("worst.trough_date").alias("trough_date"),
        )
        .agg(F.min(F.when(has_recovered, price_date)).alias("recovery_date"))
    )
