"""Per-fund volatility over time. Volatility is expressed in daily percent and is not annualised."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import fund_history_window, lookback_window
from quotemill.functions.decimals import TICKS_PER_UNIT, percent_change, to_ticks
from quotemill.functions.moments import Moments
from quotemill.kernels.clipping import sigma_clip_batch
from quotemill.operators.slicing import Slicing
from quotemill.operators.staging import (
    RETURN_COLUMN,
    daily_return,
    compute_daily_returns,
)
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import BAR_KEY

# Relative tolerance so that floating-point error does not push a z-score over the threshold.
_NOISE_TOLERANCE = 1e-12

# Exponential weights stay between 1 and e to this power, well within the range of a double.
_WEIGHT_RANGE = 500


def compute_rolling_volatility(prices_df: DataFrame, days: int = 30) -> DataFrame:
    """Compute each bar's return standard deviation and change in close over a `days`-day lookback."""
    window = lookback_window(days)
    bars_df = prices_df.select(
        *BAR_KEY, "close", daily_return().cast("double").alias(RETURN_COLUMN)
    )
    stats_df = bars_df.withColumns(
        {
            "observations": F.count(RETURN_COLUMN).over(window),
            "volatility": F.stddev_samp(RETURN_COLUMN).over(window),
            "first_close": F.first("close").over(window),
        }
    )
    period_return = percent_change(F.col("first_close"), F.col("close")).alias(
        "return_30d_pct"
    )
    return stats_df.select(*BAR_KEY, "observations", "volatility", period_return)


def find_outlier_returns(
    prices_df: DataFrame,
    days: int = 30,
    min_observations: int = 10,
    z_threshold: float = 4,
) -> DataFrame:
    """Find returns whose absolute z-score over the fund's prior `days` days exceeds `z_threshold`."""
    baseline_window = lookback_window(days, until=1)
    value = F.col(RETURN_COLUMN).cast("double")
    z_score = F.try_divide(
        value - F.avg(value).over(baseline_window),
        F.stddev_samp(value).over(baseline_window),
    )
    scored_df = compute_daily_returns(prices_df).withColumns(
        {"observations": F.count(value).over(baseline_window), "z_score": z_score}
    )
    return scored_df.where(
        (F.col("observations") >= min_observations)
        & (F.abs("z_score") > z_threshold * (1 + _NOISE_TOLERANCE))
    )


def rank_monthly_stability(prices_df: DataFrame) -> DataFrame:
    """Rank funds by ascending volatility each month, with the month-over-month rank improvement."""
    monthly_df = materialize(
        compute_daily_returns(prices_df)
        .groupBy("symbol", F.trunc("price_date", "month").alias("month_start"))
        .agg(
            F.count(RETURN_COLUMN).alias("observations"),
            Moments.of(F.col(RETURN_COLUMN)).stddev().alias("volatility"),
        )
        .where("observations >= 2")
    )
    slicing = Slicing.for_ranking(monthly_df, ["month_start"], "volatility", "symbol")
    history_window = Window.partitionBy("symbol").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(history_window) == F.add_months(
        "month_start", -1
    )
    rank_change = F.lag("stability_rank").over(history_window) - F.col("stability_rank")
    ranked_df = slicing.rank(monthly_df, "stability_rank")
    return ranked_df.withColumn(
        "rank_change", F.when(is_consecutive_month, rank_change)
    )


def compute_ewma_volatility(prices_df: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute volatility from an exponentially weighted moving average of squared returns.

    The recurrence is evaluated as a running sum in which step k has weight decay^-k. To avoid
    overflow, the weights reset in blocks long enough that only the previous block still contributes.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = max(1, int(_WEIGHT_RANGE / -math.log(decay)))
    step = F.col("step")
    offset = F.col("step") % block_size
    history_window = fund_history_window()
    block_window = Window.partitionBy("symbol", F.floor(step / block_size)).orderBy(
        step
    )

    shock = (
        F.when(step == 0, 1.0).otherwise(1 - decay)
        * F.col(RETURN_COLUMN).cast("double") ** 2
    )
    block_variance = F.sum(shock / F.pow(decay, offset)).over(block_window) * F.pow(
        decay, offset
    )
    prev_block_variance = F.last(
        F.when(offset == block_size - 1, F.col("own")), ignorenulls=True
    ).over(history_window.rowsBetween(Window.unboundedPreceding, -1))
    variance = F.col("own") + F.coalesce(prev_block_variance, F.lit(0.0)) * F.pow(
        decay, offset + 1
    )
    return (
        compute_daily_returns(prices_df)
        .withColumn("step", F.row_number().over(history_window) - 1)
        .withColumn("own", block_variance)
        .select(*BAR_KEY, RETURN_COLUMN, F.sqrt(variance).alias("volatility"))
    )


def compute_clipped_volatility(
    prices_df: DataFrame, z_threshold: float = 4
) -> DataFrame:
    """Compute each fund's volatility after sigma clipping its returns until no outliers remain.

    The number of iterations varies by fund, so each history is clipped locally after one shuffle.
    """
    sigma_clip_udf = F.pandas_udf(
        lambda histories: sigma_clip_batch(histories, z_threshold),
        "dropped bigint, passes int, deviation double",
    )
    return (
        compute_daily_returns(prices_df)
        .groupBy("symbol")
        .agg(
            F.collect_list(to_ticks(F.col(RETURN_COLUMN)).cast("long")).alias("returns")
        )
        .select(
            "symbol",
            F.size("returns").alias("size"),
            sigma_clip_udf("returns").alias("clipped"),
        )
        .select(
            "symbol",
            F.col("size").cast("long").alias("observations"),
            "clipped.dropped",
            F.col("clipped.passes").alias("rounds"),
            (F.col("clipped.deviation") / TICKS_PER_UNIT).alias("volatility"),
        )
    )
