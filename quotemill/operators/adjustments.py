"""Split-adjusted prices, and a backtest of the stability ranking that uses them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.benchmark import BENCHMARK
from quotemill.operators.rules import VALID_BAR_RULES, violates_any, violated_rules
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import BAR_KEY, PRICE_COLUMNS


def find_invalid_bars(prices: DataFrame) -> DataFrame:
    """Return the bars that fail price validation, with a `reason` such as `low_not_positive`."""
    reason = F.array_join(violated_rules(VALID_BAR_RULES)["problem"], ", ")
    return prices.filter(violates_any(VALID_BAR_RULES)).withColumn("reason", reason)


def adjusted_prices(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Split-adjust the valid bars, dividing prices by the product of the fund's later split ratios.

    Negative volumes become null. Values are not rounded.
    """
    split = F.struct(
        "price_date", (F.col("new_shares") / F.col("old_shares")).alias("factor")
    )
    splits_by_fund = splits.groupBy("symbol").agg(
        F.sort_array(F.collect_list(split)).alias("splits")
    )
    later_factors = F.filter(
        "splits", lambda split: split["price_date"] > F.col("price_date")
    )["factor"]
    cumulative_factor = F.aggregate(
        later_factors, F.lit(1.0), lambda acc, factor: acc * factor
    )
    factor = F.col("split_factor")
    return (
        prices.filter(~violates_any(VALID_BAR_RULES))
        .join(splits_by_fund, "symbol", "left")
        .withColumn("split_factor", F.coalesce(cumulative_factor, F.lit(1.0)))
        .select(
            *BAR_KEY,
            "close",
            factor,
            *[(F.col(name) / factor).alias(f"adj_{name}") for name in PRICE_COLUMNS],
            F.when(F.col("volume") >= 0, F.col("volume") * factor).alias("adj_volume"),
        )
    )


def stability_backtest(
    ranks: DataFrame,
    adjusted_bars: DataFrame,
    num_portfolios: int = 5,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Backtest equal-weighted portfolios formed from each month's `ranks` and held the next month.

    Portfolio 1 holds the most stable funds, and tied funds share a portfolio. A holding missing a
    close in either month counts as `unpriced`. Transaction costs are ignored.
    """
    monthly_growth = materialize(_monthly_growth(adjusted_bars))
    monthly_counts = ranks.groupBy("month_start").count()
    holdings = ranks.join(F.broadcast(monthly_counts), "month_start").select(
        "symbol",
        F.add_months("month_start", 1).alias("month_start"),
        F.expr(
            f"int(1 + {num_portfolios} * (stability_rank - 1) div count) AS portfolio"
        ),
    )
    benchmark_growth = monthly_growth.filter(F.col("symbol") == benchmark)
    cumulative_window = Window.partitionBy("portfolio").orderBy("month_start")
    return (
        holdings.join(monthly_growth, ["symbol", "month_start"], "left")
        .groupBy("month_start", "portfolio")
        .agg(
            F.count("growth").alias("funds"),
            F.count_if(F.isnull("growth")).alias("unpriced"),
            F.avg("growth").alias("growth"),
        )
        .filter("funds > 0")
        .withColumn("total_growth", F.product("growth").over(cumulative_window))
        .join(
            F.broadcast(
                benchmark_growth.selectExpr("month_start", "growth AS benchmark_growth")
            ),
            "month_start",
            "left",
        )
    )


def _monthly_growth(adjusted_bars: DataFrame) -> DataFrame:
    """Divide each fund's month-end close by the previous month's, or return null if it has none."""
    fund_window = Window.partitionBy("symbol").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(fund_window) == F.add_months(
        "month_start", -1
    )
    growth = F.when(
        is_consecutive, F.try_divide("close", F.lag("close").over(fund_window))
    )
    return (
        adjusted_bars.groupBy(
            "symbol", F.trunc("price_date", "month").alias("month_start")
        )
        .agg(F.max_by("adj_close", "price_date").alias("close"))
        .select("symbol", "month_start", growth.alias("growth"))
    )
