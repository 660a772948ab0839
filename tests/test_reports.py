"""Test reports against hand-calculated results for a 25-bar panel, plus rounding edge cases."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill import Warehouse
from quotemill.functions.moments import Moments
from quotemill.operators import volatility
from quotemill.operators.anomalies import detect_suspected_splits
from quotemill.operators.cube import cube_slice
from quotemill.operators.reports import correlation_label
from quotemill.operators.staging import stage_prices
from quotemill.plans.adhoc import query_warehouse
from quotemill.plans.dashboards import dashboards
from quotemill.plans.funds import maintain_funds
from quotemill.plans.marts import MartSettings, compute_control_totals, rebuild_marts
from quotemill.plans.setup import init_warehouse
from quotemill.sources import tables
from quotemill.sources.seeds import default_funds
from tests.support.rows import (
    assert_same_rows,
    make_bar,
    make_bars_with_returns,
    make_dataframe,
    to_tuples,
)

AS_OF = date(2024, 1, 28)
DAYS = [date(2023, 12, day) for day in (28, 29)] + [
    date(2024, 1, day) for day in (2, 3, 4)
]
RETURNS = {
    "SPY": [1, -1, 2, 0, -2],
    "QQQ": [3, -3, 2, 2, -1],
    "VOO": [1, -1, 2, 0, -2],
    "IVV": [0.5] * 5,
    "GLD": [-1, 1, 0, -1, 1],
}


def populate_warehouse(warehouse: Warehouse) -> Warehouse:
    bars = [
        make_bar(
            symbol, DAYS[day_index], 100 + value, volume=1000 * fund_number + day_index
        )
        for fund_number, (symbol, returns) in enumerate(RETURNS.items(), start=1)
        for day_index, value in enumerate(returns)
    ]
    init_warehouse(warehouse)
    warehouse.merge(
        tables.PRICES, make_dataframe(warehouse.spark, tables.ETF_PRICES, bars)
    )
    return warehouse


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory) -> Warehouse:
    warehouse = populate_warehouse(
        Warehouse(spark, str(tmp_path_factory.mktemp("panel")))
    )
    assert rebuild_marts(warehouse, default_funds(spark), AS_OF)
    return warehouse


def format_rows(df) -> list[str]:
    return [" ".join(map(str, row)) for row in to_tuples(df)]


def consecutive_days(count: int) -> list[date]:
    return [date(2000, 1, 1) + timedelta(offset) for offset in range(count)]


def test_daily_ranks(panel):
    report = panel.read(tables.DAILY_PERFORMANCE).orderBy("full_date").collect()
    assert {
        s: [row.daily_rank for row in report if row.symbol == s] for s in RETURNS
    } == {
        "SPY": [2, 3, 1, 3, 4],
        "QQQ": [1, 5, 1, 1, 3],
        "VOO": [2, 3, 1, 3, 4],
        "IVV": [4, 2, 4, 2, 2],
        "GLD": [5, 1, 5, 5, 1],
    }
    assert (report[0].month_name, report[0].day_name) == ("December ", "Thursday ")


def test_volatility_ranking(panel):
    report_df = panel.read(tables.VOLATILITY_RANKING).drop("etf_name", "category")
    assert format_rows(report_df.orderBy("stability_rank", "symbol")) == [
        "IVV 4 100.5000 100.5000 100.5000 0.0000 0.0000 2.4876 4003 1",
        "GLD 4 101.0000 99.0000 101.0000 0.0000 0.9574 2.7427 5003 2",
        "SPY 4 98.0000 98.0000 102.0000 -1.0101 1.7078 3.2584 1003 3",
        "VOO 4 98.0000 98.0000 102.0000 -1.0101 1.7078 3.2584 3003 3",
        "QQQ 4 99.0000 97.0000 102.0000 2.0619 2.4495 4.0070 2003 5",
    ]


def test_benchmark_correlation(panel):
    assert format_rows(panel.read(tables.BENCHMARK_CORRELATION).orderBy("symbol")) == [
        "GLD 5 -0.6325 0.0000 1.0000 Ujemna",
        "IVV 5 None 0.5000 0.0000 Ujemna",
        "QQQ 5 0.7559 0.6000 2.5100 Wysoka",
        "VOO 5 1.0000 0.0000 1.5811 Bardzo wysoka",
    ]


def test_cube_and_slices(panel):
    cube_df = panel.read(tables.PRICE_CUBE)
    (grand_total,) = format_rows(cube_slice(cube_df, collapse=tables.CUBE_DIMENSIONS))
    assert cube_df.count() == 98
    assert grand_total.endswith(
        "(wszystkie) 1 1 1 1 25 100.2200 97.0000 103.0000 75050 0.2200 1.4583"
    )
    assert cube_slice(cube_df, ["category"], ["symbol", "year", "quarter"]).count() == 3
    for keep, collapse in [(["month"], []), (["year"], ["year"])]:
        with pytest.raises(ValueError):
            cube_slice(cube_df, keep, collapse)


def test_dashboards_and_sql_read_stored_tables(panel):
    results = {
        name: format_rows(dashboard.serve(panel))
        for name, dashboard in dashboards().items()
    }
    assert all(results.values())
    assert "SPY 1.7078 1.0000 0.010101 Benchmark" in results["risk_vs_correlation"]
    assert sorted(results["best_fund_per_quarter"]) == [
        "2023 4 IVV 2 0.5000",
        "2024 1 QQQ 3 1.0000",
    ]

    query = """
        SELECT count(*) FROM stage_prices JOIN dim_date ON price_date = full_date WHERE week = 1
    """
    assert format_rows(query_warehouse(panel, query)) == ["15"]


@pytest.mark.parametrize(
    ("point_in_time", "facts", "restated"), [(False, 30, 5), (True, 25, 2)]
)
def test_rebuild_after_category_change(
    spark, panel, warehouse, point_in_time, facts, restated
):
    funds_df = default_funds(spark).replace("Technology", "Growth")
    maintain_funds(populate_warehouse(warehouse), funds_df, DAYS[3])
    rebuild_marts(
        warehouse, funds_df, AS_OF, settings=MartSettings(point_in_time=point_in_time)
    )

    leaderboard_df = warehouse.read(tables.DAILY_PERFORMANCE)
    assert (warehouse.read(tables.FACT).count(), leaderboard_df.count()) == (facts, 25)
    assert leaderboard_df.where("category = 'Growth'").count() == restated
    for report in (tables.VOLATILITY_RANKING, tables.BENCHMARK_CORRELATION):
        expected_df = panel.read(report).replace("Technology", "Growth")
        assert sorted(format_rows(warehouse.read(report))) == sorted(
            format_rows(expected_df)
        )


def test_rebuild_with_selected_models_failed_checks_and_unmatched_market(
    spark, warehouse
):
    four_funds_df = default_funds(spark).where("symbol != 'GLD'")
    assert not rebuild_marts(
        populate_warehouse(warehouse),
        four_funds_df,
        AS_OF,
        ["fact_prices", "price_cube"],
    )
    assert warehouse.read(tables.PRICE_CUBE).count() == 98
    assert not warehouse.holds(tables.DAILY_PERFORMANCE)
    failed_checks_df = warehouse.read(tables.QUALITY_REPORT).where("NOT passed")
    assert format_rows(failed_checks_df) == [
        "staging symbol accepted_values 25 1 False"
    ]

    rebuild_marts(
        warehouse, four_funds_df, AS_OF, settings=MartSettings(market_pattern="lse")
    )
    non_empty_df = (
        compute_control_totals(warehouse).where("row_count > 0").orderBy("model")
    )
    assert format_rows(non_empty_df) == ["price_cube 1 0", "stage_prices 25 75050"]


def test_percentages_round_half_away_from_zero(spark):
    closes_and_opens = [
        ("200.0001", 200),
        ("199.9999", 200),
        (200, 1),
        (5, 0),
        (99999998, "0.0001"),
    ]
    prices_df = make_dataframe(
        spark,
        tables.ETF_PRICES,
        [make_bar("A", DAYS[0], *pair) for pair in closes_and_opens],
    )
    expected = ["0.0001", "-0.0001", "19900.0000", "None", "99999997999900.0000"]
    assert format_rows(stage_prices(prices_df).select("daily_change_pct")) == expected


def test_percentages_are_exact_over_full_price_range(spark):
    rng, tick = random.Random(8), Decimal("0.0001")

    def generate_price() -> Decimal:
        return rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randint(1, 12)) * tick

    pairs = [(generate_price(), generate_price()) for _ in range(20_000)]
    rows = [
        ("A", DAYS[0], open_, open_, open_, close, 0, None) for open_, close in pairs
    ]
    staged_df = stage_prices(make_dataframe(spark, tables.ETF_PRICES, rows))
    assert_same_rows(
        staged_df.select("open", "close", "daily_change_pct"),
        [(a, b, (100 * (b - a) / a).quantize(tick, ROUND_HALF_UP)) for a, b in pairs],
    )


def test_mean_just_below_midpoint_rounds_down(spark):
    value = (
        F.when(F.col("id") < 10_000, Decimal("0.0001"))
        .otherwise(0)
        .cast("decimal(18,4)")
    )
    assert format_rows(spark.range(20_001).agg(Moments.of(value).rounded_mean())) == [
        "0.0000"
    ]


def test_stddev_of_extreme_returns_does_not_overflow(spark):
    value = (F.col("id") % 2 * 9 * 10**13).cast("decimal(18,4)")
    (actual,) = spark.range(100).agg(Moments.of(value).stddev()).first()
    assert actual == pytest.approx(np.std([0, 9e13] * 50, ddof=1))


def test_correlation_at_threshold_gets_lower_label(spark):
    correlations_df = spark.createDataFrame(
        [(0.9,), (0.7,), (0.5,), (0.0,), (None,)], "r double"
    )
    labels = format_rows(correlations_df.select(correlation_label(F.col("r"))))
    assert labels == ["Wysoka", "Umiarkowana", "Niska", "Ujemna", "Ujemna"]


@pytest.mark.parametrize(("decay", "count"), [(0.94, 17_000), (0.01, 400)])
def test_ewma_volatility_across_multiple_chunks(spark, decay, count):
    returns = np.random.default_rng(1).normal(size=count).round(4)
    bars = make_bars_with_returns("A", consecutive_days(count), returns)
    prices_df = make_dataframe(spark, tables.ETF_PRICES, bars)
    variances = [returns[0] ** 2]
    for value in returns[1:]:
        variances.append(decay * variances[-1] + (1 - decay) * value**2)

    actual = (
        volatility.compute_ewma_volatility(prices_df, decay)
        .orderBy("price_date")
        .toPandas()
    )
    assert np.allclose(actual.volatility, np.sqrt(variances), rtol=1e-10, atol=0)


def test_z_score_of_exactly_four_is_not_an_outlier(spark):
    """The z-score is exactly 4 for A's 0.7 (over all 33 returns) and B's 1.3 (over the prior 11)."""
    bars = make_bars_with_returns("A", consecutive_days(33), [0.7, -0.7] + [0] * 31)
    bars += make_bars_with_returns(
        "B", consecutive_days(12), [0.4, -0.2] * 5 + [0.1, 1.3]
    )
    bars += make_bars_with_returns(
        "C", consecutive_days(12), [0.4, -0.2] * 5 + [0.1, 1.3001]
    )
    prices_df = make_dataframe(spark, tables.ETF_PRICES, bars)

    assert (
        volatility.compute_clipped_volatility(prices_df).where("dropped > 0").isEmpty()
    )
    assert format_rows(volatility.find_outlier_returns(prices_df).select("symbol")) == [
        "C"
    ]


def test_split_detection_ignores_bad_ticks_and_crashes(spark):
    closes_and_opens = [
        (90, 91),
        (31, 30),
        (310, 31),
        (31, 31),
        (18, 18),
        (73, 72),
        (5, 0),
        (1, 1),
    ]
    days = consecutive_days(len(closes_and_opens))
    bars = [
        make_bar("A", day, *pair)
        for day, pair in zip(days, closes_and_opens, strict=True)
    ]
    splits_df = detect_suspected_splits(
        make_dataframe(spark, tables.ETF_PRICES, bars)
    ).orderBy("price_date")
    assert to_tuples(splits_df.select("price_date", "shares_per_share")) == [
        (days[1], 3),
        (days[5], 0.25),
    ]
