"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from quotemill.operators.sketches import QUANTILE_LEVELS, find_frequent_symbols
from quotemill.queries import estimates
from quotemill.queries.statements import get_statement_sql
from quotemill.sources.tables import PRICE_FEED
from tests.support.rows import read_rows, run_sql, to_tuples


def test_approx_return_quantiles(spark, folder):
    exact_sql = f"""
        SELECT category, year(price_date), list(daily_change_pct ORDER BY ret)
        FROM ({get_statement_sql("fund_bars")}) WHERE ret IS NOT NULL GROUP BY ALL
    """
    returns_by_group = {
        (category, year): returns
        for category, year, returns in to_tuples(run_sql(folder, exact_sql))
    }
    actual = to_tuples(estimates.approx_return_quantiles(spark, folder))

    assert sorted(row[:2] for row in actual) == sorted(returns_by_group)
    for category, year, count, *quantiles in actual:
        returns = returns_by_group[category, year]
        assert count == len(returns)
        assert [returns[0], *quantiles, returns[-1]] == sorted(
            [returns[0], *quantiles, returns[-1]]
        )
        for level, estimate in zip(QUANTILE_LEVELS.values(), quantiles, strict=True):
            assert bisect_left(returns, estimate) <= (level + 0.002) * count + 1
            assert bisect_right(returns, estimate) >= (level - 0.002) * count - 1


def test_approx_feed_coverage(spark, folder):
    feed = [(row[-1].date(), row[2], row[3]) for row in read_rows(folder, PRICE_FEED)]
    actual = sorted(to_tuples(estimates.approx_feed_coverage(spark, folder)))

    assert [row[:2] for row in actual] == sorted(
        Counter(row[0] for row in feed).items()
    )
    cumulative_keys = set()
    for fetch_date, _, *approx_counts in actual:
        keys = {row[1:] for row in feed if row[0] == fetch_date and row[1] is not None}
        non_null_keys = {key for key in keys if None not in key}
        cumulative_keys |= non_null_keys
        exact_counts = (
            len({symbol for symbol, _ in keys}),
            len(non_null_keys),
            len(cumulative_keys),
        )
        assert all(
            abs(e - n) <= max(2, 0.05 * n)
            for e, n in zip(approx_counts, exact_counts, strict=True)
        )


def assert_heavy_hitters(actual: list[tuple], symbols: list[str | None]) -> None:
    counts = Counter(symbol for symbol in symbols if symbol is not None)
    total = counts.total()
    assert {s for s, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in actual
    }
    for symbol, estimate, total_rows in actual:
        assert total_rows == total and counts[symbol] >= 0.005 * total
        assert abs(estimate - counts[symbol]) <= 0.005 * total


def test_approx_heavy_symbols(spark, folder):
    symbols = [row[2] for row in read_rows(folder, PRICE_FEED)]
    assert_heavy_hitters(
        to_tuples(estimates.approx_heavy_symbols(spark, folder)), symbols
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    feed_df = spark.range(200_000, numPartitions=12).selectExpr(
        """CASE WHEN id % 100 = 1 THEN 'EDGE' WHEN id % 250 = 2 THEN 'LIGHT'
           WHEN id % 3 = 0 THEN 'SPY'
           ELSE string(id) END AS symbol"""
    )
    assert_heavy_hitters(
        to_tuples(find_frequent_symbols(feed_df)),
        [symbol for (symbol,) in to_tuples(feed_df)],
    )
