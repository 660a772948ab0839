"""Test peer correlations across multiple tiles and approximate search against brute force."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from quotemill.kernels.correlation import best_peers
from quotemill.operators import series
from quotemill.operators.nearest_peers import nearest_peers
from quotemill.operators.peers import correlation_groups, index_peer_correlation
from quotemill.queries import peers
from quotemill.queries.context import read
from quotemill.queries.statements import get_statement_sql
from quotemill.sources.tables import DIM_ETF, ETF_PRICES
from tests.support.panels import read_recent_returns_panel
from tests.support.rows import (
    assert_same_rows,
    make_bars_with_returns,
    make_dataframe,
    run_sql,
    to_tuples,
    make_fund_version,
    get_weekdays,
    write_inputs,
)

AS_OF = date(2024, 2, 15)


@pytest.mark.parametrize("operator", [index_peer_correlation, correlation_groups])
def test_small_block_size_does_not_change_results(spark, folder, operator):
    actual_df = operator(*read(spark, folder, ETF_PRICES, DIM_ETF), AS_OF, block_size=3)
    assert_same_rows(actual_df, run_sql(folder, get_statement_sql(operator.__name__)))


def test_anticorrelated_funds_are_grouped_transitively(spark):
    """Consecutive funds' sine waves are 20 degrees out of phase, so only neighbours share an edge."""
    days = get_weekdays(AS_OF, 60)
    phases = np.linspace(0, 12 * np.pi, 60, endpoint=False)
    symbols = list("JCHAEIBGDF")
    prices = [
        row
        for step, symbol in enumerate(symbols)
        for row in make_bars_with_returns(
            symbol, days, np.sin(phases + np.radians(20 * step))
        )
    ]
    dim_df = make_dataframe(
        spark,
        DIM_ETF,
        [make_fund_version(*key_and_symbol) for key_and_symbol in enumerate(symbols)],
    )
    groups_df = correlation_groups(
        make_dataframe(spark, ETF_PRICES, prices), dim_df, AS_OF, block_size=2
    )
    assert set(to_tuples(groups_df.select("group_symbol", "group_size"))) == {("A", 10)}


def test_correlation_groups_skip_already_connected_pairs(spark, monkeypatch):
    """Brute force would compare 44,850 pairs of these 300 funds, a third of which are identical."""
    rng = np.random.default_rng(3)
    days = get_weekdays(AS_OF, 40)
    returns = rng.normal(size=40) + 0.05 * rng.normal(size=(300, 40))
    returns[:100], returns[-2:] = returns[0], rng.normal(size=(2, 40))
    prices = [
        row
        for i, values in enumerate(returns)
        for row in make_bars_with_returns(f"F{i}", days, values)
    ]
    dim_df = make_dataframe(
        spark, DIM_ETF, [make_fund_version(i, f"F{i}") for i in range(300)]
    )

    comparison_count = spark.sparkContext.accumulator(0)
    original_spanning_links = series.spanning_links

    def spy_spanning_links(tile, *args):
        comparison_count.add(
            sum(tile["is_left"].to_pylist()) * sum(tile["is_right"].to_pylist())
        )
        return original_spanning_links(tile, *args)

    monkeypatch.setattr(series, "spanning_links", spy_spanning_links)
    groups_df = correlation_groups(
        make_dataframe(spark, ETF_PRICES, prices), dim_df, AS_OF, block_size=10
    )
    sizes = set(to_tuples(groups_df.select("group_symbol", "group_size")))
    assert sizes == {("F0", 298), ("F298", 1), ("F299", 1)}
    assert 0 < comparison_count.value < 5_000


def assert_high_recall(actual: pd.DataFrame, panel: pd.DataFrame) -> None:
    exact_corr = panel.corr(min_periods=30).mask(np.eye(panel.shape[1], dtype=bool))
    has_return = panel.notna().to_numpy(dtype=int)
    shared_days = pd.DataFrame(has_return.T @ has_return, panel.columns, panel.columns)
    top_peers = {
        symbol: exact_corr[symbol].dropna().nlargest(5) for symbol in exact_corr
    }

    hits = 0
    for symbol, rows in actual.sort_values("peer_rank").groupby("symbol"):
        assert rows.peer_rank.tolist() == [1, 2, 3, 4, 5][: len(rows)]
        assert rows.peer_symbol.is_unique and rows.correlation.is_monotonic_decreasing
        assert np.allclose(
            rows.correlation,
            exact_corr.loc[symbol, rows.peer_symbol],
            atol=1e-9,
            rtol=0,
        )
        assert (
            rows.shared_days.tolist()
            == shared_days.loc[symbol, rows.peer_symbol].tolist()
        )
        hits += (rows.correlation >= top_peers[symbol].min() - 1e-6).sum()
    assert hits >= 0.9 * sum(map(len, top_peers.values()))


def test_nearest_peers(spark, folder):
    actual = peers.approx_nearest_peers(spark, folder).toPandas()
    assert_high_recall(actual, read_recent_returns_panel(folder))


def test_nearest_peers_across_many_cells(spark, tmp_path):
    rng = np.random.default_rng(2)
    days = get_weekdays(AS_OF, 60)
    factors = rng.normal(size=(15, 60))
    returns = factors[rng.integers(15, size=2000)] + rng.normal(size=(2000, 60))
    returns[:600] = returns[0]
    returns[rng.random(returns.shape) < 0.02] = np.nan
    prices = [
        row
        for i, values in enumerate(returns)
        for row in make_bars_with_returns(f"F{i}", days, values)
    ]
    folder = write_inputs(tmp_path, {ETF_PRICES: prices})

    actual_df = nearest_peers(*read(spark, folder, ETF_PRICES), AS_OF, cell_size=50)
    assert_high_recall(actual_df.toPandas(), read_recent_returns_panel(folder))


def test_shuffle_volume_is_bounded_for_weakly_correlated_funds(
    spark, tmp_path, monkeypatch
):
    """No fund has a close peer, some have short histories, and one has a bad tick."""
    rng = np.random.default_rng(4)
    days = get_weekdays(AS_OF, 60)
    returns = rng.normal(size=(1200, 60))
    returns[:60, :25], returns[60:120, 35:], returns[-1, 0] = np.nan, np.nan, 19_900
    prices = [
        row
        for i, values in enumerate(returns)
        for row in make_bars_with_returns(f"F{i}", days, values)
    ]
    folder = write_inputs(tmp_path, {ETF_PRICES: prices})
    shuffled_row_count = spark.sparkContext.accumulator(0)

    def spy_best_peers(tile, *args):
        shuffled_row_count.add(tile.num_rows)
        return best_peers(tile, *args)

    monkeypatch.setattr("quotemill.operators.nearest_peers.best_peers", spy_best_peers)
    actual_df = nearest_peers(*read(spark, folder, ETF_PRICES), AS_OF)
    assert_high_recall(actual_df.toPandas(), read_recent_returns_panel(folder))
    assert 0 < shuffled_row_count.value < 40 * len(returns)
