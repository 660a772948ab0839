"""Test the ML models against brute-force references, held-out data and synthetic patterns."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.kernels.garch import fit_garch_batch
from quotemill.learning.category_model import held_out_accuracy, suggest_categories
from quotemill.learning.risk_clusters import risk_clusters
from quotemill.learning.volatility_forecast import forecast_errors, forecast_volatility
from quotemill.learning.volatility_models import garch_volatility, volatility_regimes
from quotemill.queries import models
from quotemill.queries.context import read
from quotemill.queries.statements import get_statement_sql
from quotemill.sources.tables import DIM_ETF, ETF_PRICES
from tests.support.panels import read_all_returns, read_recent_returns_panel
from tests.support.rows import (
    assert_same_rows,
    make_bars_with_returns,
    make_dataframe,
    run_sql,
    to_tuples,
    make_fund_version,
    get_weekdays,
)

AS_OF = date(2024, 2, 15)
FIRST_MONTH = date(2023, 11, 1)
LAST_MONTH = date(2024, 2, 1)


def make_prices_df(spark, returns_by_symbol: dict[str, np.ndarray]):
    rows = [
        row
        for symbol, returns in returns_by_symbol.items()
        for row in make_bars_with_returns(
            symbol, get_weekdays(AS_OF, len(returns)), returns
        )
    ]
    return make_dataframe(spark, ETF_PRICES, rows)


def test_risk_clusters(spark, folder):
    actual = models.risk_clusters(spark, folder).toPandas()
    panel = read_recent_returns_panel(folder)
    pairs = {
        symbol: panel[[symbol, "SPY"]].dropna() for symbol in panel if symbol != "SPY"
    }
    expected = [
        (symbol, pair[symbol].std(), pair[symbol].corr(pair.SPY))
        for symbol, pair in pairs.items()
        if len(pair) >= 30 and pair.nunique().min() > 1
    ]
    assert_same_rows(actual.iloc[:, :3].itertuples(index=False), expected)
    assert actual.cluster.between(1, 5).all()
    if len(actual) >= 10:
        assert_well_clustered(actual)


def test_risk_clusters_with_mostly_identical_funds(spark):
    """Several equal-sized initial clusters share a centroid, so all but one of them become empty."""
    rng = np.random.default_rng(7)
    market = rng.normal(size=40)
    distinct_returns = market + rng.normal(size=(60, 40)) * rng.uniform(
        0.2, 3, size=(60, 1)
    )
    returns = {f"F{i}": distinct_returns[min(i, 59)] for i in range(400)}
    clusters_df = risk_clusters(make_prices_df(spark, returns | {"SPY": market}), AS_OF)
    assert_well_clustered(clusters_df.toPandas())


def assert_well_clustered(clusters: pd.DataFrame) -> None:
    points = pd.DataFrame({"x": np.log(clusters.volatility), "y": clusters.correlation})
    points = (points - points.mean()) / points.std()

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(clusters.cluster).mean().to_numpy()
    nearest = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(
        axis=1
    ) + 1
    assert len(centroids) == 5 and (nearest == clusters.cluster).mean() >= 0.9
    quintiles = (clusters.volatility.rank(method="first") - 1) * 5 // len(clusters)
    assert compute_inertia(clusters.cluster) <= compute_inertia(quintiles)


def test_suggested_categories_cover_eligible_funds(spark, folder):
    labels_sql = f"SELECT symbol, category FROM ({get_statement_sql('current_funds')})"
    labels = dict(to_tuples(run_sql(folder, labels_sql)))
    counts = read_recent_returns_panel(folder).count()
    actual = to_tuples(models.suggest_category(spark, folder))

    expected = [(symbol, labels.get(symbol)) for symbol in counts.index[counts >= 30]]
    assert_same_rows([row[:2] for row in actual], expected)
    assert {row[2] for row in actual} <= {row[1] for row in actual} - {None}


def test_suggested_categories_beat_majority_class_baseline(spark, realistic):
    suggestions_df = models.suggest_category(spark, realistic)
    labelled = suggestions_df.toPandas().dropna(subset="category")
    accuracy = (labelled.category == labelled.predicted_category).mean()
    baseline_accuracy = labelled.category.value_counts(normalize=True).max()

    assert accuracy >= max(0.85, baseline_accuracy + 0.2)
    assert_same_rows(
        held_out_accuracy(suggestions_df),
        [(len(labelled), accuracy, baseline_accuracy)],
    )


def test_suggested_categories_have_no_label_leakage(spark):
    noise = np.random.default_rng(0).normal(size=(3, 40))
    prices_df = make_prices_df(spark, {"A": noise[0], "B": noise[1], "C": noise[2]})

    def predict_categories(*versions: tuple) -> dict:
        suggestions_df = suggest_categories(
            prices_df, make_dataframe(spark, DIM_ETF, versions), AS_OF
        )
        return {row.symbol: row.predicted_category for row in suggestions_df.collect()}

    assert predict_categories(make_fund_version(1, "A", "Gold")) == {
        "A": None,
        "B": "Gold",
        "C": "Gold",
    }
    predictions = predict_categories(
        make_fund_version(1, "A", "Gold"), make_fund_version(2, "B", "Bonds")
    )
    assert (predictions["A"], predictions["B"]) == ("Bonds", "Gold")


def test_forecasts_cover_expected_months(spark, folder):
    returns = read_all_returns(folder)
    monthly = returns.groupby(["symbol", returns.day.dt.to_period("M")]).value.agg(
        ["std", "count"]
    )
    monthly_volatility = monthly["std"][monthly["count"] >= 10].to_dict()
    expected = [
        (
            symbol,
            (month + 1).start_time.date(),
            value,
            monthly_volatility.get((symbol, month + 1)),
        )
        for (symbol, month), value in monthly_volatility.items()
        if FIRST_MONTH <= (month + 1).start_time.date() <= LAST_MONTH
    ]
    actual = to_tuples(models.forecast_volatility(spark, folder))

    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row[4] < np.inf for row in actual)


def test_forecasts_beat_constant_and_naive_baselines(spark, realistic):
    forecasts_df = models.forecast_volatility(spark, realistic)
    evaluated = forecasts_df.toPandas().dropna()
    metrics = forecast_errors(forecasts_df).first()
    actual = evaluated.actual_volatility
    median_abs_error = (actual - evaluated.predicted_volatility).abs().median()

    assert metrics.tested_forecasts == len(evaluated) >= 200
    assert metrics.model_error == pytest.approx(median_abs_error, rel=0.05)
    assert median_abs_error <= 0.9 * (actual - actual.median()).abs().median()
    assert metrics.model_error < metrics.repeat_error


def test_forecast_fits_small_training_set(spark):
    """Two funds whose volatility grows 50% per month provide only eight training examples."""
    growth = np.array(
        [1.5 ** (day.year * 12 + day.month - 24282) for day in get_weekdays(AS_OF, 186)]
    )
    returns = 0.1 * growth * np.resize([1, -1], 186)
    prices_df = make_prices_df(spark, {"A": returns, "B": 2 * returns})
    forecasts = forecast_volatility(prices_df, FIRST_MONTH, FIRST_MONTH).collect()
    ratios = [row.predicted_volatility / row.previous_volatility for row in forecasts]
    assert ratios == pytest.approx([1.5, 1.5], abs=0.25)


def test_forecast_has_no_lookahead_bias(spark, realistic):
    (prices_df,) = read(spark, realistic, ETF_PRICES)

    def forecast_first_month(bars_df):
        forecasts_df = forecast_volatility(bars_df, FIRST_MONTH, LAST_MONTH)
        return forecasts_df.where(F.col("month_start") == FIRST_MONTH).drop(
            "actual_volatility"
        )

    history_df = prices_df.where(F.col("price_date") < FIRST_MONTH)
    assert_same_rows(forecast_first_month(prices_df), forecast_first_month(history_df))


def test_return_factors(spark, folder):
    panel, expected = read_recent_returns_panel(folder), []
    if "SPY" in panel:
        panel = panel[panel.SPY.notna()].dropna(axis=1)
        panel = panel.loc[:, panel.nunique() > 1]
        eigenvalues, eigenvectors = np.linalg.eigh(panel.corr())
        variance_ratios = eigenvalues[::-1][:3] / panel.shape[1]
        for factor, ratio in enumerate(
            variance_ratios[variance_ratios >= 1e-6], start=1
        ):
            loadings = eigenvectors[:, -factor] * np.sqrt(eigenvalues[-factor])
            assert (
                abs(loadings.sum()) > 1e-6
            ), "the tables must leave no doubt about the sign"
            loadings *= np.sign(loadings.sum())
            expected += [
                (s, factor, x, ratio) for s, x in zip(panel, loadings, strict=True)
            ]
    assert_same_rows(models.return_factors(spark, folder), expected)


def compute_garch_likelihood_and_forecast(
    returns: list[float], omega: float, alpha: float, beta: float
):
    variances = [np.mean(np.square(returns))]
    for value in returns:
        variances.append(omega + alpha * value * value + beta * variances[-1])
    *in_sample, next_variance = variances
    log_likelihood = (
        -(
            np.log(2 * np.pi * np.array(in_sample)) + np.square(returns) / in_sample
        ).sum()
        / 2
    )
    return log_likelihood, np.sqrt(next_variance)


def test_garch_fits_are_consistent_and_beat_grid_search(spark, folder):
    histories = {
        s: rows.value.tolist() for s, rows in read_all_returns(folder).groupby("symbol")
    }
    histories = {
        symbol: returns
        for symbol, returns in histories.items()
        if len(returns) >= 100 and any(returns)
    }
    actual = to_tuples(models.garch_volatility(spark, folder))

    assert_same_rows(
        [row[:2] for row in actual],
        [(s, len(returns)) for s, returns in histories.items()],
    )
    for symbol, _, omega, alpha, beta, log_likelihood, forecast in actual:
        returns = histories[symbol]
        assert omega > 0 and alpha >= 0 and beta >= 0 and alpha + beta < 1
        assert (log_likelihood, forecast) == pytest.approx(
            compute_garch_likelihood_and_forecast(returns, omega, alpha, beta), 1e-9
        )
        grid = [(a, b) for a in (0.02, 0.05, 0.1) for b in (0.5, 0.8, 0.88)]
        mean_square = np.mean(np.square(returns))
        grid_best = max(
            compute_garch_likelihood_and_forecast(
                returns, (1 - a - b) * mean_square, a, b
            )[0]
            for a, b in grid
        )
        assert log_likelihood >= grid_best - 1e-6


def test_garch_converges_at_default_tolerance(realistic):
    histories = read_all_returns(realistic).groupby("symbol").value.apply(np.array)
    histories = histories[
        [len(returns) >= 100 and returns.any() for returns in histories]
    ]
    gain = (
        fit_garch_batch(histories, tolerance=1e-9).log_likelihood
        - fit_garch_batch(histories).log_likelihood
    )
    assert gain.max() < 0.01


def test_garch_recovers_simulation_parameters(spark):
    returns, variance = [], 1.0
    for shock in np.random.default_rng(4).normal(size=5000):
        returns.append(shock * np.sqrt(variance))
        variance = 0.12 + 0.18 * returns[-1] ** 2 + 0.7 * variance
    fit = garch_volatility(make_prices_df(spark, {"A": np.array(returns)})).first()
    assert (fit.omega, fit.alpha, fit.beta) == pytest.approx(
        (0.12, 0.18, 0.7), abs=0.04
    )


def test_regime_segments_cover_each_history_and_alternate(spark, folder):
    actual = models.volatility_regimes(spark, folder).toPandas()
    returns = read_all_returns(folder)
    assert set(actual.symbol) == set(returns.symbol)
    for symbol, segments in actual.sort_values("spell").groupby("symbol"):
        symbol_returns = returns[returns.symbol == symbol]
        assert segments.observations.sum() == len(symbol_returns)
        assert (segments.regime != segments.regime.shift()).all()
        assert len(segments) == 1 or segments.observations.min() >= 10
        for segment, end in zip(
            segments.itertuples(), segments.observations.cumsum(), strict=True
        ):
            segment_returns = symbol_returns.iloc[end - segment.observations : end]
            assert (segment.start_date, segment.end_date) == tuple(
                segment_returns.day.dt.date.iloc[[0, -1]]
            )
            assert segment.volatility == pytest.approx(
                segment_returns.value.std(), abs=1e-6, nan_ok=True
            )


def test_regimes_detect_injected_stress_and_ignore_noise_and_bad_ticks(spark):
    rng = np.random.default_rng(6)
    days = get_weekdays(AS_OF, 250)
    steady_returns, stressed_returns = rng.normal(size=(2, 50, 250))
    steady_returns[:, [0, 120]] = 900
    stressed_returns[:, 100:160] *= 3
    returns = {f"STEADY{i}": values for i, values in enumerate(steady_returns)}
    returns |= {f"SHAKEN{i}": values for i, values in enumerate(stressed_returns)}
    stressed_segments = (
        volatility_regimes(make_prices_df(spark, returns))
        .where("regime = 'stressed'")
        .collect()
    )

    def matches_injected_period(segment) -> bool:
        return (
            abs(segment.start_date - days[100]).days
            + abs(segment.end_date - days[159]).days
            <= 21
        )

    assert (
        len(
            {
                segment.symbol
                for segment in stressed_segments
                if "STEADY" in segment.symbol
            }
        )
        <= 5
    )
    assert (
        sum(
            "SHAKEN" in segment.symbol and matches_injected_period(segment)
            for segment in stressed_segments
        )
        >= 45
    )
