"""Property-based tests comparing the NumPy kernels with brute-force reference implementations."""

import itertools
import statistics
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.kernels.clipping import sigma_clip_batch
from quotemill.kernels.correlation import compute_pair_metrics, spanning_links

deterministic_settings = settings(
    derandomize=True, deadline=None, database=None, max_examples=500
)

TICKS = st.integers(-3, 3) | st.sampled_from([10_000, 199_000_000])
SERIES = st.lists(
    st.dictionaries(st.integers(0, 7), TICKS, min_size=1), min_size=1, max_size=7
)


def make_tile(series: list[dict[int, int]]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "group": "all",
                "symbol": str(index),
                "days": list(returns),
                "ticks": [float(value) for value in returns.values()],
                "is_left": True,
                "is_right": True,
            }
            for index, returns in enumerate(series)
        ]
    )


def exact_correlation(
    returns_a: dict[int, int], returns_b: dict[int, int]
) -> float | None:
    shared_days = returns_a.keys() & returns_b.keys()

    def scaled_covariance(x: dict[int, int], y: dict[int, int]) -> int:
        sum_xy = sum(x[day] * y[day] for day in shared_days)
        return len(shared_days) * sum_xy - sum(map(x.get, shared_days)) * sum(
            map(y.get, shared_days)
        )

    variance_product = scaled_covariance(returns_a, returns_a) * scaled_covariance(
        returns_b, returns_b
    )
    return (
        scaled_covariance(returns_a, returns_b) / variance_product**0.5
        if variance_product
        else None
    )


@deterministic_settings
@given(SERIES)
def test_pair_metrics_are_computed_over_shared_dates(series):
    pairs = compute_pair_metrics(make_tile(series), 2).to_pylist()
    metrics_by_pair = {(pair["symbol_a"], pair["symbol_b"]): pair for pair in pairs}
    for (a, returns_a), (b, returns_b) in itertools.combinations(enumerate(series), 2):
        differences = [
            returns_a[day] - returns_b[day] for day in returns_a if day in returns_b
        ]
        if len(differences) >= 2:
            pair = metrics_by_pair.pop((str(a), str(b)))
            assert pair["shared_days"] == len(differences)
            assert pair["correlation"] == pytest.approx(
                exact_correlation(returns_a, returns_b), abs=1e-9
            )
            assert pair["tracking_error"] == pytest.approx(
                statistics.stdev(differences), rel=1e-9
            )
    assert not metrics_by_pair


@deterministic_settings
@given(SERIES)
def test_spanning_links_point_to_min_symbol_in_connected_component(series):
    roots = list(range(len(series)))
    for a, b in itertools.combinations(range(len(series)), 2):
        if (exact_correlation(series[a], series[b]) or 0) > 0.61:
            roots_to_merge = {roots[a], roots[b]}
            roots = [
                min(roots_to_merge) if root in roots_to_merge else root
                for root in roots
            ]

    links = spanning_links(make_tile(series), 2, 0.61).to_pylist()
    expected = {str(node): str(root) for node, root in enumerate(roots) if node != root}
    assert {link["node"]: link["parent"] for link in links} == expected


@deterministic_settings
@given(st.lists(TICKS, min_size=1, max_size=60), st.sampled_from([0.5, 1, 2, 4]))
def test_sigma_clipping_matches_reference(values, num_sigmas):
    retained, passes = [Fraction(value) for value in values], 0
    while len(retained) >= 2:
        mean, squared_threshold = statistics.mean(retained), Fraction(
            num_sigmas
        ) ** 2 * statistics.variance(retained)
        inliers = [
            value for value in retained if (value - mean) ** 2 <= squared_threshold
        ]
        if inliers == retained:
            break
        retained, passes = inliers, passes + 1

    actual = sigma_clip_batch(pd.Series([np.array(values)]), num_sigmas).iloc[0]
    assert (actual.dropped, actual.passes) == (len(values) - len(retained), passes)
    assert actual.deviation == (
        pytest.approx(statistics.stdev(retained)) if len(retained) > 1 else None
    )
