"""Pairwise correlations between the funds in a tile, computed over each pair's shared dates.

A tile is an Arrow table of packed series: `symbol`, `days` and `ticks`. Its rows are flagged
`is_left`, `is_right` or both, and every left fund is compared with every right fund.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Below this ratio of centred to raw sum of squares, cancellation makes the result unreliable.
_CANCELLATION_THRESHOLD = 1e-5
# Sums of integer ticks up to this magnitude, and their differences, are exact in a double.
_MAX_EXACT_FLOAT = 2.0**50
_PAIR_BATCH_SIZE = 2_000
_QUERY_BATCH_SIZE = 128
# K-means has converged once the mean correlation with the centroids improves by less than this.
_MIN_IMPROVEMENT = 1e-4


class Panel(NamedTuple):
    """Fund-by-date matrices. `present` is 1 where a fund has a return; elsewhere both are 0."""

    values: np.ndarray
    present: np.ndarray

    def take(self, rows: np.ndarray) -> "Panel":
        return Panel(self.values[rows], self.present[rows])

    def centred(self) -> np.ndarray:
        means = self.values.sum(axis=1, keepdims=True) / self.present.sum(
            axis=1, keepdims=True
        )
        return (self.values - means) * self.present

    def directions(self) -> np.ndarray:
        """Return unit vectors whose dot products equal the correlations if no dates are missing."""
        centred = self.centred()
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        return centred / np.where(norms > 0, norms, 1)


def get_distinct_days(series: pa.Table) -> np.ndarray:
    return np.unique(pc.list_flatten(series["days"]))


def unpack_series(series: pa.Table | pa.RecordBatch, days: np.ndarray) -> Panel:
    """Unpack series into a panel. `days` must be sorted and include every date in `series`."""
    rows = np.repeat(np.arange(series.num_rows), pc.list_value_length(series["days"]))
    columns = np.searchsorted(days, pc.list_flatten(series["days"]))
    values, present = np.zeros((2, series.num_rows, len(days)))
    values[rows, columns] = pc.list_flatten(series["ticks"])
    present[rows, columns] = 1
    return Panel(values, present)


class _PairwiseSums(NamedTuple):
    """Left-by-right matrices of sums over shared dates. `xx`, `yy`, `xy` are scaled by `shared`."""

    shared: np.ndarray
    x: np.ndarray
    y: np.ndarray
    xx: np.ndarray
    yy: np.ndarray
    xy: np.ndarray


def correlate(
    left: Panel, right: Panel, min_days: int
) -> tuple[_PairwiseSums, np.ndarray]:
    """Return the pairwise sums over shared dates and the left-by-right correlation matrix.

    A correlation is NaN if the pair shares fewer than `min_days` dates or either side is constant.
    """
    x, y = _centre_series(left), _centre_series(right)
    shared_days = left.present @ right.present.T
    product_sums = ((x * x) @ right.present.T, left.present @ (y * y).T, x @ y.T)
    sums = _PairwiseSums(
        shared_days,
        x @ right.present.T,
        left.present @ y.T,
        *(shared_days * s for s in product_sums),
    )
    scatter_x = sums.xx - sums.x * sums.x
    scatter_y = sums.yy - sums.y * sums.y
    correlation = _pearson(sums.xy - sums.x * sums.y, scatter_x, scatter_y)

    has_min_days = shared_days >= min_days
    is_unstable = (scatter_x < _CANCELLATION_THRESHOLD * sums.xx) | (
        scatter_y < _CANCELLATION_THRESHOLD * sums.yy
    )
    recompute_idx = np.nonzero(has_min_days & is_unstable)
    correlation[recompute_idx] = _apply_pairwise(
        _direct_correlation, left, right, *recompute_idx
    )
    correlation[~has_min_days] = np.nan
    return sums, correlation


def compute_pair_metrics(tile: pa.Table, min_days: int) -> pa.Table:
    """Compute the shared date count, correlation and tracking error for each pair.

    Pairs with fewer than `min_days` shared dates are excluded.
    """
    tile, panel, left, right, pair_mask = _unpack_tile(tile)
    sums, correlation = correlate(panel.take(left), panel.take(right), min_days)
    valid_mask = pair_mask & (sums.shared >= min_days)
    rows, columns = np.nonzero(valid_mask)
    a_idx = np.minimum(left[rows], right[columns])
    b_idx = np.maximum(left[rows], right[columns])

    shared_days = sums.shared[valid_mask]
    raw_squares = (sums.xx + sums.yy)[valid_mask]
    scatter = raw_squares - (2 * sums.xy + np.square(sums.x - sums.y))[valid_mask]
    tracking_errors = np.sqrt(
        scatter.clip(0)
        / np.where(shared_days > 1, shared_days * (shared_days - 1), np.nan)
    )
    is_unstable = (raw_squares > _MAX_EXACT_FLOAT) & (
        scatter < _CANCELLATION_THRESHOLD * raw_squares
    )
    tracking_errors[is_unstable] = _apply_pairwise(
        _tracking_error, panel, panel, a_idx[is_unstable], b_idx[is_unstable]
    )
    return pa.table(
        {
            "group": tile["group"].take(a_idx),
            "symbol_a": tile["symbol"].take(a_idx),
            "symbol_b": tile["symbol"].take(b_idx),
            "shared_days": shared_days.astype(np.int64),
            "correlation": pa.array(correlation[valid_mask], from_pandas=True),
            "tracking_error": pa.array(tracking_errors, from_pandas=True),
        }
    )


def spanning_links(tile: pa.Table, min_days: int, threshold: float) -> pa.Table:
    """Find the connected components formed by correlations above `threshold`.

    Returns one edge from each non-root fund to the root of its component.
    """
    tile, panel, left, right, pair_mask = _unpack_tile(tile)
    _, correlation = correlate(panel.take(left), panel.take(right), min_days)
    rows, columns = np.nonzero(pair_mask & (correlation > threshold))
    edges = np.array([left[rows], right[columns]])

    roots = np.arange(tile.num_rows)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]

    non_roots = np.flatnonzero(roots != np.arange(tile.num_rows))
    symbols = tile["symbol"]
    return pa.table(
        {"node": symbols.take(non_roots), "parent": symbols.take(roots[non_roots])}
    )


def fit_centroids(series: pa.Table, days: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to `num_clusters` unit-length centroids to the series using spherical k-means."""
    vectors = np.unique(unpack_series(series, days).directions(), axis=0)
    centroids = np.random.default_rng(0).permutation(vectors)[:num_clusters]
    batches = np.split(vectors, range(_PAIR_BATCH_SIZE, len(vectors), _PAIR_BATCH_SIZE))
    score, improvement = 0.0, np.inf
    while improvement > _MIN_IMPROVEMENT:
        sums = np.zeros_like(centroids)
        for batch in batches:
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = sums / np.where(norms > 0, norms, 1)
        improvement = norms.sum() / len(vectors) - score
        score += improvement
    return centroids


def find_nearest_blocks(
    series: pa.RecordBatch,
    days: np.ndarray,
    centroids: np.ndarray,
    block_counts: np.ndarray,
    num_probes: int,
) -> list[np.ndarray]:
    """Return the ids of the `num_probes` blocks with the nearest centroids for each series.

    `block_counts` holds the number of blocks assigned to each centroid.
    """
    nonempty_clusters = np.flatnonzero(block_counts)
    block_ends = block_counts.cumsum()
    similarity = (
        unpack_series(series, days).directions() @ centroids[nonempty_clusters].T
    )
    block_ids, probe_idx = [], np.arange(num_probes)
    for nearest in nonempty_clusters[
        np.argsort(-similarity, axis=1, kind="stable")[:, :num_probes]
    ]:
        cumulative_blocks = block_counts[nearest].cumsum()
        ranks = np.searchsorted(cumulative_blocks, probe_idx, side="right")
        block_ids.append(
            (block_ends[nearest[ranks]] - cumulative_blocks[ranks] + probe_idx).astype(
                np.int32
            )
        )
    return block_ids


def best_peers(tile: pa.Table, min_days: int, top_k: int) -> pa.Table:
    """Return the `top_k` most correlated candidates for each query fund, excluding self-matches.

    Rows with a non-null `visit` are queries; all other rows are candidates.
    """
    tile = tile.sort_by("symbol").combine_chunks()
    panel = unpack_series(tile, get_distinct_days(tile))
    symbols = tile["symbol"]
    panel = Panel(_centre_series(panel), panel.present)
    fund_ids = pc.rank(symbols, tiebreaker="dense").to_numpy()
    _, calendar_ids = np.unique(
        np.packbits(panel.present > 0, axis=1), axis=0, return_inverse=True
    )
    is_candidate = tile["visit"].is_null().to_numpy()
    queries = np.flatnonzero(~is_candidate)
    candidates = np.flatnonzero(is_candidate)
    queries = queries[np.argsort(calendar_ids[queries], kind="stable")]
    candidate_panel = panel.take(candidates)
    top_k = min(top_k, len(candidates))
    matches = []

    for batch in np.split(
        queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
    ):
        shared_days, correlation = _correlate_by_calendar(
            panel.take(batch),
            calendar_ids[batch],
            candidate_panel,
            calendar_ids[candidates],
            min_days,
        )
        correlation[
            np.isnan(correlation) | (fund_ids[batch, None] == fund_ids[candidates])
        ] = -np.inf
        for _ in range(top_k):
            columns = correlation.argmax(axis=1)
            rows = np.flatnonzero(
                np.isfinite(correlation[np.arange(len(batch)), columns])
            )
            best_idx = rows, columns[rows]
            matches.append(
                (
                    batch[rows],
                    candidates[columns[rows]],
                    shared_days[best_idx],
                    correlation[best_idx],
                )
            )
            correlation[best_idx] = -np.inf

    query_idx, peer_idx, shared_days, correlation = map(
        np.concatenate, zip(*matches, strict=True)
    )
    return pa.table(
        {
            "symbol": symbols.take(query_idx),
            "peer_symbol": symbols.take(peer_idx),
            "visit": tile["visit"].take(query_idx),
            "shared_days": shared_days.astype(np.int64),
            "correlation": correlation,
        }
    )


def _correlate_by_calendar(
    left: Panel,
    left_calendar_ids: np.ndarray,
    right: Panel,
    right_calendar_ids: np.ndarray,
    min_days: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute shared date counts and correlations as in `correlate`, for pre-centred series.

    Funds with the same dates share a calendar id. A fund's marginal sums depend only on the other
    fund's calendar, so only the cross products need to be summed for every pair.
    """

    def compute_marginal_stats(
        panel: Panel, other: Panel, calendar_ids: np.ndarray
    ) -> list[np.ndarray]:
        _, first_idx, inverse_idx = np.unique(
            calendar_ids, return_index=True, return_inverse=True
        )
        date_masks = other.present[first_idx].T
        shared_days = panel.present @ date_masks
        total = panel.values @ date_masks
        squares = shared_days * (np.square(panel.values) @ date_masks)
        scatter = np.where(shared_days >= min_days, squares - total * total, np.nan)
        scale = 1 / np.sqrt(np.where(scatter > 0, scatter, np.nan))
        is_unstable = scatter < _CANCELLATION_THRESHOLD * squares
        if panel is left:
            return [
                stat.take(inverse_idx, axis=1)
                for stat in (shared_days, total, scale, is_unstable)
            ]
        return [
            stat.T.take(inverse_idx, axis=0) for stat in (total, scale, is_unstable)
        ]

    shared_days, sum_x, scale_x, unstable_x = compute_marginal_stats(
        left, right, right_calendar_ids
    )
    sum_y, scale_y, unstable_y = compute_marginal_stats(right, left, left_calendar_ids)
    correlation = left.values @ right.values.T
    correlation *= shared_days
    correlation -= np.multiply(sum_x, sum_y, out=sum_x)
    correlation *= np.multiply(scale_x, scale_y, out=scale_x)
    if (is_unstable := unstable_x | unstable_y).any():
        recompute_idx = np.nonzero(is_unstable)
        correlation[recompute_idx] = _apply_pairwise(
            _direct_correlation, left, right, *recompute_idx
        )
    return shared_days, correlation.clip(-1, 1, out=correlation)


def _unpack_tile(
    tile: pa.Table,
) -> tuple[pa.Table, Panel, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by symbol, its panel, left/right indices and a unique-pair mask."""
    tile = tile.sort_by("symbol")
    is_left = tile["is_left"].to_numpy()
    is_right = tile["is_right"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    pair_mask = (left[:, None] < right) | ~is_left[right]
    return tile, unpack_series(tile, get_distinct_days(tile)), left, right, pair_mask


def _centre_series(panel: Panel) -> np.ndarray:
    """Subtract each series' upper median, leaving integers small enough to sum exactly."""
    sorted_values = np.sort(np.where(panel.present > 0, panel.values, np.inf), axis=1)
    median_idx = panel.present.sum(axis=1, keepdims=True).astype(int) // 2
    return (
        panel.values - np.take_along_axis(sorted_values, median_idx, axis=1)
    ) * panel.present


def _pearson(
    scatter_xy: np.ndarray, scatter_x: np.ndarray, scatter_y: np.ndarray
) -> np.ndarray:
    scatter_product = scatter_x * scatter_y
    scatter_product[scatter_product <= 0] = np.nan
    return (scatter_xy / np.sqrt(scatter_product)).clip(-1, 1)


def _apply_pairwise(
    metric_fn: Callable[[Panel, Panel], np.ndarray],
    left: Panel,
    right: Panel,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Apply `metric_fn` to the given pairs over their shared dates. Slow but numerically stable."""
    results = np.empty(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        a = left.take(rows[batch])
        b = right.take(columns[batch])
        shared_mask = a.present * b.present
        results[batch] = metric_fn(
            Panel(a.values * shared_mask, shared_mask),
            Panel(b.values * shared_mask, shared_mask),
        )
    return results


def _direct_correlation(a: Panel, b: Panel) -> np.ndarray:
    x, y = (Panel(_centre_series(panel), panel.present).centred() for panel in (a, b))
    return _pearson((x * y).sum(axis=1), (x * x).sum(axis=1), (y * y).sum(axis=1))


def _tracking_error(a: Panel, b: Panel) -> np.ndarray:
    """Return the sample standard deviation of the return differences.

    The result is exactly 0 for identical series, even if they contain an extreme outlier.
    """
    squares = np.square(Panel(a.values - b.values, a.present).centred()).sum(axis=1)
    degrees_of_freedom = a.present.sum(axis=1) - 1
    return np.sqrt(
        squares / np.where(degrees_of_freedom > 0, degrees_of_freedom, np.nan)
    )
