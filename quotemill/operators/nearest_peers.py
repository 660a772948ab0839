"""Approximate nearest-neighbour search for each fund's most correlated peers across all funds.

Uses an inverted file (IVF) index: funds are assigned to their nearest centroid and split into
blocks of bounded size, and each fund probes only the blocks with the nearest centroids. One bounded
sample fits the centroids; a second is searched exhaustively to estimate the probe count needed for
the target recall. Reported correlations are exact, but a true peer may be missed.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.kernels.correlation import best_peers, fit_centroids, find_nearest_blocks
from quotemill.operators.series import (
    BLOCK_SIZE,
    group_by_tile,
    pack_series,
    is_non_constant,
)
from quotemill.operators.staging import compute_daily_returns, filter_recent_bars
from quotemill.sources.scratch import materialize

log = logging.getLogger(__name__)

_FIT_SAMPLE_SIZE = 20_000
_RECALL_SAMPLE_SIZE = 1_000
_MAX_CENTROIDS = 2_000
_QUERIES_PER_TILE = 8 * BLOCK_SIZE
_TIE_TOLERANCE = 1e-9

_SERIES_SCHEMA = "symbol string, days array<int>, ticks array<double>"
_PEERS_SCHEMA = "symbol string, peer_symbol string, peer_rank int, shared_days bigint, correlation double"


def nearest_peers(
    prices: DataFrame,
    as_of: date,
    days: int = 90,
    min_days: int = 30,
    top_k: int = 5,
    target_recall: float = 0.92,
    cell_size: int = 64,
) -> DataFrame:
    """Return up to `top_k` ranked peers per fund, with a recall of about `target_recall` or more.

    The index has at most one centroid per `cell_size` funds.
    """
    series = pack_series(compute_daily_returns(filter_recent_bars(prices, as_of, days)))
    series = materialize(
        series.filter((F.size("days") >= min_days) & is_non_constant())
    )
    if not (num_funds := series.count()):
        return prices.sparkSession.createDataFrame([], _PEERS_SCHEMA)
    last_day = (as_of - date(1970, 1, 1)).days
    axis = np.arange(last_day - days, last_day + 1)

    num_cells = math.ceil(
        min(num_funds / cell_size, math.sqrt(num_funds) / 2, _MAX_CENTROIDS)
    )
    index = _BlockIndex.build(series, axis, num_cells)
    recall_sample = _sample_series(series, _RECALL_SAMPLE_SIZE, seed=1)
    exact_results = index.search(recall_sample, index.blocks, min_days, top_k)
    num_probes = (
        _estimate_probe_count(exact_results, top_k, target_recall) or index.blocks
    )
    log.info(
        "Each of %d funds visits %d of %d blocks", num_funds, num_probes, index.blocks
    )

    return (
        index.search(series, num_probes, min_days, top_k)
        .select("symbol", "peer_symbol", _peer_rank(), "shared_days", "correlation")
        .filter(F.col("peer_rank") <= top_k)
    )


@dataclass(frozen=True)
class _BlockIndex:
    """IVF index assigning each series to one `block`. A centroid's blocks have consecutive IDs."""

    members: DataFrame
    axis: np.ndarray
    centres: np.ndarray
    blocks_per_centre: np.ndarray

    @classmethod
    def build(cls, series: DataFrame, axis: np.ndarray, num_cells: int) -> Self:
        centroids = fit_centroids(
            _sample_series(series, _FIT_SAMPLE_SIZE, seed=0).toArrow(), axis, num_cells
        )
        routed = _with_probe_blocks(
            series, axis, centroids, np.ones(len(centroids), int), 1
        )
        assigned = routed.withColumn("cell", F.col("route")[0])
        block_counts = np.zeros(len(centroids), int)
        for cell, size in assigned.groupBy("cell").count().collect():
            block_counts[cell] = math.ceil(size / BLOCK_SIZE)

        offset, count = (
            F.lit(arr)[F.col("cell")]
            for arr in (block_counts.cumsum() - block_counts, block_counts)
        )
        block = (offset + F.pmod(F.xxhash64("symbol"), count)).cast("int")
        return cls(
            assigned.select(*series.columns, block.alias("block")),
            axis,
            centroids,
            block_counts,
        )

    @property
    def blocks(self) -> int:
        return int(self.blocks_per_centre.sum())

    def search(
        self, series: DataFrame, num_probes: int, min_days: int, top_k: int
    ) -> DataFrame:
        """Return each series' top peers in every probed block, with the probe index as `visit`.

        A block with many queries is replicated across several tiles to keep each tile small.
        """
        routed = _with_probe_blocks(
            series, self.axis, self.centres, self.blocks_per_centre, num_probes
        )
        queries = routed.select(
            *series.columns, F.posexplode("route").alias("visit", "block")
        )
        tile_count = F.ceil(F.count("*") / _QUERIES_PER_TILE).alias("tiles")
        tiles_per_block = F.broadcast(queries.groupBy("block").agg(tile_count))
        query_tile = F.pmod(F.hash("symbol"), F.col("tiles"))
        all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        queries = queries.join(tiles_per_block, "block").withColumn("tile", query_tile)
        members = self.members.join(tiles_per_block, "block").withColumn(
            "tile", all_tiles
        )
        combined = queries.unionByName(members, allowMissingColumns=True).drop("tiles")
        return group_by_tile(combined, "block", "tile").applyInArrow(
            lambda tile: best_peers(tile, min_days, top_k),
            "symbol string, peer_symbol string, visit int, shared_days bigint, correlation double",
        )


def _with_probe_blocks(
    series: DataFrame,
    axis: np.ndarray,
    centroids: np.ndarray,
    block_counts: np.ndarray,
    num_probes: int,
) -> DataFrame:
    """Add `route`, each series' `num_probes` nearest blocks, given per-centroid `block_counts`."""

    def add_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_SIZE):
                chunk = batch.slice(start, BLOCK_SIZE)
                probe_blocks = find_nearest_blocks(
                    chunk, axis, centroids, block_counts, num_probes
                )
                yield chunk.append_column(
                    "route", pa.array(probe_blocks, pa.list_(pa.int32()))
                )

    return materialize(
        series.mapInArrow(add_route, f"{_SERIES_SCHEMA}, route array<int>")
    )


def _sample_series(series: DataFrame, size: int, seed: int) -> DataFrame:
    return series.orderBy(F.xxhash64(F.lit(seed), "symbol"), "symbol").limit(size)


def _peer_rank() -> Column:
    by_correlation = Window.partitionBy("symbol").orderBy(
        F.desc("correlation"), "peer_symbol"
    )
    return F.row_number().over(by_correlation).alias("peer_rank")


def _estimate_probe_count(
    exact_results: DataFrame, top_k: int, target_recall: float
) -> int | None:
    """Estimate the probes needed to reach `target_recall` from a sample's exhaustive search.

    Adds three standard errors to the target to allow for sampling error. Returns None if the
    sample has no peers.
    """
    fund_window = Window.partitionBy("symbol")
    kth_correlation = F.min(
        F.when(F.col("peer_rank") <= top_k, F.col("correlation"))
    ).over(fund_window)
    earliest_matches = (
        exact_results.select("*", _peer_rank())
        .withColumn("last_best", kth_correlation)
        .filter(F.col("correlation") >= F.col("last_best") - _TIE_TOLERANCE)
        .withColumn("place", F.row_number().over(fund_window.orderBy("visit")))
        .filter(F.col("place") <= top_k)
    )
    if not (
        probe_indices := [
            row.visit for row in earliest_matches.select("visit").collect()
        ]
    ):
        return None
    quantile = target_recall + 3 * math.sqrt(
        target_recall * (1 - target_recall) * top_k / len(probe_indices)
    )
    return int(np.quantile(probe_indices, min(quantile, 1), method="higher")) + 1
