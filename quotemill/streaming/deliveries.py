"""Streaming jobs that consume the price feed.

The leaderboard and the cube must retract a bar when it is corrected, which a running aggregate
cannot do for ranks or min/max values. Their streams therefore upsert into the price table and
recompute only the dates or fund quarters affected by each batch. The first three streams in this
module all write to that table, so they must run sequentially, not concurrently.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.calendar import in_calendar
from quotemill.operators.cube import (
    ALL_LABEL,
    build_cube_cells,
    cube_slice,
    merge_cells,
    roll_up,
)
from quotemill.operators.feed import find_large_moves
from quotemill.operators.funds import get_current_versions
from quotemill.operators.ordering import top_n_per_period
from quotemill.operators.staging import (
    RETURN_COLUMN,
    compute_daily_returns,
    stage_prices,
)
from quotemill.operators.star import year_and_quarter
from quotemill.plans.deliveries import upsert_deliveries
from quotemill.plans.marts import get_report_date
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import (
    CUBE_CELLS,
    CUBE_TOTALS,
    DAILY_LEADERS,
    FUNDS,
    MOVE_ALERTS,
    PRICE_CUBE,
    PRICES,
    VOLATILITY_RANKING,
)
from quotemill.sources.warehouse import PartitionKey, Warehouse
from quotemill.streaming.runner import run_stream

CUBE_TABLES = (PRICES, FUNDS, CUBE_CELLS, CUBE_TOTALS, PRICE_CUBE)


def stream_prices(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> None:
    """Upsert price bars, keeping the valid delivery with the highest `feed_id` for each bar."""
    warehouse.prepare(PRICES)
    run_stream(
        warehouse, PRICES.name, feed, partial(upsert_deliveries, warehouse), every
    )


def stream_daily_leaders(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None, places: int = 3
) -> None:
    """Maintain the bars in the top `places` ranks by return for each date in the feed."""

    def process_batch(batch_df: DataFrame) -> None:
        deliveries = upsert_deliveries(warehouse, batch_df).latest
        months = {month for month, _ in warehouse.units_of(PRICES, deliveries)}
        bars = warehouse.read_periods(PRICES, months)
        dates = deliveries.select("price_date").distinct()
        returns = compute_daily_returns(
            bars.join(F.broadcast(dates), "price_date", "left_semi")
        )
        leaders = top_n_per_period(returns, ["price_date"], RETURN_COLUMN, places)
        warehouse.replace_groups(
            DAILY_LEADERS, dates, leaders.withColumnRenamed("place", "daily_rank")
        )

    warehouse.prepare(DAILY_LEADERS)
    run_stream(warehouse, DAILY_LEADERS.name, feed, process_batch, every)


def stream_price_cube(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> None:
    """Incrementally keep the cube in sync with the stored prices, using per-fund quarterly cells.

    Each batch recomputes the affected cells and rewrites their funds' buckets. The all-funds rows
    are aggregated from stored per-bucket totals. A full rebuild runs only on the first start, or
    on a restart if the prices, funds or cube have changed since the last completed batch.
    """

    def process_batch(batch_df: DataFrame) -> None:
        deliveries = upsert_deliveries(warehouse, batch_df).latest
        affected_keys = deliveries.select("symbol", *year_and_quarter()).distinct()
        partitions = warehouse.units_of(PRICES, deliveries)
        cells = _build_cube_cells(
            warehouse.read_units(PRICES, _expand_to_quarters(partitions))
        )
        cells = cells.join(affected_keys, CUBE_CELLS.key, "left_semi")
        warehouse.replace_groups(CUBE_CELLS, affected_keys, cells)
        buckets = {(bucket,) for _, bucket in partitions}
        warehouse.rewrite(PRICE_CUBE, _refresh_cube_buckets(warehouse, buckets))
        warehouse.mark_in_step(PRICE_CUBE.name, *CUBE_TABLES)

    warehouse.prepare(*CUBE_TABLES)
    if not warehouse.is_in_step(PRICE_CUBE.name, *CUBE_TABLES):
        warehouse.replace(CUBE_CELLS, _build_cube_cells(warehouse.read(PRICES)))
        buckets = {(bucket,) for bucket in range(warehouse.buckets)}
        warehouse.replace(PRICE_CUBE, _refresh_cube_buckets(warehouse, buckets))
        warehouse.mark_in_step(PRICE_CUBE.name, *CUBE_TABLES)
    run_stream(warehouse, PRICE_CUBE.name, feed, process_batch, every)


def stream_move_alerts(
    warehouse: Warehouse,
    feed: DataFrame,
    as_of: date | None = None,
    every: str | None = None,
    multiple: int = 3,
) -> None:
    """Record alerts for deliveries dated after `as_of` moving over `multiple` standard deviations.

    Standard deviations come from a snapshot of the volatility report taken at stream start, and
    `as_of` defaults to that report's date. Each delivery alerts at most once, and later
    corrections do not retract alerts.
    """
    as_of = as_of or get_report_date(warehouse, VOLATILITY_RANKING)
    volatility = materialize(
        warehouse.read(VOLATILITY_RANKING).select("symbol", "volatility_stddev")
    )

    def process_batch(batch_df: DataFrame) -> None:
        alerts = materialize(find_large_moves(batch_df, volatility, as_of, multiple))
        warehouse.insert_absent(MOVE_ALERTS, alerts)

    warehouse.prepare(MOVE_ALERTS)
    run_stream(warehouse, MOVE_ALERTS.name, feed, process_batch, every)


def _build_cube_cells(bars: DataFrame) -> DataFrame:
    return build_cube_cells(stage_prices(bars.filter(in_calendar(F.col("price_date")))))


def _refresh_cube_buckets(
    warehouse: Warehouse, buckets: set[PartitionKey]
) -> DataFrame:
    """Overwrite the totals for `buckets`; return their per-fund cube rows and the all-funds rows."""
    funds = get_current_versions(warehouse.read_units(FUNDS, buckets))
    cells = warehouse.read_units(CUBE_CELLS, buckets).join(funds, "symbol")
    bucket_ids = warehouse.spark.range(warehouse.buckets, numPartitions=1).toDF(
        "fund_bucket"
    )
    warehouse.replace_groups(
        CUBE_TOTALS,
        bucket_ids.filter(F.col("fund_bucket").isin([bucket for (bucket,) in buckets])),
        merge_cells(
            cells, warehouse.bucket_of("symbol").alias("fund_bucket"), "category"
        ),
    )
    totals = warehouse.read(CUBE_TOTALS).withColumn("symbol", F.lit(ALL_LABEL))
    per_fund = cube_slice(roll_up(cells), keep=["symbol"])
    return per_fund.union(cube_slice(roll_up(totals), collapse=["symbol"]))


def _expand_to_quarters(units: list[PartitionKey]) -> set[PartitionKey]:
    """Expand each (month, bucket) price partition to all three months of its quarter."""
    quarter_starts = {
        (month - (month % 100 - 1) % 3, bucket) for month, bucket in units
    }
    return {
        (start + offset, bucket)
        for start, bucket in quarter_starts
        for offset in range(3)
    }
