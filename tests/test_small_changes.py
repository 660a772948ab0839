"""A correction or small batch rewrites only the files in the affected partitions."""

from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pytest

from quotemill import Warehouse
from quotemill.plans.deliveries import backfill_fact
from quotemill.plans.marts import rebuild_marts
from quotemill.queries.context import BACKFILLED_AT, create_scratch_warehouse
from quotemill.sources import tables
from quotemill.sources.warehouse import BUCKETS_SETTING
from quotemill.streaming import deliveries, funds, responses
from tests.support.landing import LandingZone
from tests.support.responses import make_payload_row
from tests.support.rows import make_bar, make_dataframe, make_fund_version, write_inputs
from tests.support.settings import configured

DAYS = [date(2023, 12, 5), date(2024, 1, 5)]
SYMBOLS = [f"F{i}" for i in range(40)]
CORRECTION = [(1, 1, *make_bar("F7", DAYS[1], 55))]


@pytest.fixture
def stocked(spark, tmp_path_factory) -> Warehouse:
    """A warehouse seeded with two months of prices for 40 funds, in four buckets."""
    rows_by_table = {
        tables.ETF_PRICES: [
            make_bar(symbol, day, 101) for symbol in SYMBOLS for day in DAYS
        ],
        tables.DIM_ETF: [
            make_fund_version(*key_and_symbol) for key_and_symbol in enumerate(SYMBOLS)
        ],
        tables.MARKETS: [(1, "NYSE", *"xxxxxx")],
    }
    input_dir = write_inputs(tmp_path_factory.mktemp("stock"), rows_by_table)
    seed_tables = (
        tables.PRICES,
        tables.FACT,
        tables.CALENDAR,
        tables.FUNDS,
        tables.MARKETS,
    )
    with configured(spark, {BUCKETS_SETTING: "4"}):
        root = create_scratch_warehouse(spark, input_dir, *seed_tables).root
    return Warehouse(spark, root)


def count_changed_units(
    warehouse: Warehouse, action: Callable, *tracked_tables: tables.Table
) -> list[tuple]:
    """Run `action` and return (changed partition count, total partition count) for each table."""

    def list_parquet_files() -> list[set[Path]]:
        return [
            set(Path(warehouse.path(table)).rglob("*.parquet"))
            for table in tracked_tables
        ]

    files_before = list_parquet_files()
    action()
    return [
        (
            len({path.parent for path in old_files ^ new_files}),
            len({path.parent for path in new_files}),
        )
        for old_files, new_files in zip(files_before, list_parquet_files(), strict=True)
    ]


def test_single_bar_correction_rewrites_one_partition_per_table(spark, stocked):
    def backfill() -> None:
        assert backfill_fact(
            stocked, make_dataframe(spark, tables.PRICE_FEED, CORRECTION), BACKFILLED_AT
        )

    assert count_changed_units(stocked, backfill, tables.PRICES, tables.FACT) == [
        (1, 8),
        (1, 8),
    ]
    close_counts_df = stocked.read(tables.FACT).groupBy("close").count()
    assert sorted(close_counts_df.collect()) == [(55, 1), (101, 79)]


def test_backfill_and_rebuild_report_fact_constraint_violations(spark, stocked):
    def get_failed_columns() -> list[str]:
        failed_checks = (
            stocked.read(tables.FACT_CONSTRAINTS).filter("NOT passed").collect()
        )
        return sorted(check.column_name for check in failed_checks)

    stocked.replace(
        tables.MARKETS, make_dataframe(spark, tables.MARKETS, [(2, "NYSE", *"xxxxxx")])
    )
    assert not backfill_fact(
        stocked, make_dataframe(spark, tables.PRICE_FEED, CORRECTION), BACKFILLED_AT
    )
    assert get_failed_columns() == ["market_key"]

    stocked.append(tables.FACT, stocked.read(tables.FACT).limit(1))
    assert not rebuild_marts(stocked, stocked.read(tables.FUNDS), DAYS[1], models=[])
    assert get_failed_columns() == ["etf_key,date_key", "market_key"]


def test_cube_stream_rewrites_only_affected_partitions(stocked, tmp_path):
    landing = LandingZone(
        stocked, tables.PRICE_FEED, tmp_path, deliveries.stream_price_cube
    )
    landing.run()
    landing.land(CORRECTION)
    tracked_tables = (tables.PRICES, tables.CUBE_CELLS, tables.PRICE_CUBE)
    partition_counts = count_changed_units(stocked, landing.run, *tracked_tables)
    # The cube has an extra partition for its rollups across all funds.
    assert partition_counts == [(1, 8), (1, 4), (2, 5)]
    grand_total = stocked.read(tables.PRICE_CUBE).orderBy("trading_days").tail(1)[0]
    assert (grand_total.trading_days, grand_total.min_close) == (80, 55)


def test_fund_stream_rewrites_only_affected_partition(stocked, tmp_path):
    landing = LandingZone(
        stocked, tables.ETF_METADATA_LOG, tmp_path, funds.stream_funds
    )
    landing.land([(1, "F7", datetime(2024, 2, 16), "Renamed", "Equity", None, "USD")])
    assert count_changed_units(stocked, landing.run, tables.FUNDS) == [(1, 4)]
    assert sorted(row.etf_key for row in stocked.read(tables.FUNDS).collect()) == list(
        range(41)
    )


def test_api_health_stream_stores_requests_in_date_partitioned_table(
    warehouse, tmp_path
):
    landing = LandingZone(
        warehouse, tables.API_PAYLOADS, tmp_path, responses.stream_api_health
    )
    landing.land(
        [make_payload_row("a", day, "SPY", day * 24 * 60, None) for day in range(3)]
    )
    landing.run()
    landing.land([make_payload_row("late", 1, "SPY", 1, None)])
    assert count_changed_units(warehouse, landing.run, tables.REQUEST_STATUSES) == [
        (1, 3)
    ]
    assert not list(
        Path(warehouse.stream_folder(tables.API_HEALTH.name)).rglob("*.delta")
    )
