"""Test that a job interrupted at any write and then restarted matches an uninterrupted run."""

from datetime import date

import pytest

from quotemill import Warehouse
from quotemill.plans.deliveries import backfill_fact
from quotemill.plans.refresh import LoadFailed, refresh_warehouse
from quotemill.queries.context import read, create_scratch_warehouse
from quotemill.sources.tables import (
    API_PAYLOADS,
    CALENDAR,
    WATERMARKS,
    ETF_METADATA,
    ETF_PRICES,
    FACT,
    FUNDS,
    LOAD_AUDIT,
    MARKETS,
    PRICE_CUBE,
    PRICE_FEED,
    PRICES,
    PUBLISHED_TABLES,
)
from tests.support.rows import assert_same_rows, to_tuples
from tests.support.stops import Stopped, stop_at_write

AS_OF = date(2024, 3, 7)
STORED_TABLES = (PRICES, WATERMARKS, CALENDAR, FUNDS, MARKETS)


def read_published_tables(warehouse: Warehouse) -> dict:
    return {
        table: to_tuples(warehouse.read(table))
        for table in PUBLISHED_TABLES
        if warehouse.holds(table)
    }


def run_refresh(warehouse: Warehouse, folder: str, **options):
    inputs = read(warehouse.spark, folder, API_PAYLOADS, ETF_METADATA)
    return refresh_warehouse(warehouse, *inputs, AS_OF, **options)


@pytest.fixture(scope="module")
def unbroken(spark, awkward) -> dict:
    warehouse = create_scratch_warehouse(spark, awkward, *STORED_TABLES)
    run_refresh(warehouse, awkward)
    return read_published_tables(warehouse)


@pytest.mark.parametrize("when", ["before", "during", "after"])
def test_refresh_recovers_from_interruption_at_each_table(
    spark, awkward, unbroken, when
):
    warehouse = create_scratch_warehouse(spark, awkward, *STORED_TABLES)
    for table in (FUNDS, PRICES, WATERMARKS, LOAD_AUDIT, FACT, PRICE_CUBE):
        with stop_at_write(warehouse.path(table).__eq__, when), pytest.raises(Stopped):
            run_refresh(warehouse, awkward)
    run_refresh(warehouse, awkward)

    resumed = read_published_tables(warehouse)
    assert resumed.keys() == unbroken.keys()
    for table, rows in unbroken.items():
        assert_same_rows(resumed[table], rows)


def test_partially_written_redo_log_is_ignored(spark, awkward, unbroken):
    warehouse = create_scratch_warehouse(spark, awkward, *STORED_TABLES)
    for kind in (FUNDS.name, "load", PRICES.name):
        redo_path = warehouse.redo_folder(kind).path
        with stop_at_write(
            lambda path, redo_path=redo_path: redo_path in path, "during"
        ):
            with pytest.raises(Stopped):
                run_refresh(warehouse, awkward)
    run_refresh(warehouse, awkward)

    for table, rows in read_published_tables(warehouse).items():
        assert_same_rows(rows, unbroken[table])


def test_stop_on_failure_skips_mart_rebuild(spark, awkward, unbroken):
    warehouse = create_scratch_warehouse(spark, awkward, *STORED_TABLES)
    with pytest.raises(LoadFailed):
        run_refresh(warehouse, awkward, stop_on_failure=True)
    assert_same_rows(warehouse.read(PRICES), unbroken[PRICES])
    assert not warehouse.holds(FACT)
