"""Initialize a warehouse, either empty or from exports of an existing one."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.calendar import build_calendar
from quotemill.plans.funds import seed_funds
from quotemill.session import run_concurrently
from quotemill.sources.seeds import default_funds, default_markets
from quotemill.sources.tables import CALENDAR, WATERMARKS, FACT, MARKETS, PRICES, Table
from quotemill.sources.warehouse import Warehouse


def init_warehouse(
    warehouse: Warehouse,
    fund_list: DataFrame | None = None,
    markets: DataFrame | None = None,
) -> None:
    """Create the empty tables, write the calendar, and seed any missing funds and markets."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        *[partial(warehouse.create, table) for table in (PRICES, WATERMARKS, FACT)],
        partial(seed_calendar, warehouse),
        partial(
            seed_markets,
            warehouse,
            default_markets(spark) if markets is None else markets,
        ),
        partial(
            seed_funds,
            warehouse,
            default_funds(spark) if fund_list is None else fund_list,
        ),
    )


def import_tables(warehouse: Warehouse, contents: Mapping[Table, DataFrame]) -> None:
    """Create tables from the given DataFrames, e.g. when migrating from another system."""
    if existing := [table.name for table in contents if warehouse.holds(table)]:
        raise ValueError(
            f"An import never replaces a table, and these exist: {existing}"
        )
    run_concurrently(
        warehouse.spark,
        *[partial(warehouse.append, *item) for item in contents.items()],
    )


def seed_calendar(warehouse: Warehouse) -> None:
    warehouse.prepare(CALENDAR)
    warehouse.insert_absent(CALENDAR, build_calendar(warehouse.spark))


def seed_markets(warehouse: Warehouse, markets: DataFrame) -> None:
    """Insert markets whose code is not already stored.

    Incoming keys keep their order and are offset only as needed to exceed the existing keys.
    """
    warehouse.prepare(MARKETS)
    max_existing_key = warehouse.read(MARKETS).agg(F.max("market_key")).scalar()
    min_incoming_key = markets.agg(F.min("market_key")).scalar()
    offset = F.greatest(max_existing_key - min_incoming_key + 1, F.lit(0))
    warehouse.insert_absent(
        MARKETS, markets.withColumn("market_key", F.col("market_key") + offset)
    )
