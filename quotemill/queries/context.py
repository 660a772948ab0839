"""Shared query helpers: default dates, input readers and scratch warehouses."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.calendar import build_calendar
from quotemill.operators.facts import build_fact
from quotemill.operators.staging import stage_prices
from quotemill.operators.star import StarSchema
from quotemill.plans.marts import RUN_TIME
from quotemill.plans.setup import import_tables
from quotemill.sources.inputs import InputFolder
from quotemill.sources.scratch import create_scratch_folder
from quotemill.sources.tables import CALENDAR, DIM_ETF, ETF_PRICES, FACT, MARKETS, Table
from quotemill.sources.warehouse import Warehouse

# The stored tables are a snapshot from the evening of STORED_ON. New input arrives from NEXT_DAY
# onwards: the last fetch runs start on LAST_RUN_DAY, and the feed is complete at BACKFILLED_AT.
STORED_ON = date(2024, 2, 15)
STORED_AT = datetime.combine(STORED_ON, RUN_TIME)
NEXT_DAY = date(2024, 2, 16)
LAST_RUN_DAY = date(2024, 3, 7)
BACKFILLED_AT = datetime.combine(date(2024, 3, 8), RUN_TIME)


def read(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from `folder`. The calendar and fact tables are derived instead."""

    def read_table(table: Table) -> DataFrame:
        if table is CALENDAR:
            return build_calendar(spark)
        if table is FACT:
            return derive_fact(spark, folder)
        return InputFolder(spark, folder).read(table)

    return [read_table(table) for table in tables]


def read_star(spark: SparkSession, folder: str) -> StarSchema:
    return StarSchema.from_prices(*read(spark, folder, ETF_PRICES, DIM_ETF))


def derive_fact(
    spark: SparkSession,
    folder: str,
    loaded_at: datetime = STORED_AT,
    point_in_time: bool = False,
) -> DataFrame:
    prices, *dimensions = read(spark, folder, ETF_PRICES, CALENDAR, DIM_ETF, MARKETS)
    return build_fact(stage_prices(prices), *dimensions, loaded_at, point_in_time)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from `folder`."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    import_tables(
        warehouse, dict(zip(tables, read(spark, folder, *tables), strict=True))
    )
    return warehouse


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Write `df` to `table` in a new scratch warehouse and read it back."""
    warehouse = Warehouse(df.sparkSession, create_scratch_folder(df.sparkSession))
    warehouse.replace(table, df)
    return warehouse.read(table)
