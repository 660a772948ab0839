"""Helpers for building small test tables and comparing results row by row."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.sources import tables
from quotemill.sources.tables import Table

INPUT_TABLES = (
    tables.API_PAYLOADS,
    tables.PRICE_FEED,
    tables.ETF_METADATA,
    tables.ETF_METADATA_LOG,
    tables.ETF_PRICES,
    tables.DIM_ETF,
    tables.WATERMARKS,
    tables.MARKETS,
)
FETCHED_AT = datetime(2024, 2, 15, 22)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def price(value: float | str | Decimal) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.0001"))


def make_bar(
    symbol: str,
    day: date,
    close: float | str,
    open_: float | str = 100,
    volume: int = 1000,
):
    """Build an OHLCV row with high/low 1 outside open/close. By default, close=101 returns +1%."""
    open_price = price(open_)
    close_price = price(close)
    return (
        symbol,
        day,
        open_price,
        max(open_price, close_price) + 1,
        min(open_price, close_price) - 1,
        close_price,
        volume,
        FETCHED_AT,
    )


def get_weekdays(end_date: date, count: int) -> list[date]:
    """Return the last `count` weekdays on or before `end_date`, in ascending order."""
    days = (end_date - timedelta(offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count][::-1]


def make_bars_with_returns(
    symbol: str, days: Sequence[date], returns: Iterable[float]
) -> list[tuple]:
    """Build one bar per percentage return, skipping days whose return is NaN."""
    pairs = zip(days, returns, strict=True)
    return [
        make_bar(symbol, day, round(100 + return_pct, 4))
        for day, return_pct in pairs
        if not math.isnan(return_pct)
    ]


def make_fund_version(
    key: int, symbol: str, category: str = "Equity", index: str | None = None
) -> tuple:
    """Build a current fund dimension row, valid from the start of the calendar."""
    return (
        key,
        symbol,
        f"{symbol} Fund",
        category,
        index,
        "USD",
        date(2020, 1, 1),
        None,
        True,
    )


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.fields.items()]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), StructType.fromDDL(table.ddl)
    )


def write_inputs(folder: Path, rows_by_table: Mapping[Table, Iterable[tuple]]) -> str:
    """Write every input table to `folder`. Tables not in `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def read_rows(folder: str, table: Table) -> list[tuple]:
    return to_tuples(pq.read_table(f"{folder}/{table.name}.parquet"))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{folder}/{table.name}.parquet").create_view(table.name)
        if Path(documents_path := f"{folder}/documents.parquet").exists():
            conn.read_parquet(documents_path).create_view("documents")
        return conn.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows are equal, comparing doubles with a tolerance of 1e-9."""
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for found, wanted in zip(actual, expected, strict=False):
        if found != wanted:
            rows_match = len(found) == len(wanted) and all(
                map(_values_match, found, wanted)
            )
            assert rows_match, f"\nfound  {found}\nwanted {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
