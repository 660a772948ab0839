"""Explicit schemas and keys for all input and warehouse tables. Schemas are never inferred."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.functions.decimals import MEASURE_TYPE, PRICE_TYPE, WIDE_INTEGER_TYPE

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUES = [*PRICE_COLUMNS, "volume"]
BAR_KEY = ["symbol", "price_date"]
REQUEST_KEY = ["run_id", "request_seq"]
FUND_ATTRIBUTES = ["etf_name", "category", "index_tracked", "currency"]
DAILY_MEASURES = [
    "daily_change",
    "daily_change_pct",
    "daily_spread",
    "daily_spread_pct",
]
CUBE_DIMENSIONS = ["symbol", "category", "year", "quarter"]
SUBTOTAL_FLAGS = {
    dimension: f"is_{dimension}_subtotal" for dimension in CUBE_DIMENSIONS
}
BUCKET = "bucket"

# Prices and volumes have high cardinality but adjacent values are close, so disable dictionary
# encoding for them and use Parquet v2 delta encoding.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in BAR_VALUES + DAILY_MEASURES
    },
}


class PeriodPartition(NamedTuple):
    """A partition column and the SQL expression that computes its integer value."""

    column: str
    sql: str


def _partition_by_month(date_col: str) -> PeriodPartition:
    return PeriodPartition("price_month", f"year({date_col}) * 100 + month({date_col})")


def _partition_by_day(partition_col: str, date_col: str) -> PeriodPartition:
    return PeriodPartition(
        partition_col,
        f"zeroifnull(year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}))",
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: location, schema and primary key.

    Large tables are partitioned by `period`, by a hash of the `bucket_by` column, or by both. Rows
    with the same key must map to the same partition. `origin` names a lineage column that
    identifies each row's source record; writers without a source record may omit it.
    """

    layer: str
    name: str
    fields: dict[str, str]
    key: list[str]
    period: PeriodPartition | None = None
    bucket_by: str | None = None
    origin: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.fields.items())

    @property
    def partition_columns(self) -> list[str]:
        return ([self.period.column] if self.period else []) + (
            [BUCKET] if self.bucket_by else []
        )

    @property
    def stored_ddl(self) -> str:
        return ", ".join(
            [self.ddl, *(f"{name} int" for name in self.partition_columns)]
        )

    def as_exported(self) -> "Table":
        """Return the table definition for exports, without the `origin` lineage column."""
        fields = {
            name: dtype for name, dtype in self.fields.items() if name != self.origin
        }
        return replace(self, fields=fields, origin=None)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of `df` to match this table's schema."""
        exprs = {name: f"`{name}`" for name in self.fields}
        if self.origin and self.origin not in df.columns:
            exprs[self.origin] = "NULL"
        return df.selectExpr(
            *[
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.fields.items()
            ]
        )


_BAR_KEY_FIELDS = {"symbol": "string", "price_date": "date"}
_BAR_VALUE_FIELDS = {**dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE), "volume": "bigint"}
_ATTRIBUTE_FIELDS = dict.fromkeys(FUND_ATTRIBUTES, "string")
_REQUEST_FIELDS = {
    "run_id": "string",
    "request_seq": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
}
_FETCH_DAY_PARTITION = _partition_by_day("fetch_day", "fetched_at")

# Input layer: external source data and exports from an existing warehouse.

API_PAYLOADS = Table(
    "input",
    "api_payloads",
    {**_REQUEST_FIELDS, "http_status": "int", "body": "string"},
    REQUEST_KEY,
)
PRICE_FEED = Table(
    "input",
    "price_feed",
    {
        "feed_id": "bigint",
        "batch_id": "bigint",
        **_BAR_KEY_FIELDS,
        **dict.fromkeys(PRICE_COLUMNS, MEASURE_TYPE),
        "volume": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    ["feed_id"],
)
ETF_METADATA = Table(
    "input", "etf_metadata", {"symbol": "string", **_ATTRIBUTE_FIELDS}, ["symbol"]
)
ETF_METADATA_LOG = Table(
    "input",
    "etf_metadata_log",
    {
        "entry_id": "bigint",
        "symbol": "string",
        "observed_at": "timestamp_ntz",
        **_ATTRIBUTE_FIELDS,
    },
    ["entry_id"],
)
ETF_PRICES = Table(
    "input",
    "etf_prices",
    {**_BAR_KEY_FIELDS, **_BAR_VALUE_FIELDS, "fetched_at": "timestamp_ntz"},
    BAR_KEY,
)
DIM_ETF = Table(
    "input",
    "dim_etf",
    {
        "etf_key": "bigint",
        "symbol": "string",
        **_ATTRIBUTE_FIELDS,
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
    ["etf_key"],
)

# Raw layer: ingested price bars and ingestion metadata.

PRICES = Table(
    "raw",
    "etf_prices",
    {**ETF_PRICES.fields, "feed_id": "bigint"},
    BAR_KEY,
    period=_partition_by_month("price_date"),
    bucket_by="symbol",
    origin="feed_id",
)
WATERMARKS = Table(
    "raw",
    "etl_watermark",
    {"symbol": "string", "last_loaded_date": "date", "updated_at": "timestamp_ntz"},
    ["symbol"],
)
LOAD_AUDIT = Table(
    "raw",
    "load_audit",
    {
        **_REQUEST_FIELDS,
        "status": "string",
        "inserted": "bigint",
        "updated": "bigint",
        "last_loaded_date": "date",
        "http_status": "int",
        "reason": "string",
        "message": "string",
        "bad_bar_date": "date",
    },
    REQUEST_KEY,
    _FETCH_DAY_PARTITION,
)
REJECTED_DELIVERIES = Table(
    "raw",
    "rejected_deliveries",
    {**PRICE_FEED.fields, "reason": "string"},
    ["feed_id"],
    _FETCH_DAY_PARTITION,
)
FUND_OBSERVATIONS = replace(
    ETF_METADATA_LOG, layer="raw", name="fund_observations", bucket_by="symbol"
)
FORMER_VERSIONS = Table(
    "raw",
    "former_versions",
    {
        "etf_key": "bigint",
        "symbol": "string",
        "valid_to": "date",
        "is_current": "boolean",
    },
    ["etf_key", "valid_to", "is_current"],
)

# Marts layer: the star schema and derived tables.

CALENDAR = Table(
    "marts",
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "is_trading_day": "boolean",
    },
    ["date_key"],
)
FUNDS = Table(
    "marts",
    "dim_etf",
    {**DIM_ETF.fields, "entry_id": "bigint"},
    ["etf_key"],
    bucket_by="symbol",
    origin="entry_id",
)
MARKETS = Table(
    "marts",
    "dim_market",
    {
        "market_key": "bigint",
        "market_code": "string",
        "market_name": "string",
        "country": "string",
        "timezone": "string",
        "market_open": "string",
        "market_close": "string",
        "currency": "string",
    },
    ["market_code"],
)
FACT = Table(
    "marts",
    "fact_prices",
    {
        "date_key": "int",
        "etf_key": "bigint",
        "market_key": "bigint",
        **_BAR_VALUE_FIELDS,
        **dict.fromkeys(DAILY_MEASURES, MEASURE_TYPE),
        "loaded_at": "timestamp_ntz",
    },
    ["etf_key", "date_key"],
    period=PeriodPartition("price_month", "CAST(date_key DIV 100 AS INT)"),
    bucket_by="etf_key",
)
DAILY_PERFORMANCE = Table(
    "marts",
    "daily_performance",
    {
        "full_date": "date",
        "year": "int",
        "month_name": "string",
        "day_name": "string",
        "symbol": "string",
        "etf_name": "string",
        "category": "string",
        **_BAR_VALUE_FIELDS,
        "daily_change": MEASURE_TYPE,
        "daily_change_pct": MEASURE_TYPE,
        "daily_spread_pct": MEASURE_TYPE,
        "daily_rank": "bigint",
    },
    ["full_date", "symbol"],
    period=_partition_by_month("full_date"),
)
VOLATILITY_RANKING = Table(
    "marts",
    "volatility_ranking",
    {
        "symbol": "string",
        "etf_name": "string",
        "category": "string",
        "trading_days": "bigint",
        "latest_close": PRICE_TYPE,
        "period_low": PRICE_TYPE,
        "period_high": PRICE_TYPE,
        "return_30d_pct": MEASURE_TYPE,
        "volatility_stddev": MEASURE_TYPE,
        "avg_spread_pct": MEASURE_TYPE,
        "avg_daily_volume": "bigint",
        "stability_rank": "bigint",
    },
    ["symbol"],
)
BENCHMARK_CORRELATION = Table(
    "marts",
    "benchmark_correlation",
    {
        "symbol": "string",
        "observations": "bigint",
        "correlation_vs_spy": MEASURE_TYPE,
        "avg_daily_return": MEASURE_TYPE,
        "return_stddev": MEASURE_TYPE,
        "correlation_label": "string",
    },
    ["symbol"],
)
PRICE_CUBE = Table(
    "marts",
    "price_cube",
    {
        **dict.fromkeys(CUBE_DIMENSIONS, "string"),
        **dict.fromkeys(SUBTOTAL_FLAGS.values(), "int"),
        "trading_days": "bigint",
        "avg_close": PRICE_TYPE,
        "min_close": PRICE_TYPE,
        "max_close": PRICE_TYPE,
        "total_volume": WIDE_INTEGER_TYPE,
        "avg_return_pct": MEASURE_TYPE,
        "volatility_stddev": MEASURE_TYPE,
    },
    [*CUBE_DIMENSIONS, *SUBTOTAL_FLAGS.values()],
    period=PeriodPartition("over_all_funds", SUBTOTAL_FLAGS["symbol"]),
    bucket_by="symbol",
)
QUALITY_REPORT = Table(
    "marts",
    "quality_report",
    {
        "model": "string",
        "column_name": "string",
        "check_name": "string",
        "rows_checked": "bigint",
        "failures": "bigint",
        "passed": "boolean",
    },
    ["model", "column_name", "check_name"],
)
FACT_CONSTRAINTS = replace(QUALITY_REPORT, name="fact_constraints")
DAILY_LEADERS = Table(
    "marts",
    "daily_leaders",
    {
        "price_date": "date",
        "symbol": "string",
        "daily_change_pct": MEASURE_TYPE,
        "daily_rank": "bigint",
    },
    ["price_date", "symbol"],
)
API_HEALTH = Table(
    "marts",
    "api_health",
    {
        "hour_start": "timestamp_ntz",
        "status": "string",
        "requests": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
    },
    ["hour_start", "status"],
)
MOVE_ALERTS = Table(
    "marts",
    "move_alerts",
    {
        "feed_id": "bigint",
        **_BAR_KEY_FIELDS,
        "daily_change_pct": MEASURE_TYPE,
        "volatility_stddev": MEASURE_TYPE,
    },
    ["feed_id"],
    _partition_by_day("price_day", "price_date"),
)
ADJUSTED_PRICES = Table(
    "marts",
    "adjusted_prices",
    {
        **_BAR_KEY_FIELDS,
        "close": PRICE_TYPE,
        "split_factor": "double",
        **{f"adj_{name}": "double" for name in BAR_VALUES},
    },
    BAR_KEY,
    _partition_by_month("price_date"),
)
APPLIED_SPLITS = Table(
    "marts",
    "applied_splits",
    {**_BAR_KEY_FIELDS, "new_shares": "int", "old_shares": "int"},
    BAR_KEY,
)
UNSOUND_BARS = Table(
    "marts", "unsound_bars", {**ETF_PRICES.fields, "reason": "string"}, BAR_KEY
)
VOLATILITY_FORECASTS = Table(
    "marts",
    "volatility_forecasts",
    {
        "symbol": "string",
        "month_start": "date",
        **{
            f"{prefix}_volatility": "double"
            for prefix in ("previous", "actual", "predicted")
        },
    },
    ["symbol", "month_start"],
)
FORECAST_ERRORS = Table(
    "marts",
    "forecast_errors",
    {"tested_forecasts": "bigint", "model_error": "double", "repeat_error": "double"},
    [],
)
CATEGORY_SUGGESTIONS = Table(
    "marts",
    "category_suggestions",
    {"symbol": "string", "category": "string", "predicted_category": "string"},
    ["symbol"],
)
CATEGORY_ACCURACY = Table(
    "marts",
    "category_accuracy",
    {"labelled_funds": "bigint", "accuracy": "double", "commonest_share": "double"},
    [],
)

# State layer: job state persisted between steps and batches.

_CUBE_CELL_FIELDS = {
    "year": "int",
    "quarter": "int",
    "bar_count": "bigint",
    "close_total": "decimal(22,4)",
    "min_close": PRICE_TYPE,
    "max_close": PRICE_TYPE,
    "total_volume": WIDE_INTEGER_TYPE,
    "return_count": "bigint",
    "return_total": "decimal(28,0)",
    "return_squares": WIDE_INTEGER_TYPE,
}
CUBE_CELLS = Table(
    "state",
    "cube_cells",
    {"symbol": "string", **_CUBE_CELL_FIELDS},
    ["symbol", "year", "quarter"],
    bucket_by="symbol",
)
CUBE_TOTALS = Table(
    "state",
    "cube_totals",
    {"fund_bucket": "int", "category": "string", **_CUBE_CELL_FIELDS},
    ["fund_bucket", "category", "year", "quarter"],
)
FIRST_SIGHTINGS = Table(
    "state",
    "first_sightings",
    {"symbol": "string", "current_key": "bigint", "highest_key": "bigint"},
    ["symbol"],
    bucket_by="symbol",
)
PLANNED_BARS = Table(
    "state",
    "planned_bars",
    {**_REQUEST_FIELDS, **ETF_PRICES.fields, "is_stored": "boolean"},
    BAR_KEY,
)
ENDED_RUNS = Table(
    "state", "ended_runs", _REQUEST_FIELDS, REQUEST_KEY, bucket_by="run_id"
)
REQUEST_STATUSES = Table(
    "state",
    "request_statuses",
    {**_REQUEST_FIELDS, "status": "string"},
    REQUEST_KEY,
    _FETCH_DAY_PARTITION,
)

# Warehouse tables intended for downstream queries.
PUBLISHED_TABLES = (
    PRICES,
    WATERMARKS,
    LOAD_AUDIT,
    REJECTED_DELIVERIES,
    FUND_OBSERVATIONS,
    FORMER_VERSIONS,
    CALENDAR,
    FUNDS,
    MARKETS,
    FACT,
    DAILY_PERFORMANCE,
    VOLATILITY_RANKING,
    BENCHMARK_CORRELATION,
    PRICE_CUBE,
    QUALITY_REPORT,
    FACT_CONSTRAINTS,
    DAILY_LEADERS,
    API_HEALTH,
    MOVE_ALERTS,
    ADJUSTED_PRICES,
    APPLIED_SPLITS,
    UNSOUND_BARS,
    VOLATILITY_FORECASTS,
    FORECAST_ERRORS,
    CATEGORY_SUGGESTIONS,
    CATEGORY_ACCURACY,
)
