"""Run a warehouse job. The exit status is 1 if a data quality check fails or a load is aborted."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from quotemill.operators.load_failures import build_failure_report
from quotemill.plans.adhoc import query_warehouse
from quotemill.plans.dashboards import dashboards, export_dashboards
from quotemill.plans.deliveries import (
    advance_watermarks,
    backfill_fact,
    upsert_deliveries,
)
from quotemill.plans.funds import maintain_funds, repair_funds, replay_observations
from quotemill.plans.load import load_responses
from quotemill.plans.marts import MODELS, RUN_TIME, MartSettings, rebuild_marts
from quotemill.plans.refresh import LoadFailed, refresh_warehouse
from quotemill.plans.research import (
    publish_adjusted_prices,
    publish_forecasts,
    publish_suggestions,
)
from quotemill.plans.setup import import_tables, init_warehouse
from quotemill.session import start_session
from quotemill.sources import tables
from quotemill.sources.inputs import FILE_FORMATS, read_input, stream_input
from quotemill.sources.seeds import default_funds
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import deliveries, funds, responses

log = logging.getLogger(__name__)

Options = argparse.Namespace

_IMPORTABLE_TABLES = {
    table.name: table
    for table in (tables.PRICES, tables.WATERMARKS, tables.FUNDS, tables.MARKETS)
}
_STREAMS = {
    "load": (tables.API_PAYLOADS, responses.stream_load),
    "api-health": (tables.API_PAYLOADS, responses.stream_api_health),
    "funds": (tables.ETF_METADATA_LOG, funds.stream_funds),
    "prices": (tables.PRICE_FEED, deliveries.stream_prices),
    "leaders": (tables.PRICE_FEED, deliveries.stream_daily_leaders),
    "cube": (tables.PRICE_FEED, deliveries.stream_price_cube),
    "alerts": (tables.PRICE_FEED, deliveries.stream_move_alerts),
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    warehouse = Warehouse(start_session(options.master), options.warehouse)
    try:
        return options.run(warehouse, options) or 0
    except LoadFailed as exc:
        log.error("%s", exc)
        return 1


def _init(warehouse: Warehouse, options: Options) -> None:
    """Create the tables and the calendar, and seed funds and markets."""
    path = options.markets
    markets_df = (
        _read_table_input(warehouse, options, tables.MARKETS, path) if path else None
    )
    init_warehouse(warehouse, _load_fund_list(warehouse, options), markets_df)


def _import(warehouse: Warehouse, options: Options) -> None:
    """Initialize a table from another system's export."""
    table = _IMPORTABLE_TABLES[options.table]
    import_tables(
        warehouse, {table: _read_table_input(warehouse, options, table.as_exported())}
    )


def _refresh(warehouse: Warehouse, options: Options) -> int:
    """Run the weekday refresh: update funds, load prices, build marts and check data quality."""
    payloads_df = _read_table_input(warehouse, options, tables.API_PAYLOADS)
    funds_df = _load_fund_list(warehouse, options)
    report = refresh_warehouse(
        warehouse,
        payloads_df,
        funds_df,
        options.as_of,
        options.stop_on_failure,
        _build_mart_settings(options),
    )
    return 0 if report.checks_passed else 1


def _funds(warehouse: Warehouse, options: Options) -> None:
    """Apply the fund list to the fund dimension."""
    maintain_funds(warehouse, _load_fund_list(warehouse, options), options.as_of)


def _replay(warehouse: Warehouse, options: Options) -> None:
    """Replay the fund metadata log into the fund dimension."""
    replay_observations(
        warehouse, _read_table_input(warehouse, options, tables.ETF_METADATA_LOG)
    )


def _load(warehouse: Warehouse, options: Options) -> None:
    """Load raw quote API responses."""
    load_responses(
        warehouse, _read_table_input(warehouse, options, tables.API_PAYLOADS)
    )


def _backfill(warehouse: Warehouse, options: Options) -> int:
    """Upsert bars from the price feed into the price and fact tables."""
    feed_df = _read_table_input(warehouse, options, tables.PRICE_FEED)
    run_timestamp = datetime.combine(options.as_of, RUN_TIME)
    checks_passed = True
    if options.prices_only:
        upsert_deliveries(warehouse, feed_df)
    else:
        checks_passed = backfill_fact(
            warehouse, feed_df, run_timestamp, _build_mart_settings(options)
        )
    if options.move_cursors:
        advance_watermarks(warehouse, feed_df, run_timestamp)
    return 0 if checks_passed else 1


def _rebuild(warehouse: Warehouse, options: Options) -> int:
    """Rebuild all or selected models and run the data quality checks."""
    funds_df = _load_fund_list(warehouse, options)
    settings = _build_mart_settings(options)
    return (
        0
        if rebuild_marts(warehouse, funds_df, options.as_of, options.models, settings)
        else 1
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Process files added to the input directory since the stream last ran."""
    table, job = _STREAMS[options.name]
    stream_df = stream_input(
        warehouse.spark, table, options.input, options.format, options.batch_files
    )
    job(warehouse, stream_df, every=options.every)


def _show(warehouse: Warehouse, options: Options) -> None:
    """Print the first rows of a dashboard."""
    dashboard = dashboards(options.keep, options.collapse)[options.dashboard]
    dashboard.serve(warehouse).show(options.rows, truncate=False)


def _export(warehouse: Warehouse, options: Options) -> None:
    """Write all or selected dashboards, complete and sorted, to the warehouse exports directory."""
    available = dashboards(options.keep, options.collapse)
    selected = {name: available[name] for name in options.dashboards or available}
    export_dashboards(warehouse, selected).show(truncate=False)


def _failures(warehouse: Warehouse, options: Options) -> None:
    """Print the failure reasons for the most recent aborted fetch runs."""
    report_df = build_failure_report(warehouse.read(tables.LOAD_AUDIT))
    report_df.orderBy("fetched_at", ascending=False).show(options.rows, truncate=False)


def _repair(warehouse: Warehouse, options: Options) -> None:
    """Repair overlaps, gaps and incorrect flags in the fund dimension."""
    warehouse.require(tables.FUNDS)
    repair_funds(warehouse)


def _adjust(warehouse: Warehouse, options: Options) -> None:
    """Publish the split-adjusted price history, excluding invalid bars."""
    publish_adjusted_prices(warehouse, warehouse.read(tables.PRICES))


def _learn(warehouse: Warehouse, options: Options) -> None:
    """Publish category suggestions and recent volatility forecasts, with accuracy metrics."""
    prices_df = warehouse.read(tables.PRICES)
    current_month = options.as_of.replace(day=1)
    publish_suggestions(
        warehouse, prices_df, warehouse.read(tables.FUNDS), options.as_of
    )
    start_month = (current_month - timedelta(weeks=12)).replace(day=1)
    publish_forecasts(warehouse, prices_df, start_month, current_month)


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Print the first rows of a SQL query over the warehouse's tables."""
    query_warehouse(warehouse, options.question).show(options.rows, truncate=False)


def _read_table_input(
    warehouse: Warehouse, options: Options, table: tables.Table, path: str | None = None
) -> DataFrame:
    return read_input(warehouse.spark, table, path or options.input, options.format)


def _load_fund_list(warehouse: Warehouse, options: Options) -> DataFrame:
    if options.fund_list:
        return _read_table_input(
            warehouse, options, tables.ETF_METADATA, options.fund_list
        )
    return default_funds(warehouse.spark)


def _build_mart_settings(options: Options) -> MartSettings:
    return MartSettings(
        benchmark=options.benchmark, point_in_time=options.point_in_time
    )


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(UTC).date()
    dimension_spec = {"nargs": "*", "choices": tables.CUBE_DIMENSIONS}
    arg_specs = {
        "warehouse": {"help": "the warehouse's folder"},
        "input": {"help": "a file or folder of input rows"},
        "table": {"choices": _IMPORTABLE_TABLES},
        "name": {"choices": _STREAMS},
        "dashboard": {"choices": dashboards()},
        "question": {"help": "a SELECT statement"},
        "--master": {"help": "the Spark master, unless the launcher sets it"},
        "--format": {
            "choices": FILE_FORMATS,
            "default": "parquet",
            "help": "of the input files",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": today,
            "help": "default: today in UTC",
        },
        "--fund-list": {"help": "the tracked funds; default: five large US funds"},
        "--markets": {"help": "the exchanges; default: NYSE and NASDAQ"},
        "--models": {
            "nargs": "*",
            "choices": MODELS,
            "default": MODELS,
            "help": "default: all",
        },
        "--benchmark": {"default": MartSettings.benchmark},
        "--point-in-time": {
            "action": "store_true",
            "help": "key bars to their date's version",
        },
        "--stop-on-failure": {
            "action": "store_true",
            "help": "leave the marts if a run failed",
        },
        "--prices-only": {"action": "store_true", "help": "leave the fact as it is"},
        "--move-cursors": {"action": "store_true", "help": "count the bars as loaded"},
        "--every": {"help": 'keep running at this interval, such as "1 minute"'},
        "--batch-files": {"type": int, "help": "the most files in one batch"},
        "--dashboards": {"nargs": "+", "choices": dashboards(), "help": "default: all"},
        "--keep": {
            **dimension_spec,
            "default": ["year"],
            "help": "shown by cube_slice; default: year",
        },
        "--collapse": {
            **dimension_spec,
            "default": [],
            "help": "totalled by cube_slice",
        },
        "--rows": {"type": int, "default": 50},
    }
    mart_args = "--as-of --benchmark --point-in-time"
    commands: dict[Callable[[Warehouse, Options], int | None], str] = {
        _init: "--fund-list --markets --format",
        _import: "table input --format",
        _refresh: f"input --fund-list --format --stop-on-failure {mart_args}",
        _funds: "--fund-list --format --as-of",
        _replay: "input --format",
        _load: "input --format",
        _backfill: f"input --format --prices-only --move-cursors {mart_args}",
        _rebuild: f"--fund-list --format --models {mart_args}",
        _stream: "name input --format --every --batch-files",
        _repair: "",
        _adjust: "",
        _learn: "--as-of",
        _show: "dashboard --rows --keep --collapse",
        _export: "--dashboards --keep --collapse",
        _failures: "--rows",
        _sql: "question --rows",
    }

    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__[1:], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in ("warehouse", *arg_names.split(), "--master"):
            subparser.add_argument(name, **arg_specs[name])
    return parser
