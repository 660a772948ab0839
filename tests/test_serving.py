"""Test that dashboards read the stored marts and that exports are complete and correctly sorted."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill import Warehouse
from quotemill.cli import main
from quotemill.plans.adhoc import query_warehouse
from quotemill.plans.dashboards import dashboards, export_dashboards
from quotemill.plans.marts import rebuild_marts
from quotemill.queries.context import STORED_ON, read, create_scratch_warehouse
from quotemill.queries.statements import get_statement_sql
from quotemill.sources import tables
from tests.support.rows import (
    assert_same_rows,
    make_bar,
    make_dataframe,
    run_sql,
    to_tuples,
)

ORDER_BY_CLAUSES = {
    "volatility_ranking": "ORDER BY volatility_stddev NULLS LAST, symbol",
    "benchmark_correlation": "ORDER BY correlation_vs_spy DESC NULLS FIRST, symbol",
}


@pytest.fixture(scope="module")
def built(spark, awkward) -> Warehouse:
    """Return a warehouse with extra price bars appended after the marts were built."""
    stored_tables = (tables.PRICES, tables.CALENDAR, tables.FUNDS, tables.MARKETS)
    warehouse = create_scratch_warehouse(spark, awkward, *stored_tables)
    rebuild_marts(warehouse, *read(spark, awkward, tables.ETF_METADATA), STORED_ON)
    new_bars = [
        make_bar("SPY", date(2030, 6, 3), 1),
        make_bar("SPY", date(2099, 1, 1), 1),
    ]
    warehouse.append(tables.PRICES, make_dataframe(spark, tables.ETF_PRICES, new_bars))
    return warehouse


def test_exports_match_latest_build_and_preserve_order(built, awkward):
    all_dashboards = dashboards()
    summaries = {
        row[0]: row[1:] for row in to_tuples(export_dashboards(built, all_dashboards))
    }
    for name, dashboard in all_dashboards.items():
        files = sorted(Path(built.root, "exports", name).glob("*.parquet"))
        rows = [row for path in files for row in pq.read_table(path).to_pylist()]
        if name == "latest_bars":
            assert rows[0]["price_date"] == date(2099, 1, 1)
        else:
            source_sql = get_statement_sql(
                "daily_performance" if name == "leaderboard" else name
            )
            expected = run_sql(
                awkward,
                f"SELECT * FROM ({source_sql}) {ORDER_BY_CLAUSES.get(name, '')}",
            )
            assert_same_rows(
                [row.values() for row in rows], expected, dashboard.is_ordered
            )
        boundary_symbols = [
            rows[i]["symbol"] if dashboard.is_ordered else None for i in (0, -1)
        ]
        control_total = sum(row[dashboard.control_column] or 0 for row in rows)
        assert summaries[name] == (len(rows), control_total, *boundary_symbols)


def test_export_overwrites_previous_export(built):
    collapse_args = ["--keep", "--collapse", *tables.CUBE_DIMENSIONS]
    for options in ([], collapse_args):
        assert main(["export", built.root, "--dashboards", "cube_slice", *options]) == 0
    assert pq.read_table(f"{built.root}/exports/cube_slice").num_rows == 1


@pytest.mark.parametrize(
    "name", ["cube_slice", "best_fund_per_quarter", "volatility_by_quarter"]
)
def test_cube_views_read_only_cube_files(built, name):
    files = dashboards()[name].serve(built).inputFiles()
    assert files and all(built.path(tables.PRICE_CUBE) in path for path in files)


def test_single_month_query_prunes_partitions(built, capsys):
    query_warehouse(
        built, "SELECT * FROM daily_performance WHERE price_month = 202402"
    ).explain()
    assert "PartitionFilters: [isnotnull(price_month" in capsys.readouterr().out


def test_alerts_start_after_stored_report_date(built, awkward):
    assert (
        main(["stream", built.root, "alerts", f"{awkward}/{{price_feed.parquet}}"]) == 0
    )
    expected = run_sql(awkward, get_statement_sql("move_alerts"))
    assert expected.num_rows
    assert_same_rows(built.read(tables.MOVE_ALERTS), expected)


def test_research_jobs_write_results_and_reports(built):
    assert (
        main(["adjust", built.root])
        == main(["learn", built.root, "--as-of=2024-02-15"])
        == 0
    )
    adjusted_df = built.read(tables.ADJUSTED_PRICES)
    quarantined_df = built.read(tables.UNSOUND_BARS)
    quarantined_count = quarantined_df.filter("reason != ''").count()
    assert (
        quarantined_count
        and adjusted_df.count() + quarantined_count == built.read(tables.PRICES).count()
    )
    assert built.read(tables.FORECAST_ERRORS).count() == 1
    assert built.read(tables.CATEGORY_ACCURACY).first().labelled_funds > 0
