"""Test the physical plan properties that keep jobs efficient on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from quotemill.operators import cube, reports, responses
from quotemill.operators.calendar import build_calendar
from quotemill.plans.marts import rebuild_marts
from quotemill.queries import analytics, checks, loading, marts
from quotemill.queries.context import (
    derive_fact,
    read,
    read_star,
    create_scratch_warehouse,
)
from quotemill.queries.statements import get_statement_sql
from quotemill.sources import tables
from quotemill.sources.tables import API_PAYLOADS, PRICES
from tests.support.rows import assert_same_rows, run_sql
from tests.support.settings import configured
from tests.support.writes import recorded_plans, count_shuffles

pytestmark = pytest.mark.usefixtures("cluster_like")

AS_OF = date(2024, 2, 15)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (marts.stage_prices, 0),
        (marts.latest_bars, 0),
        (checks.check_bar_consistency, 0),
        (loading.classify_payloads, 1),
        (analytics.period_bars, 1),
        (analytics.moving_average_trend, 1),
        (analytics.max_drawdown, 1),
        (analytics.rolling_volatility, 1),
        (analytics.ewma_volatility, 1),
        (analytics.unusual_moves, 1),
        (analytics.rolling_correlation, 1),
        (analytics.benchmark_beta, 1),
        (analytics.outperformance_streaks, 1),
    ],
)
def test_queries_limit_shuffles_and_avoid_python_udfs(
    spark, realistic, plan_of, query, most
):
    plan = plan_of(query(spark, realistic))
    assert shuffles(plan) <= most
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_benchmark_correlation_pushes_down_filters_and_prunes_columns(
    spark, realistic, plan_of
):
    plan = plan_of(reports.benchmark_correlation(read_star(spark, realistic), AS_OF))
    assert "GreaterThanOrEqual(price_date,2023-11-17)" in plan
    assert re.search(r"PushedFilters: .*price_date.*EqualTo\(symbol,SPY\)", plan)
    assert "volume" not in plan
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", plan, re.MULTILINE)) == 1


def count_parquet_scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))


def test_gap_detection_scans_once_after_computing_sessions(spark, realistic, plan_of):
    assert count_parquet_scans(plan_of(checks.missing_sessions(spark, realistic))) == 1


def test_sliced_daily_ranking_joins_funds_once(spark, realistic, plan_of):
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        report_df = reports.daily_performance(
            read_star(spark, realistic), build_calendar(spark)
        )
    plan = plan_of(report_df)
    assert "_slice" in plan and "dim_etf" not in plan and count_parquet_scans(plan) == 2
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", plan, re.MULTILINE)) == 1


def test_category_matrix_avoids_python_udfs(spark, awkward, plan_of):
    plan = plan_of(analytics.category_correlation_matrix(spark, awkward))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_fact_build_broadcasts_only_calendar(spark, realistic, plan_of):
    plan = plan_of(derive_fact(spark, realistic))
    assert len(re.findall(r"^\(\d+\) BroadcastExchange", plan, re.MULTILINE)) == 1
    assert not re.search("Cartesian|NestedLoop", plan)


def test_cube_preaggregates_before_expand(spark, realistic, plan_of):
    plan_tree = plan_of(cube.price_cube(read_star(spark, realistic))).split("\n\n")[0]
    assert "HashAggregate" in plan_tree.split("Expand")[1]


def test_read_since_lists_only_recent_partitions(spark, awkward):
    files = (
        create_scratch_warehouse(spark, awkward, PRICES)
        .read_since(PRICES, AS_OF)
        .inputFiles()
    )
    assert min(re.search(r"month=(\d+)", path)[1] for path in files) == "202402"


def test_each_json_nesting_level_is_parsed_once(spark, realistic, plan_of):
    series_df = responses.parse_series(*read(spark, realistic, API_PAYLOADS))
    assert plan_of(series_df).count("from_json(") == 3


def test_rebuild_ranks_and_partitions_leaderboard_in_one_shuffle(spark, awkward):
    stored_tables = (PRICES, tables.CALENDAR, tables.FUNDS, tables.MARKETS)
    warehouse = create_scratch_warehouse(spark, awkward, *stored_tables)
    models = (tables.FACT, tables.DAILY_PERFORMANCE)
    default_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.shuffle.partitions": "200",
    }
    with configured(spark, default_conf), recorded_plans() as plans:
        rebuild_marts(
            warehouse,
            warehouse.read(tables.FUNDS),
            AS_OF,
            [table.name for table in models],
        )
    assert [count_shuffles(dict(plans)[warehouse.path(table)]) for table in models] == [
        0,
        1,
    ]
    expected = run_sql(awkward, get_statement_sql("daily_performance"))
    assert_same_rows(warehouse.read(tables.DAILY_PERFORMANCE), expected)
