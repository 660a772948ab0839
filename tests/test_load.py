"""Tests that the incremental load exactly matches a reference that applies requests sequentially."""

import random
from datetime import date

import pytest

from quotemill.operators.load_plan import OUTCOME_COLUMNS, mark_stored, plan_load
from quotemill.plans.load import LoadReport, load_responses
from quotemill.queries import jobs, loading, streams
from quotemill.queries.statements import get_statement_sql
from quotemill.sources.tables import (
    API_PAYLOADS,
    WATERMARKS,
    DIM_ETF,
    ETF_METADATA,
    ETF_PRICES,
    LOAD_AUDIT,
    PRICES,
)
from tests.support import one_by_one
from tests.support.awkward import generate_requests
from tests.support.responses import make_payload_row, make_series_body
from tests.support.rows import (
    assert_same_rows,
    make_dataframe,
    read_rows,
    run_sql,
    to_tuples,
    get_weekdays,
    write_inputs,
)

DAYS = get_weekdays(date(2024, 2, 23), 8)


def compute_expected_load(folder: str) -> one_by_one.LoadResult:
    return one_by_one.load(
        *(read_rows(folder, t) for t in (API_PAYLOADS, ETF_PRICES, WATERMARKS))
    )


def assert_load_plan_matches_reference(spark, requests) -> list[tuple]:
    plan = plan_load(
        make_dataframe(spark, API_PAYLOADS, requests),
        make_dataframe(spark, WATERMARKS, []),
    )
    expected = one_by_one.load(requests, [], [])
    assert_same_rows(ETF_PRICES.conform(plan.bars), expected.prices)
    audit_df = plan.audit(mark_stored(plan.bars, make_dataframe(spark, ETF_PRICES, [])))
    assert_same_rows(audit_df.select(OUTCOME_COLUMNS), expected.audit)
    return expected.audit


@pytest.mark.parametrize(
    "query", [loading.incremental_load, streams.stream_incremental_load]
)
def test_loaded_prices_match_reference(spark, folder, query):
    assert_same_rows(query(spark, folder), compute_expected_load(folder).prices)


def test_load_audit_matches_reference(spark, folder):
    assert_same_rows(
        loading.load_audit(spark, folder), compute_expected_load(folder).audit
    )


def test_refreshed_report_covers_new_bars_and_new_versions(spark, folder, tmp_path):
    dimension = read_rows(folder, DIM_ETF)
    snapshot = read_rows(folder, ETF_METADATA)
    versions = one_by_one.apply_fund_snapshot(dimension, snapshot, date(2024, 3, 7))
    keyed_versions = [
        (10**9 + n if row[0] is None else row[0], *row[1:])
        for n, row in enumerate(versions)
    ]
    refreshed_folder = write_inputs(
        tmp_path,
        {ETF_PRICES: compute_expected_load(folder).prices, DIM_ETF: keyed_versions},
    )
    report_sql = get_statement_sql("volatility_ranking").replace(
        "2024-01-16", "2024-02-06"
    )

    assert_same_rows(
        jobs.refresh_warehouse(spark, folder), run_sql(refreshed_folder, report_sql)
    )


@pytest.mark.parametrize("seed", range(3))
def test_interdependent_runs_match_reference(spark, seed):
    assert_load_plan_matches_reference(
        spark, generate_requests(random.Random(seed), runs=150)
    )


def test_chained_runs_depend_on_previous_run_watermark(spark):
    """Run n starts with an invalid bar that the watermark filters out only if run n - 1 succeeded."""
    requests = [make_payload_row("run-0", 2, "S0", 1, make_series_body(DAYS))]
    for run in range(1, 50):
        requests += [
            make_payload_row(
                f"run-{run}",
                1,
                f"S{run - 1}",
                2 * run,
                make_series_body(DAYS, bad=DAYS[:1]),
            ),
            make_payload_row(
                f"run-{run}", 2, f"S{run}", 2 * run + 1, make_series_body(DAYS)
            ),
        ]
    assert {row[3] for row in assert_load_plan_matches_reference(spark, requests)} == {
        "ok"
    }
    audit_without_first_run = assert_load_plan_matches_reference(spark, requests[1:])
    assert {row[3] for row in audit_without_first_run} == {"invalid", "skipped"}


def test_load_reports_outcomes_advances_watermarks_and_is_idempotent(
    spark, warehouse, caplog
):
    payloads_df = make_dataframe(
        spark,
        API_PAYLOADS,
        [
            make_payload_row("limited", 1, "SPY", 0, make_series_body(DAYS)),
            make_payload_row("limited", 2, "QQQ", 1, '{"Note": "wait"}'),
            make_payload_row("limited", 3, "GLD", 2, make_series_body(DAYS)),
            make_payload_row("broken", 1, "VOO", 0, make_series_body(DAYS[:3])),
            make_payload_row("broken", 2, "IVV", 1, None, status=500),
        ],
    )
    expected_report = LoadReport(
        requests=5, inserted=11, updated=0, rate_limited_runs=1, failed_runs=1
    )

    assert load_responses(warehouse, payloads_df) == expected_report
    assert "broken at IVV (http_error)" in caplog.text
    assert "limited at QQQ (rate_limited) wait" in caplog.text
    watermarks_df = warehouse.read(WATERMARKS).drop("updated_at")
    assert_same_rows(watermarks_df, [("SPY", DAYS[-1]), ("VOO", DAYS[2])])

    rows_before_rerun = {
        table: to_tuples(warehouse.read(table))
        for table in (PRICES, WATERMARKS, LOAD_AUDIT)
    }
    assert load_responses(warehouse, payloads_df) == expected_report
    for table, rows in rows_before_rerun.items():
        assert_same_rows(warehouse.read(table), rows)
