"""Tests that a backfill shuffles only changed rows and still matches a full rebuild."""

from datetime import date

import pytest

from quotemill import Warehouse
from quotemill.plans.deliveries import backfill_fact, upsert_deliveries
from quotemill.plans.marts import rebuild_marts
from quotemill.queries.checks import check_fact_constraints
from quotemill.queries.context import (
    BACKFILLED_AT,
    STORED_AT,
    STORED_ON,
    read,
    create_scratch_warehouse,
)
from quotemill.sources.tables import (
    CALENDAR,
    DIM_ETF,
    ETF_PRICES,
    FACT,
    FUNDS,
    MARKETS,
    PRICE_FEED,
    PRICES,
)
from tests.support.rows import (
    assert_same_rows,
    make_bar,
    make_dataframe,
    make_fund_version,
    write_inputs,
)
from tests.support.settings import configured
from tests.support.stops import Stopped, stop_at_write
from tests.support.writes import recorded_plans, count_shuffles

DAY, NEXT = date(2024, 1, 4), date(2024, 1, 5)
# A correction, an unchanged redelivery, and a new bar.
FEED = [
    (1, 1, *make_bar("A", DAY, 55)),
    (2, 1, *make_bar("B", DAY, 101)),
    (3, 1, *make_bar("B", NEXT, 7)),
]
EXPECTED = [
    (1, 20240104, 55, BACKFILLED_AT),
    (2, 20240104, 101, STORED_AT),
    (2, 20240105, 7, BACKFILLED_AT),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    rows_by_table = {
        ETF_PRICES: [make_bar(symbol, DAY, 101) for symbol in "AB"],
        DIM_ETF: [make_fund_version(1, "A"), make_fund_version(2, "B")],
        MARKETS: [(1, "NYSE", *"xxxxxx")],
        PRICE_FEED: FEED,
    }
    return write_inputs(tmp_path_factory.mktemp("backfill"), rows_by_table)


@pytest.fixture
def built(spark, inputs) -> Warehouse:
    warehouse = create_scratch_warehouse(
        spark, inputs, PRICES, CALENDAR, FUNDS, MARKETS
    )
    rebuild_marts(warehouse, warehouse.read(FUNDS), STORED_ON, models=[FACT.name])
    return warehouse


def run_backfill(warehouse: Warehouse, input_dir: str):
    assert backfill_fact(
        warehouse, *read(warehouse.spark, input_dir, PRICE_FEED), BACKFILLED_AT
    )
    return warehouse.read(FACT).select("etf_key", "date_key", "close", "loaded_at")


def test_rewrites_existing_facts_without_shuffle(built, inputs):
    with recorded_plans() as plans:
        assert_same_rows(run_backfill(built, inputs), EXPECTED)
    (rewrite_plan,) = [
        plan for path, plan in plans if built.redo_folder(FACT.name).path in path
    ]
    assert count_shuffles(rewrite_plan.split("FileScan")[0]) == 0


def test_applies_corrections_exceeding_broadcast_limit(spark, built, inputs):
    with configured(spark, {"spark.quotemill.maxBroadcastRows": "0"}):
        assert_same_rows(run_backfill(built, inputs), EXPECTED)
        assert_same_rows(run_backfill(built, inputs), EXPECTED)


@pytest.mark.parametrize("finished_writes", [0, 1])
def test_crash_after_price_upsert_loses_no_changes(built, inputs, finished_writes):
    with stop_at_write(
        built.path(FACT).__eq__, "before", finished_writes
    ), pytest.raises(Stopped):
        run_backfill(built, inputs)
    assert_same_rows(run_backfill(built, inputs), EXPECTED)


def test_fund_version_added_after_build_gets_delivered_bars(spark, built, inputs):
    built.append(FUNDS, make_dataframe(spark, DIM_ETF, [make_fund_version(3, "B")]))
    new_facts = [(3, 20240104, 101, BACKFILLED_AT), (3, 20240105, 7, BACKFILLED_AT)]
    assert_same_rows(run_backfill(built, inputs), EXPECTED + new_facts)


def test_upsert_ignores_stale_delivery_batched_with_newer_ones(spark, warehouse):
    upsert_deliveries(warehouse, make_dataframe(spark, PRICE_FEED, FEED))
    next_batch = [
        (0, 2, *make_bar("A", DAY, 1)),
        (8, 2, *make_bar("B", DAY, 101)),
        (9, 2, *make_bar("B", NEXT, 8)),
    ]
    changed_df = upsert_deliveries(
        warehouse, make_dataframe(spark, PRICE_FEED, next_batch)
    ).changed
    assert_same_rows(changed_df.select("feed_id", "is_stored"), [(9, True)])
    assert_same_rows(
        warehouse.read(PRICES).select("feed_id", "close"), [(1, 55), (8, 101), (9, 8)]
    )


def test_constraint_check_shuffles_only_new_facts(spark, inputs):
    with recorded_plans() as plans:
        report_df = check_fact_constraints(spark, inputs)
    assert_same_rows(report_df.select("rows_checked", "passed"), [(3, True)] * 4)
    assert [
        count_shuffles(plan) for path, plan in plans if path.endswith(FACT.name)
    ] == [0, 0, 1]
