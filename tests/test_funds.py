"""Tests for SCD Type 2 maintenance of the fund dimension."""

from datetime import date, datetime

import pytest

from quotemill.operators.quality import find_version_violations
from quotemill.plans.funds import FundChanges, maintain_funds, replay_observations
from quotemill.plans.setup import import_tables, init_warehouse
from quotemill.queries import funds, jobs, streams
from quotemill.queries.context import read, create_scratch_warehouse
from quotemill.sources.tables import (
    CALENDAR,
    WATERMARKS,
    DIM_ETF,
    ETF_METADATA,
    ETF_METADATA_LOG,
    FACT,
    FUNDS,
    MARKETS,
    PRICES,
)
from tests.support import one_by_one
from tests.support.one_by_one import check_and_mask_new_keys
from tests.support.rows import (
    assert_same_rows,
    make_dataframe,
    read_rows,
    to_tuples,
    make_fund_version,
)

FIRST_DAY = date(2020, 1, 1)
EFFECTIVE = date(2024, 2, 16)


def test_maintain_fund_dimension_matches_reference(spark, folder):
    dimension = read_rows(folder, DIM_ETF)
    snapshot = read_rows(folder, ETF_METADATA)
    actual = check_and_mask_new_keys(
        to_tuples(funds.maintain_fund_dimension(spark, folder)), dimension
    )
    assert_same_rows(
        actual, one_by_one.apply_fund_snapshot(dimension, snapshot, EFFECTIVE)
    )


def test_seed_missing_funds(spark, folder):
    dimension = read_rows(folder, DIM_ETF)
    snapshot = read_rows(folder, ETF_METADATA)
    existing_symbols = {row[1] for row in dimension}
    new_rows = [
        (None, *row, FIRST_DAY, None, True, True)
        for row in snapshot
        if row[0] not in existing_symbols
    ]
    actual = check_and_mask_new_keys(
        to_tuples(funds.seed_missing_funds(spark, folder)), dimension
    )
    assert_same_rows(actual, [(*row, False) for row in dimension] + new_rows)


def test_init_warehouse_seeds_fund_dimension(spark, folder):
    expected = [
        (None, *row, FIRST_DAY, None, True) for row in read_rows(folder, ETF_METADATA)
    ]
    assert_same_rows(
        check_and_mask_new_keys(to_tuples(jobs.init_warehouse(spark, folder)), []),
        expected,
    )


@pytest.mark.parametrize(
    "query", [funds.replay_fund_history, streams.stream_fund_dimension]
)
def test_change_log_replay_matches_reference(spark, folder, query):
    dimension = read_rows(folder, DIM_ETF)
    change_log = read_rows(folder, ETF_METADATA_LOG)
    actual = to_tuples(query(spark, folder))
    expected = one_by_one.replay_change_log(dimension, change_log)

    assert_same_rows(check_and_mask_new_keys(actual, dimension), expected)
    entry_ids_in_key_order = [row[-1] for row in sorted(actual) if row[-1] is not None]
    assert entry_ids_in_key_order == [
        row[-1] for row in expected if row[-1] is not None
    ]


def test_change_log_replay_is_idempotent(spark, awkward):
    warehouse = create_scratch_warehouse(spark, awkward, FUNDS)
    replay_observations(warehouse, *read(spark, awkward, ETF_METADATA_LOG))
    first_replay_rows = to_tuples(warehouse.read(FUNDS))
    replay_observations(warehouse, *read(spark, awkward, ETF_METADATA_LOG))
    assert_same_rows(warehouse.read(FUNDS), first_replay_rows)


def test_snapshot_and_change_log_updates_can_be_interleaved(spark, warehouse):
    def replay_change(entry_id: int, day: int, category: str) -> None:
        rows = [
            (
                entry_id + 100 * n,
                symbol,
                datetime(2024, 2, day),
                *make_fund_version(0, symbol, category)[2:6],
            )
            for n, symbol in enumerate(["OLD", "NEW"])
        ]
        replay_observations(warehouse, make_dataframe(spark, ETF_METADATA_LOG, rows))

    import_tables(
        warehouse,
        {FUNDS: make_dataframe(spark, DIM_ETF, [make_fund_version(7, "OLD")])},
    )
    replay_change(1, 10, "Observed")
    snapshot = [
        make_fund_version(0, symbol, "Listed")[1:6] for symbol in ("OLD", "NEW")
    ]
    maintain_funds(warehouse, make_dataframe(spark, ETF_METADATA, snapshot), EFFECTIVE)
    replay_change(2, 25, "Observed")
    replay_change(3, 12, "Too late")
    replay_change(4, 20, "Late")

    dimension_df = warehouse.read(FUNDS)
    assert find_version_violations(dimension_df).isEmpty()
    category_changes_df = dimension_df.filter("category != 'Equity'").selectExpr(
        "day(valid_from)", "category"
    )
    assert_same_rows(
        category_changes_df,
        [(10, "Observed"), (16, "Listed"), (20, "Late"), (25, "Observed")] * 2,
    )


def test_counts_changes_and_keeps_zero_length_version_on_same_day_update(
    spark, warehouse
):
    import_tables(
        warehouse,
        {
            FUNDS: make_dataframe(
                spark,
                DIM_ETF,
                [make_fund_version(7, "A"), make_fund_version(3, "GONE")],
            )
        },
    )

    def apply_snapshot(category: str) -> FundChanges:
        snapshot = [
            make_fund_version(0, "A", category)[1:6],
            make_fund_version(0, "B")[1:6],
        ]
        return maintain_funds(
            warehouse, make_dataframe(spark, ETF_METADATA, snapshot), EFFECTIVE
        )

    assert [
        apply_snapshot("Bonds"),
        apply_snapshot("Bonds"),
        apply_snapshot("Gold"),
    ] == [(1, 1), (0, 0), (0, 1)]
    history_df = warehouse.read(FUNDS).filter("symbol != 'B'").orderBy("etf_key")
    assert to_tuples(
        history_df.select("symbol", "category", "valid_from", "valid_to", "is_current")
    ) == [
        ("GONE", "Equity", FIRST_DAY, None, True),
        ("A", "Equity", FIRST_DAY, EFFECTIVE, False),
        ("A", "Bonds", EFFECTIVE, EFFECTIVE, False),
        ("A", "Gold", EFFECTIVE, None, True),
    ]


def test_rejects_snapshot_with_duplicate_symbols(spark, warehouse):
    with pytest.raises(ValueError, match="'A'"):
        maintain_funds(
            warehouse,
            make_dataframe(spark, ETF_METADATA, [make_fund_version(0, "A")[1:6]] * 2),
            EFFECTIVE,
        )
    assert not warehouse.holds(FUNDS)


def test_init_warehouse_rerun_only_inserts_missing_rows(spark, warehouse, awkward):
    init_warehouse(warehouse)
    initial_rows = {
        table: to_tuples(warehouse.read(table)) for table in (CALENDAR, FUNDS, MARKETS)
    }
    assert [len(rows) for rows in initial_rows.values()] == [4018, 5, 2]
    for table in (PRICES, WATERMARKS, FACT):
        stored_df = spark.read.parquet(warehouse.path(table))
        assert (
            stored_df.isEmpty()
            and table.fields.items() <= dict(stored_df.dtypes).items()
        )

    init_warehouse(warehouse)
    for table, rows in initial_rows.items():
        assert_same_rows(warehouse.read(table), rows)

    init_warehouse(warehouse, None, *read(spark, awkward, MARKETS))
    markets = warehouse.read(MARKETS).orderBy("market_key").collect()
    assert [market.market_code for market in markets] == [
        "NYSE",
        "NASDAQ",
        "NY SE",
        "aNySe",
    ]
    assert len({market.market_key for market in markets}) == 4
