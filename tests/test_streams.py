"""Streaming tests covering multi-file input, duplicate and late rows, restarts and mid-batch crashes."""

from datetime import date
from functools import partial

import pytest

from quotemill.operators.load_plan import OUTCOME_COLUMNS
from quotemill.queries import marts, streams
from quotemill.queries.context import create_scratch_warehouse
from quotemill.queries.statements import get_statement_sql
from quotemill.sources import tables
from quotemill.streaming import deliveries, funds, responses
from tests.support import one_by_one
from tests.support.landing import LandingZone
from tests.support.rows import (
    assert_same_rows,
    make_bar,
    make_dataframe,
    read_rows,
    run_sql,
    to_tuples,
    make_fund_version,
)


def test_load_stream_matches_reference_implementation(spark, awkward, tmp_path):
    seed_tables = (tables.ETF_PRICES, tables.WATERMARKS)
    requests = sorted(
        read_rows(awkward, tables.API_PAYLOADS), key=lambda r: (r[3], r[0], r[1])
    )
    expected = one_by_one.load(
        requests, *(read_rows(awkward, table) for table in seed_tables)
    )
    warehouse = create_scratch_warehouse(
        spark, awkward, tables.PRICES, tables.WATERMARKS
    )

    landing = LandingZone(
        warehouse, tables.API_PAYLOADS, tmp_path, responses.stream_load
    )
    landing.run_roughly(requests, crash_at=tables.LOAD_AUDIT)

    assert_same_rows(warehouse.read(tables.PRICES).drop("feed_id"), expected.prices)
    assert_same_rows(
        warehouse.read(tables.LOAD_AUDIT).select(OUTCOME_COLUMNS), expected.audit
    )
    assert_same_rows(
        warehouse.read(tables.WATERMARKS).drop("updated_at"), expected.cursors.items()
    )


def test_api_health_stream_matches_batch_sql(spark, awkward, warehouse, tmp_path):
    landing = LandingZone(
        warehouse, tables.API_PAYLOADS, tmp_path, responses.stream_api_health
    )
    landing.run_roughly(
        read_rows(awkward, tables.API_PAYLOADS), crash_at=tables.API_HEALTH
    )
    expected = run_sql(awkward, get_statement_sql("hourly_api_health"))
    assert_same_rows(warehouse.read(tables.API_HEALTH), expected)


def test_fund_dimension_stream_matches_change_log_replay(spark, awkward, tmp_path):
    dimension_rows = read_rows(awkward, tables.DIM_ETF)
    change_log = read_rows(awkward, tables.ETF_METADATA_LOG)
    warehouse = create_scratch_warehouse(spark, awkward, tables.FUNDS)
    landing = LandingZone(
        warehouse, tables.ETF_METADATA_LOG, tmp_path, funds.stream_funds
    )
    landing.run_roughly(change_log, crash_at=tables.FUNDS)

    actual = one_by_one.check_and_mask_new_keys(
        to_tuples(warehouse.read(tables.FUNDS)), dimension_rows
    )
    assert_same_rows(actual, one_by_one.replay_change_log(dimension_rows, change_log))


@pytest.mark.parametrize(
    ("job", "stored", "result", "expected"),
    [
        (deliveries.stream_prices, [tables.PRICES], tables.PRICES, "upsert_prices"),
        (
            deliveries.stream_daily_leaders,
            [],
            tables.DAILY_LEADERS,
            "delivered_daily_leaders",
        ),
        (
            deliveries.stream_price_cube,
            [tables.PRICES, tables.FUNDS],
            tables.PRICE_CUBE,
            "cube_after_feed",
        ),
    ],
)
def test_feed_streams_match_batch_sql(
    spark, awkward, tmp_path, job, stored, result, expected
):
    warehouse = create_scratch_warehouse(spark, awkward, *stored)
    landing = LandingZone(warehouse, tables.PRICE_FEED, tmp_path, job)
    landing.run_roughly(read_rows(awkward, tables.PRICE_FEED), crash_at=result)
    assert_same_rows(
        warehouse.read(result).drop("feed_id"),
        run_sql(awkward, get_statement_sql(expected)),
    )


def test_move_alerts_stream_matches_batch_sql(spark, realistic, warehouse, tmp_path):
    warehouse.replace(
        tables.VOLATILITY_RANKING, marts.volatility_ranking(spark, realistic)
    )
    job = partial(deliveries.stream_move_alerts, as_of=date(2024, 2, 15))
    landing = LandingZone(warehouse, tables.PRICE_FEED, tmp_path, job)
    landing.run_roughly(
        read_rows(realistic, tables.PRICE_FEED), crash_at=tables.MOVE_ALERTS
    )
    expected = run_sql(realistic, get_statement_sql("move_alerts"))
    assert_same_rows(warehouse.read(tables.MOVE_ALERTS), expected)


def test_corrections_rerank_or_clear_daily_leaders(warehouse, tmp_path):
    day = date(2024, 2, 16)
    landing = LandingZone(
        warehouse, tables.PRICE_FEED, tmp_path, deliveries.stream_daily_leaders
    )

    def ingest_and_get_leaders(*feed_records: tuple[int, tuple]) -> list[tuple]:
        landing.land([(feed_id, 1, *row) for feed_id, row in feed_records])
        landing.run()
        return sorted(
            to_tuples(
                warehouse.read(tables.DAILY_LEADERS).select("daily_rank", "symbol")
            )
        )

    initial_records = [
        (10 + n, make_bar(symbol, day, 104 - n)) for n, symbol in enumerate("ABCD")
    ]
    assert ingest_and_get_leaders(*initial_records) == [(1, "A"), (2, "B"), (3, "C")]
    stale_record = (1, make_bar("D", day, 200))
    correction = (20, make_bar("A", day, 90))
    assert ingest_and_get_leaders(stale_record, correction) == [
        (1, "B"),
        (2, "C"),
        (3, "D"),
    ]
    null_return_records = [
        (30 + n, make_bar(symbol, day, 1, open_=0)) for n, symbol in enumerate("ABCD")
    ]
    assert ingest_and_get_leaders(*null_return_records) == []


def test_cube_stream_detects_bars_written_by_another_job(spark, warehouse, tmp_path):
    warehouse.append(
        tables.FUNDS, make_dataframe(spark, tables.DIM_ETF, [make_fund_version(1, "A")])
    )
    landing = LandingZone(
        warehouse, tables.PRICE_FEED, tmp_path, deliveries.stream_price_cube
    )
    landing.land([(1, 1, *make_bar("A", date(2024, 2, 16), 101))])
    landing.run()
    assert warehouse.is_in_step(tables.PRICE_CUBE.name, *deliveries.CUBE_TABLES)

    warehouse.merge(
        tables.PRICES,
        make_dataframe(spark, tables.ETF_PRICES, [make_bar("A", date(2023, 5, 2), 9)]),
    )
    landing.run()
    assert warehouse.read(tables.PRICE_CUBE).selectExpr(
        "max(trading_days)"
    ).first() == (2,)


def test_stream_reads_multi_file_parquet_directory(spark, awkward, tmp_path):
    payloads_df = spark.read.parquet(f"{awkward}/api_payloads.parquet")
    payloads_df.repartition(3).write.parquet(str(tmp_path / "api_payloads.parquet"))
    actual_df = streams.stream_api_health(spark, str(tmp_path))
    assert_same_rows(
        actual_df, run_sql(awkward, get_statement_sql("hourly_api_health"))
    )
