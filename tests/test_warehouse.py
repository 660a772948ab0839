"""Tests for warehouse writes, the scratch data location and the CLI."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.cli import main
from quotemill.operators.quality import fact_constraints, build_quality_report
from quotemill.queries.context import read
from quotemill.sources import tables
from quotemill.sources.inputs import read_input
from quotemill.sources.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_checkpoint_folder,
)
from tests.support.responses import make_payload_row, make_series_body
from tests.support.rows import (
    assert_same_rows,
    make_bar,
    make_dataframe,
    read_rows,
    to_tuples,
    get_weekdays,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 5) for month in (1, 2, 3))


def test_merge_rewrites_only_month_partitions_with_updates(spark, warehouse):
    def list_parquet_files() -> set[Path]:
        return set(Path(warehouse.root).rglob("*.parquet"))

    existing_rows = [
        make_bar(symbol, day, 100)
        for symbol in "AB"
        for day in (JANUARY, FEBRUARY, MARCH)
    ]
    warehouse.replace(
        tables.PRICES, make_dataframe(spark, tables.ETF_PRICES, existing_rows)
    )
    files_before = list_parquet_files()
    incoming_rows = [make_bar("A", JANUARY, 7), make_bar("C", MARCH, 8)]
    warehouse.merge(
        tables.PRICES, make_dataframe(spark, tables.ETF_PRICES, incoming_rows)
    )

    assert_same_rows(
        warehouse.read(tables.PRICES).drop("feed_id"), existing_rows[1:] + incoming_rows
    )
    assert {path.parts[-3][-6:] for path in files_before - list_parquet_files()} == {
        "202401"
    }
    assert {path.parts[-3][-6:] for path in list_parquet_files() - files_before} == {
        "202401",
        "202403",
    }


@pytest.mark.parametrize("table", [tables.PRICES, tables.ETF_PRICES])
def test_replace_preserves_existing_table_on_write_failure(spark, warehouse, table):
    original_df = make_dataframe(
        spark, tables.ETF_PRICES, [make_bar("A", JANUARY, 1), make_bar("A", MARCH, 2)]
    )
    warehouse.replace(table, original_df)
    failing_df = warehouse.read(table).withColumn(
        "volume", F.expr("volume div (volume - 1000)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(table, failing_df)
    assert_same_rows(warehouse.read(table).drop("feed_id"), original_df)

    warehouse.replace(table, original_df.limit(1))
    assert warehouse.read(table).count() == 1


def test_append_does_not_commit_task_output_from_killed_job(spark, warehouse):
    """Simulate the `_temporary` directory left by a job killed between task commit and job commit."""
    df = make_dataframe(spark, tables.WATERMARKS, [("A", JANUARY, None)])
    df.write.parquet(
        f"{warehouse.path(tables.WATERMARKS)}/_temporary/0/task_1_0000_m_000000"
    )
    warehouse.insert_absent(tables.WATERMARKS, df)
    assert_same_rows(warehouse.read(tables.WATERMARKS), df)


def test_scratch_folder_is_under_checkpoint_folder(spark):
    assert create_scratch_folder(spark).startswith(get_checkpoint_folder(spark))


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_api_payloads_round_trip_through_text_formats(
    spark, awkward, tmp_path, file_format
):
    (payloads_df,) = read(spark, awkward, tables.API_PAYLOADS)
    path = str(tmp_path / "landed")
    payloads_df.write.save(path, file_format, header=True, escape='"')
    actual_df = read_input(spark, tables.API_PAYLOADS, path, file_format)
    assert_same_rows(actual_df, read_rows(awkward, tables.API_PAYLOADS))


def test_quality_checks_detect_constraint_violations(spark, awkward):
    fact_df = spark.createDataFrame(
        [(20240102, 999, 4), (20240102, 999, 4), (19990101, None, 1)],
        "date_key int, etf_key long, market_key long",
    )
    unknown_symbol_rows = [make_bar("?", JANUARY, 1), make_bar("?", MARCH, 1)]
    staged_df = make_dataframe(
        spark, tables.ETF_PRICES, [(None,) * 8, *unknown_symbol_rows]
    )
    metadata_df, *dimension_dfs = read(
        spark,
        awkward,
        tables.ETF_METADATA,
        tables.CALENDAR,
        tables.DIM_ETF,
        tables.MARKETS,
    )
    report_df = build_quality_report(staged_df, fact_df, metadata_df).union(
        fact_constraints(fact_df, *dimension_dfs)
    )
    failed_checks = to_tuples(
        report_df.filter("NOT passed").select("check_name", "column_name", "failures")
    )

    null_columns = ["symbol", "price_date", "open", "close", "volume", "etf_key"]
    assert set(failed_checks) == {
        ("not_null", column, 1) for column in null_columns
    } | {
        ("accepted_values", "symbol", 1),
        ("unique", "etf_key,date_key", 1),
        ("foreign_key", "date_key", 1),
        ("foreign_key", "etf_key", 2),
        ("foreign_key", "market_key", 1),
    }


def test_cli_end_to_end(spark, warehouse, tmp_path, capsys):
    def write_json_input(name: str, table: tables.Table, rows: list[tuple]) -> str:
        make_dataframe(spark, table, rows).write.json(str(tmp_path / name))
        return str(tmp_path / name)

    def run_cli(command: str, *args: str) -> int:
        return main([command, warehouse.root, *args])

    body = make_series_body(get_weekdays(MARCH, 10))
    common_args = ("--as-of=2024-03-05", "--format=json")
    success_path = write_json_input(
        "good", tables.API_PAYLOADS, [make_payload_row("a", 1, "SPY", 0, body)]
    )
    failure_path = write_json_input(
        "failed", tables.API_PAYLOADS, [make_payload_row("b", 1, "GLD", 1, None, 500)]
    )
    feed_path = write_json_input(
        "feed", tables.PRICE_FEED, [(1, 1, *make_bar("XXX", MARCH, 5))]
    )

    with pytest.raises(FileNotFoundError, match="set the warehouse up"):
        run_cli("refresh", success_path, *common_args)
    assert not Path(warehouse.root).exists()

    export_path = write_json_input(
        "exported", tables.ETF_PRICES, [make_bar("QQQ", JANUARY, 5)]
    )
    assert run_cli("import", "etf_prices", export_path, "--format=json") == 0
    with pytest.raises(ValueError, match="never replaces"):
        run_cli("import", "etf_prices", export_path, "--format=json")

    assert run_cli("init") == 0
    assert run_cli("refresh", success_path, *common_args) == 0
    assert run_cli("refresh", failure_path, "--stop-on-failure", *common_args) == 1
    assert run_cli("stream", "api-health", failure_path, "--format=json") == 0
    assert run_cli("backfill", feed_path, "--move-cursors", *common_args) == 0
    assert run_cli("rebuild", *common_args, "--models") == 1

    assert (
        run_cli("repair")
        == run_cli("failures")
        == run_cli("show", "volatility_summary")
        == 0
    )
    assert (
        run_cli(
            "sql",
            "SELECT symbol FROM etl_watermark UNION SELECT status FROM api_health",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "|SPY   |0.0000" in stdout and "XXX" in stdout and "http_error" in stdout
    assert "|GLD   |2024-02-16 22:01:00|500" in stdout
