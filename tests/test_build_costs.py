"""Tests that builds and loads avoid unnecessary per-row work."""

from datetime import date

from quotemill.operators import responses
from quotemill.plans.marts import rebuild_fact
from quotemill.queries.context import STORED_AT, read, create_scratch_warehouse
from quotemill.sources import tables
from tests.support.rows import make_dataframe
from tests.support.settings import configured
from tests.support.writes import recorded_plans, count_shuffles

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def test_rewrites_only_bodies_that_may_contain_unquoted_decimals(
    spark, awkward, capsys
):
    responses.with_status(*read(spark, awkward, tables.API_PAYLOADS)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("THEN regexp_replace(") == plan.count("regexp_replace(") == 1


def test_rows_clustered_by_period_are_not_sorted_by_key(spark, warehouse):
    rows = [(day, "A", date(2024, 1, day), None, None) for day in (4, 5)]
    alerts_df = make_dataframe(spark, tables.MOVE_ALERTS, rows)
    with recorded_plans() as plans:
        warehouse.replace(tables.MOVE_ALERTS, alerts_df, by_period=True)
    ((_, plan),) = plans
    assert (count_shuffles(plan), plan.count(" ASC ")) == (0, 1)


def test_rebuild_fact_uses_small_splits_and_restores_session_conf(
    spark, awkward, monkeypatch
):
    source_tables = (tables.PRICES, tables.CALENDAR, tables.FUNDS, tables.MARKETS)
    warehouse = create_scratch_warehouse(spark, awkward, *source_tables)
    split_sizes = []
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda *_, **__: split_sizes.append(spark.conf.get(SPLIT_SETTING)),
    )
    with configured(spark, {SPLIT_SETTING: "1g"}):
        rebuild_fact(warehouse, STORED_AT)
        assert [*split_sizes, spark.conf.get(SPLIT_SETTING)] == ["16m", "1g"]
