"""Sliced windows and salted joins must match native Spark results and split up hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.operators.components import connected_components
from quotemill.operators.ordering import top_n_per_period, with_surrogate_keys
from quotemill.operators.skew import Salting
from quotemill.operators.slicing import (
    Slicing,
    lead_value,
    lag_value,
    sum_after,
    sum_before,
)
from tests.support.rows import assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("cluster_like")

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Skewed data: half the rows share one key, about a third of values are 0 and a seventh are null."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 97) AS key",
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE hash(id) % 500 END AS value",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("descending", [False, True])
def test_sliced_rank_matches_window_rank(skewed, keys, descending):
    slicing = Slicing.for_ranking(skewed, keys, "value", "id", descending)
    sort_order = (
        F.desc_nulls_first("value") if descending else F.asc_nulls_last("value")
    )
    expected_df = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy(*keys).orderBy(sort_order))
    )

    assert slicing.is_heavy is not None
    assert_same_rows(slicing.rank(skewed, "rank"), expected_df)


def test_sliced_scan_matches_window_functions(skewed):
    order_col = F.col("id") % 5
    value_col = F.hash("id")
    actual_df = Slicing.measure(skewed, ["key"], order_col, F.col("id")).scan(
        skewed,
        a=lag_value(value_col),
        b=lead_value(value_col),
        c=sum_before(value_col),
        d=sum_after(value_col),
    )
    window = Window.partitionBy("key").orderBy(order_col, "id")
    expected_df = skewed.select(
        "*",
        F.lag(value_col).over(window),
        F.lead(value_col).over(window),
        F.zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.zeroifnull(
            F.sum(value_col).over(window.rowsBetween(1, Window.unboundedFollowing))
        ),
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("value", ["value", "0"])
def test_slices_are_balanced_even_when_all_rows_tie(skewed, value):
    df = skewed.withColumn("value", F.expr(value))
    slicing = Slicing.for_ranking(df, ["key"], "value", "id")
    slice_sizes = (
        df.filter(slicing.is_heavy)
        .groupBy("key", slicing.slice_number)
        .count()
        .collect()
    )

    assert sum(row["count"] for row in slice_sizes) >= ROW_COUNT / 2
    assert max(row["count"] for row in slice_sizes) < ROW_COUNT / 16


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(120).selectExpr("id % 60 AS key", "id * 3 AS bound")
    salting = Salting.measure(skewed, ["key"], ["id"])
    join_condition = (skewed.key == lookup_df.key) & (skewed.value > lookup_df.bound)
    expected_df = skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)

    assert salting.pieces >= 8
    assert_same_rows(salting.join(skewed, lookup_df, how, "value > bound"), expected_df)


def test_surrogate_keys_are_consecutive_after_existing_max(spark, skewed):
    existing_df = spark.createDataFrame([(41,), (-5,)], "number long")
    keyed_df = with_surrogate_keys(
        skewed, existing_df, "number", -F.col("id"), F.col("id")
    )
    assert_same_rows(
        keyed_df.select("id", "number"),
        [(n, 41 + ROW_COUNT - n) for n in range(ROW_COUNT)],
    )


@pytest.mark.parametrize("places", [1, 3])
def test_top_n_per_period_matches_window_rank(skewed, places):
    df = skewed.select("key", (F.col("value") % 40).alias("value"), "id")
    rank_col = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    expected_df = (
        df.dropna().withColumn("place", rank_col).filter(F.col("place") <= places)
    )
    assert_same_rows(top_n_per_period(df, ["key"], "value", places), expected_df)


def test_connected_components_of_long_chains_and_star_graph(spark):
    nodes = list(range(900))
    random.Random(3).shuffle(nodes)
    chains = [nodes[:400], sorted(nodes[400:700])]
    star = nodes[700:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges += [(max(star), node) for node in star if node != max(star)]

    directed_edges = [(max(edge), min(edge)) for edge in edges]
    actual_df = connected_components(
        spark.createDataFrame(directed_edges, "node int, parent int")
    )
    expected = [
        (node, min(component))
        for component in (*chains, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(to_tuples(actual_df)) == sorted(expected)
