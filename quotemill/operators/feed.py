"""Process the price feed, where re-fetches and backfills repeat bars, sometimes with new values.

A higher `feed_id` supersedes a lower one, and rows with the same `feed_id` are duplicates. The feed
may be skewed toward one symbol or even one bar, so nothing here sends all of a hot key's rows to
one task.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.decimals import PRICE_TYPE
from quotemill.operators.rules import FEED_RULES, violates_any, violated_rules
from quotemill.operators.skew import Salting
from quotemill.operators.slicing import (
    Slicing,
    lead_value,
    lag_value,
    sum_after,
    sum_before,
)
from quotemill.operators.staging import RETURN_COLUMN, daily_return
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import BAR_KEY, BAR_VALUES, PRICE_COLUMNS


def filter_valid_records(feed: DataFrame) -> DataFrame:
    """Return valid records with prices cast to the price table's type. Also supports streaming."""
    price_casts = {name: F.col(name).try_cast(PRICE_TYPE) for name in PRICE_COLUMNS}
    return feed.filter(~violates_any(FEED_RULES)).withColumns(price_casts)


def get_rejected_records(feed: DataFrame) -> DataFrame:
    """Return distinct invalid records with a `reason` such as `open missing, symbol too_long`."""
    reasons = F.transform(
        violated_rules(FEED_RULES),
        lambda violation: F.concat_ws(
            " ", violation["column_name"], violation["problem"]
        ),
    )
    rejected = feed.filter(violates_any(FEED_RULES)).distinct()
    return rejected.withColumn("reason", F.array_join(reasons, ", "))


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the valid record with the highest `feed_id` for each bar."""
    # One aggregate per column keeps the aggregation buffers fixed-size, which avoids a sort.
    latest_values = [
        F.max_by(name, "feed_id").alias(name) for name in (*BAR_VALUES, "fetched_at")
    ]
    return (
        filter_valid_records(feed)
        .groupBy(*BAR_KEY)
        .agg(*latest_values, F.max("feed_id").alias("feed_id"))
    )


def build_upsert_audit(feed: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the valid records that insert or update a bar, per batch and symbol.

    Only the first record for a bar that is not yet stored is an insert, so no sort is needed.
    """
    records = filter_valid_records(feed).select("feed_id", "batch_id", *BAR_KEY)
    insert_counts = (
        records.groupBy(*BAR_KEY)
        .agg(F.min_by("batch_id", "feed_id").alias("batch_id"))
        .join(prices, BAR_KEY, "left_anti")
        .groupBy("batch_id", "symbol")
        .agg(F.count("*").alias("inserts"))
    )
    inserted = F.coalesce("inserts", F.lit(0))
    return (
        records.distinct()
        .groupBy("batch_id", "symbol")
        .agg(F.count("*").alias("deliveries"), F.max("price_date").alias("latest_date"))
        .join(insert_counts, ["batch_id", "symbol"], "left")
        .select(
            "batch_id",
            "symbol",
            inserted.alias("inserted"),
            (F.col("deliveries") - inserted).alias("updated"),
            "latest_date",
        )
    )


def find_ignored_corrections(
    feed: DataFrame, prices: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Find the latest records at or before their cursor whose bar is `missing` or has `changed`."""
    bar_values = F.struct(*BAR_VALUES)
    stored_values = F.col("stored")
    return (
        get_latest_records(feed)
        .join(prices.select(*BAR_KEY, bar_values.alias("stored")), BAR_KEY, "left")
        .filter(~bar_values.eqNullSafe(stored_values))
        .join(cursors, "symbol")
        .filter("price_date <= last_loaded_date")
        .select(
            *BAR_KEY,
            F.when(stored_values.isNull(), "missing")
            .otherwise("changed")
            .alias("kind"),
            "feed_id",
            stored_values["close"].alias("stored_close"),
            F.col("close").alias("feed_close"),
            stored_values["volume"].alias("stored_volume"),
            F.col("volume").alias("feed_volume"),
        )
    )


def find_large_moves(
    feed: DataFrame, report: DataFrame, as_of: date, multiplier: int = 3
) -> DataFrame:
    """Find valid records after `as_of` with a large price move.

    A move is large if the absolute return exceeds `multiplier` times the reported volatility.
    """
    new_records = filter_valid_records(feed).filter(F.col("price_date") > as_of)
    volatilities = report.filter("volatility_stddev > 0").select(
        "symbol", "volatility_stddev"
    )
    return (
        Salting.measure(feed, ["symbol"], ["feed_id"])
        .join(
            new_records.select("feed_id", *BAR_KEY, daily_return()).distinct(),
            volatilities,
        )
        .filter(F.abs(RETURN_COLUMN) > multiplier * F.col("volatility_stddev"))
    )


def build_bar_revisions(feed: DataFrame) -> DataFrame:
    """Build each bar's numbered revisions, merging consecutive records with the same values."""
    records = filter_valid_records(feed).drop("batch_id")
    feed_id = F.col("feed_id")
    slicing = Slicing.measure(feed, BAR_KEY, feed_id)
    is_skewed = slicing.is_heavy
    unsliced = slicing.unsliced()

    # Non-skewed keys need only one shuffle, after which their duplicates are adjacent.
    non_skewed = records if is_skewed is None else records.filter(~is_skewed)
    non_skewed = unsliced.scan(non_skewed, before=lag_value(feed_id)).filter(
        "before IS DISTINCT FROM feed_id"
    )
    if is_skewed is None:
        return _compute_revisions(non_skewed, unsliced)
    skewed = materialize(records.filter(is_skewed).distinct())
    return _compute_revisions(non_skewed, unsliced).union(
        _compute_revisions(skewed, slicing)
    )


def _compute_revisions(records: DataFrame, slicing: Slicing) -> DataFrame:
    """Compute revisions from deduplicated records.

    Record counts are derived from the number of records that follow the start of each revision.
    """
    bar_values, one = F.struct(*BAR_VALUES), F.lit(1)
    records = slicing.scan(
        records, previous=lag_value(bar_values), later=sum_after(one)
    )
    revision_starts = records.filter(~bar_values.eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    revisions = slicing.scan(
        revision_starts if slicing.is_heavy is None else materialize(revision_starts),
        earlier_revisions=sum_before(one),
        later_than_next=lead_value(F.col("later")),
    )
    return revisions.select(
        *BAR_KEY,
        (F.col("earlier_revisions") + 1).alias("revision"),
        "feed_id",
        *BAR_VALUES,
        "fetched_at",
        (F.col("later") - F.coalesce("later_than_next", F.lit(-1))).alias("deliveries"),
        F.col("later_than_next").isNull().alias("is_latest"),
    )
