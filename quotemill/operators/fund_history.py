"""Build SCD Type 2 fund versions from a log of timestamped attribute observations.

Observations are deduplicated and ordered by time and entry ID. To handle late-arriving data, a
fund's observed history is always fully rebuilt from its base version: the one that was current
when the fund was first observed, or a later one created from the fund list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import epoch_microseconds
from quotemill.operators.funds import close_versions
from quotemill.operators.ordering import with_surrogate_keys
from quotemill.operators.skew import Salting
from quotemill.operators.slicing import Slicing, lead_value, lag_value
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import FUND_ATTRIBUTES, FUNDS


def get_baseline_keys(dimension: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each fund's current and highest keys, to be saved before its first observation."""
    keys = dimension.groupBy("symbol").agg(
        F.max(F.when(F.col("is_current"), F.col("etf_key"))).alias("current_key"),
        F.max("etf_key").alias("highest_key"),
    )
    return symbols.join(keys, "symbol", "left")


def replay_history(
    dimension: DataFrame,
    observations: DataFrame,
    baseline_keys: DataFrame,
    existing_keys: DataFrame,
) -> DataFrame:
    """Return the dimension with each observed fund's history rebuilt from all its `observations`.

    Versions from an earlier replay keep their keys, or are removed if a late observation has made
    them redundant. Repeatedly replaying a growing log therefore matches a single full replay.
    `dimension` may be limited to these funds; new keys are greater than all `existing_keys`.
    """
    dimension = FUNDS.conform(dimension)
    symbol_salting = Salting.measure(dimension, ["symbol"], ["etf_key"])
    base_versions = materialize(
        _get_base_versions(symbol_salting.join(dimension, baseline_keys))
    )
    versions = _build_observed_versions(base_versions, observations)

    end_dates = versions.groupBy("symbol", "start_key").agg(
        F.min("valid_from").alias("ends")
    )
    is_rebuilt = "entry_id IS NOT NULL AND (start_key IS NULL OR etf_key > start_key)"
    marked_versions = materialize(
        symbol_salting.join(dimension, end_dates, "left", is_rebuilt)
    )
    previous_keys = marked_versions.filter("ends IS NOT NULL").select(
        "entry_id", "etf_key"
    )
    versions = materialize(versions.join(previous_keys, "entry_id", "left"))

    unkeyed = versions.filter("etf_key IS NULL").drop("etf_key")
    new_versions = with_surrogate_keys(
        unkeyed, existing_keys, "etf_key", *_observation_order()
    )
    retained_versions = FUNDS.conform(marked_versions.filter("ends IS NULL"))
    return (
        close_versions(
            retained_versions, end_dates.selectExpr("start_key AS etf_key", "ends")
        )
        .union(FUNDS.conform(versions.filter("etf_key IS NOT NULL")))
        .union(FUNDS.conform(new_versions))
    )


def _get_base_versions(versions_with_baseline: DataFrame) -> DataFrame:
    """Return the version from which each fund's observations are replayed.

    A version created from the fund list after the first observation finalizes the history through
    its start date, so observations on or before that date are ignored.
    """
    is_newer_list_version = F.expr(
        "entry_id IS NULL AND (highest_key IS NULL OR etf_key > highest_key)"
    )
    base_version = F.struct(
        F.col("etf_key").alias("start_key"),
        F.struct(*FUND_ATTRIBUTES).alias("at_start"),
        F.when(is_newer_list_version, F.col("valid_from")).alias("settled_through"),
    )
    return (
        versions_with_baseline.filter(
            is_newer_list_version | (F.col("etf_key") == F.col("current_key"))
        )
        .groupBy("symbol")
        .agg(F.max_by(base_version, "etf_key").alias("start"))
        .select("symbol", "start.*")
    )


def _build_observed_versions(
    base_versions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build a version, without a surrogate key, for each observation that changes an attribute."""
    attributes = F.struct(*FUND_ATTRIBUTES)
    observed_date = F.col("observed_at").cast("date")
    entries = (
        Salting.measure(observations, ["symbol"], ["entry_id"])
        .join(observations.distinct(), base_versions, "left")
        .filter(
            F.col("settled_through").isNull()
            | (observed_date > F.col("settled_through"))
        )
    )
    slicing = Slicing.measure(observations, ["symbol"], *_observation_order())
    changes = materialize(
        slicing.scan(entries, previous=lag_value(attributes))
        .filter(~attributes.eqNullSafe(F.coalesce("previous", "at_start")))
        .select(*observations.columns, "start_key", observed_date.alias("valid_from"))
    )
    versions = slicing.scan(changes, valid_to=lead_value(F.col("valid_from")))
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def _observation_order() -> tuple[Column, Column]:
    return epoch_microseconds(F.col("observed_at")), F.col("entry_id")
