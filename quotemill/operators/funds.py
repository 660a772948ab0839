"""The SCD Type 2 fund dimension, which keeps every version of a fund's attributes.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Comparisons are exact
and null-safe. Existing surrogate keys never change, and new keys are greater than all of them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.calendar import CALENDAR_START
from quotemill.operators.ordering import with_surrogate_keys
from quotemill.operators.slicing import Slicing, lead_value
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import FUND_ATTRIBUTES, FUNDS

NEW = "NEW"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return each fund's symbol, current key and attributes, breaking ties by highest key."""
    version = F.max_by(F.struct("etf_key", *FUND_ATTRIBUTES), "etf_key").alias(
        "version"
    )
    current = dimension.filter("is_current").groupBy("symbol").agg(version)
    return current.select("symbol", "version.*")


def diff_fund_list(dimension: DataFrame, fund_list: DataFrame) -> DataFrame:
    """Compare the fund list with the dimension's current versions.

    Return the listed funds with `change_type`, `current_key` and, if updated, `changed_columns`.
    """
    current = get_current_versions(dimension).select(
        "symbol",
        F.col("etf_key").alias("current_key"),
        F.struct(*FUND_ATTRIBUTES).alias("held"),
    )
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.col("held")[name]), F.lit(name))
            for name in FUND_ATTRIBUTES
        ],
    )
    change_type = (
        F.when(F.col("current_key").isNull(), NEW)
        .when(changed_columns != "", UPDATED)
        .otherwise(UNCHANGED)
    )
    return fund_list.join(current, "symbol", "left").select(
        "symbol",
        *FUND_ATTRIBUTES,
        change_type.alias("change_type"),
        "current_key",
        F.when(change_type == UPDATED, changed_columns).alias("changed_columns"),
    )


def apply_changes(
    dimension: DataFrame, diff: DataFrame, effective_date: date
) -> DataFrame:
    """Apply a `diff_fund_list` result by closing changed versions and opening new ones."""
    changes = diff.filter(F.col("change_type") != UNCHANGED)
    end_dates = changes.select(
        F.col("current_key").alias("etf_key"), F.lit(effective_date).alias("ends")
    )
    return close_versions(dimension, end_dates).unionByName(
        _open_versions(changes, dimension, effective_date)
    )


def build_initial_versions(
    dimension: DataFrame, fund_list: DataFrame, valid_from: date = CALENDAR_START
) -> DataFrame:
    """Build initial versions for listed funds that are not yet in the dimension."""
    existing_symbols = dimension.select("symbol").distinct()
    new_funds = materialize(fund_list.join(existing_symbols, "symbol", "left_anti"))
    return _open_versions(new_funds, dimension, valid_from)


def repair_versions(dimension: DataFrame) -> DataFrame:
    """Fix gaps and overlaps in each fund's history, without adding or removing rows.

    Ordered by start date and key, each version ends where the next begins. The last keeps its end
    date, clamped to no earlier than its start. A version is current if and only if it is open.
    The `former` column holds the original `valid_to` and `is_current`.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    slicing = Slicing.measure(
        dimension, ["symbol"], F.unix_date(valid_from), F.col("etf_key")
    )
    repaired_end = F.coalesce(
        "next_start", F.when(valid_to < valid_from, valid_from), valid_to
    )
    state = F.struct("valid_to", "is_current")
    return (
        slicing.scan(dimension, next_start=lead_value(valid_from))
        .withColumns(
            {
                "former": state,
                "valid_to": repaired_end,
                "is_current": repaired_end.isNull(),
            }
        )
        .withColumn("is_repaired", ~state.eqNullSafe(F.col("former")))
        .drop("next_start")
    )


def close_versions(dimension: DataFrame, end_dates: DataFrame) -> DataFrame:
    """Return the dimension with each version in `end_dates` closed on its `ends` date."""
    updated = dimension.join(end_dates, "etf_key", "left").withColumns(
        {
            "valid_to": F.coalesce("ends", "valid_to"),
            "is_current": F.when(F.col("ends").isNull(), F.col("is_current")).otherwise(
                False
            ),
        }
    )
    return FUNDS.conform(updated)


def _open_versions(
    funds: DataFrame, dimension: DataFrame, valid_from: date
) -> DataFrame:
    """Create a current version with a new surrogate key for each fund in `funds`."""
    keyed = with_surrogate_keys(
        funds, dimension, "etf_key", F.xxhash64("symbol"), F.hash("symbol")
    )
    return FUNDS.conform(
        keyed.withColumns(
            {
                "valid_from": F.lit(valid_from),
                "valid_to": F.lit(None),
                "is_current": F.lit(True),
            }
        )
    )
