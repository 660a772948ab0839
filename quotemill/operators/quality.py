"""Data quality checks. Each returns its results as rows, so one failure never masks another."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.calendar import in_calendar
from quotemill.operators.rules import (
    FEED_RULES,
    FUND_RULES,
    RANGE_RULES,
    Rule,
    find_violations,
)
from quotemill.operators.skew import Salting
from quotemill.sources.tables import (
    BAR_KEY,
    BAR_VALUES,
    ETF_METADATA_LOG,
    FACT,
    PRICE_FEED,
    QUALITY_REPORT,
)

# Columns that the standard checks require to be non-null.
STAGING_NOT_NULL = ["symbol", "price_date", "open", "close", "volume"]
FACT_NOT_NULL = ["date_key", "etf_key", "market_key"]

_PLAUSIBILITY_RULES = [
    Rule("price_not_positive", "least(open, high, low, close) <= 0"),
    Rule("high_below_low", "high < low"),
    *RANGE_RULES,
    Rule("negative_volume", "volume < 0"),
    Rule("weekend", "weekday(price_date) >= 5"),
]
_REFERENTIAL_RULES = [
    Rule("no_calendar_day", "NOT in_calendar"),
    Rule("no_fund", "has_current IS NULL"),
    Rule("no_current_version", "NOT has_current"),
]
_VERSION_RULES = [
    Rule("backwards", "valid_to < valid_from"),
    Rule(
        "overlap",
        "next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)",
    ),
    Rule("gap", "valid_to < next_from"),
    Rule("bad_flag", "is_current IS DISTINCT FROM (valid_to IS NULL)"),
    Rule("extra_current", "is_current AND etf_key < current_key"),
    Rule("no_current", "next_from IS NULL AND current_key IS NULL"),
]


def build_quality_report(
    staged: DataFrame, fact: DataFrame, fund_list: DataFrame
) -> DataFrame:
    """Run the nine standard checks: eight not-null, and one that all staged symbols are listed."""
    return (
        check_not_null("staging", staged, STAGING_NOT_NULL)
        .union(check_accepted_values("staging", staged, "symbol", fund_list))
        .union(check_not_null("fact", fact, FACT_NOT_NULL))
    )


def fact_constraints(
    fact: DataFrame, calendar: DataFrame, dimension: DataFrame, markets: DataFrame
) -> DataFrame:
    """Check the fact table's unique key and its three foreign keys."""
    parents = {"date_key": calendar, "etf_key": dimension, "market_key": markets}
    return check_unique("fact", fact, FACT.key).union(
        check_foreign_keys("fact", fact, parents)
    )


def check_not_null(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls as failures in a single pass, returning one report row per column."""
    counts = df.agg(
        F.count("*").alias("rows_checked"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in columns],
    )
    per_column = counts.unpivot(
        "rows_checked", list(columns), "column_name", "failures"
    )
    return _to_quality_report(per_column, model, "not_null")


def check_accepted_values(
    model: str, df: DataFrame, column: str, accepted: DataFrame
) -> DataFrame:
    """Return one report row; each distinct non-null value missing from `accepted` is a failure."""
    values = _flag_unknown_values(df, column, accepted)
    return _summarize_check(
        values, model, column, "accepted_values", F.count_if("is_unknown")
    )


def check_foreign_keys(
    model: str, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check all foreign keys in a single pass, returning one report row per key column.

    Each row whose non-null key is missing from the parent table is a failure.
    """
    key_cols = list(parents)
    values = df.withColumn("uses", F.lit(1)).unpivot(
        "uses", key_cols, "column_name", "value"
    )
    for name, parent in parents.items():
        # Mark parent keys as valid by adding them with `uses` = 0. Add null too, so it passes.
        valid_keys = parent.select(name).union(df.sparkSession.sql("SELECT NULL"))
        values = values.union(valid_keys.select(F.lit(0), F.lit(name), name))
    per_column = (
        values.groupBy("column_name", "value")
        .agg(F.sum("uses").alias("uses"), F.min("uses").alias("is_unknown"))
        .groupBy("column_name")
        .agg(
            F.sum("uses").alias("rows_checked"),
            F.expr("sum(uses * is_unknown) AS failures"),
        )
    )
    return _to_quality_report(per_column, model, "foreign_key")


def check_unique(model: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one report row; each key that occurs more than once is a failure."""
    duplicate_count = F.count_if(F.col("count") > 1)
    return _summarize_check(
        df.groupBy(*key_cols).count(),
        model,
        ",".join(key_cols),
        "unique",
        duplicate_count,
    )


def find_column_violations(feed: DataFrame, fund_log: DataFrame) -> DataFrame:
    """Find feed and fund log rows that violate warehouse column constraints, with the reason."""
    violations = [
        find_violations(
            df,
            rules,
            F.lit(table.name).alias("table_name"),
            F.col(id_col).alias("row_id"),
        )
        for table, id_col, df, rules in (
            (PRICE_FEED, "feed_id", feed, FEED_RULES),
            (ETF_METADATA_LOG, "entry_id", fund_log, FUND_RULES),
        )
    ]
    return violations[0].union(violations[1]).distinct()


def find_duplicate_bar_keys(feed: DataFrame) -> DataFrame:
    """Find duplicate bar keys in the feed, with counts of rows, deliveries and value variants."""
    return (
        feed.dropna(subset=BAR_KEY)
        .groupBy(*BAR_KEY, *BAR_VALUES)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("feed_id").alias("deliveries"),
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("variants"),
        )
        .filter("row_count > 1")
    )


def find_unlisted_symbols(bars: DataFrame, fund_list: DataFrame) -> DataFrame:
    """Find symbols in `bars` missing from `fund_list`, with their row count and date range."""
    return (
        bars.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
        .join(fund_list, "symbol", "left_anti")
    )


def find_orphan_bars(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find bars that the marts drop because no calendar day, fund or current version matches."""
    funds = dimension.groupBy("symbol").agg(
        (F.count_if("is_current") > 0).alias("has_current")
    )
    bars = prices.join(funds, "symbol", "left").withColumn(
        "in_calendar", in_calendar(F.col("price_date"))
    )
    return find_violations(bars, _REFERENTIAL_RULES, *BAR_KEY).drop("column_name")


def find_implausible_bars(prices: DataFrame) -> DataFrame:
    """Find bars that satisfy the table's constraints but have implausible prices, volume or date."""
    return find_violations(prices, _PLAUSIBILITY_RULES, *BAR_KEY).drop("column_name")


def find_version_violations(dimension: DataFrame) -> DataFrame:
    """Find SCD Type 2 violations: each fund needs a contiguous history with one current row.

    Versions are ordered by start date, then key. The window runs over a fund's distinct start
    dates rather than its versions, so it stays small for a fund that changes frequently.
    """
    fund_window = Window.partitionBy("symbol")
    start_dates = (
        dimension.groupBy("symbol", "valid_from")
        .agg(
            F.max("etf_key").alias("last_key"),
            F.max(F.when(F.col("is_current"), F.col("etf_key"))).alias("current_key"),
        )
        .withColumns(
            {
                "next_start": F.lead("valid_from").over(
                    fund_window.orderBy("valid_from")
                ),
                "current_key": F.max("current_key").over(fund_window),
            }
        )
    )
    salting = Salting.measure(dimension, ["symbol", "valid_from"], ["etf_key"])
    versions = salting.join(dimension, start_dates).withColumn(
        "next_from", F.expr("IF(etf_key < last_key, valid_from, next_start)")
    )
    return find_violations(versions, _VERSION_RULES, "etf_key", "symbol").drop(
        "column_name"
    )


def _flag_unknown_values(df: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Count each distinct value, setting `is_unknown` if it is non-null and not in `known`."""
    known = known.select(column, F.lit(True).alias("is_known")).distinct()
    values = df.groupBy(column).count().join(known, column, "left")
    return values.withColumn(
        "is_unknown", F.col(column).isNotNull() & F.col("is_known").isNull()
    )


def _summarize_check(
    groups: DataFrame, model: str, column: str, check: str, failures: Column
) -> DataFrame:
    counts = groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_checked"),
        F.coalesce(failures, F.lit(0)).alias("failures"),
        F.lit(column).alias("column_name"),
    )
    return _to_quality_report(counts, model, check)


def _to_quality_report(counts: DataFrame, model: str, check: str) -> DataFrame:
    labels = {
        "model": F.lit(model),
        "check_name": F.lit(check),
        "passed": F.col("failures") == 0,
    }
    return QUALITY_REPORT.conform(counts.withColumns(labels))
