"""A star schema that keeps bars and the fund dimension separate so reports can defer the join."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.calendar import in_calendar
from quotemill.operators.facts import (
    build_version_intervals,
    is_within_version_interval,
)
from quotemill.operators.funds import get_current_versions
from quotemill.operators.staging import stage_prices


@dataclass(frozen=True)
class StarSchema:
    """Staged `bars` with a `price_date` column, and a `funds` dimension unique on `fund_key`.

    The dimension grows with the data, so it has no broadcast hint: Spark decides based on its size.
    """

    bars: DataFrame
    funds: DataFrame
    fund_key: str

    @classmethod
    def from_prices(cls, prices_df: DataFrame, dimension_df: DataFrame) -> Self:
        """Build from the raw bars in the calendar range, using each fund's current version."""
        bars_df = stage_prices(prices_df.filter(in_calendar(F.col("price_date"))))
        return cls(bars_df, get_current_versions(dimension_df), "symbol")

    @classmethod
    def at_the_time(cls, prices_df: DataFrame, dimension_df: DataFrame) -> Self:
        """Build from the raw bars in the calendar range, with a point-in-time join to fund versions."""
        intervals_df = build_version_intervals(dimension_df).drop("category")
        bars_df = (
            cls.from_prices(prices_df, dimension_df)
            .bars.join(intervals_df, "symbol")
            .filter(is_within_version_interval())
        )
        return cls(bars_df.drop("symbol", "starts", "ends"), dimension_df, "etf_key")

    @classmethod
    def from_fact(
        cls, fact_df: DataFrame, calendar_df: DataFrame, versions_df: DataFrame
    ) -> Self:
        """Build from the fact rows that reference a fund version in `versions_df`."""
        dates_df = calendar_df.select(
            "date_key", F.col("full_date").alias("price_date")
        )
        return cls(
            fact_df.join(F.broadcast(dates_df), "date_key"), versions_df, "etf_key"
        )

    def since(self, start_date: date) -> Self:
        return replace(self, bars=self.bars.filter(F.col("price_date") >= start_date))

    def rows(self) -> DataFrame:
        """Return every bar joined to its fund's symbol and attributes."""
        return self.bars.join(self.funds, self.fund_key)

    def rows_of(self, symbol: str) -> DataFrame:
        """Return one fund's bars without a shuffle. `funds` must contain at most one version of it."""
        fund_df = self.funds.filter(F.col("symbol") == symbol)
        return self.bars.join(F.broadcast(fund_df), self.fund_key)

    def per_fund(self, *measures: Column, by: Sequence[Column] = ()) -> DataFrame:
        """Aggregate bars per fund before joining fund attributes, to avoid shuffling individual bars."""
        return (
            self.bars.groupBy(self.fund_key, *by)
            .agg(*measures)
            .join(self.funds, self.fund_key)
        )


def year_and_quarter() -> list[Column]:
    return [
        F.year("price_date").alias("year"),
        F.quarter("price_date").alias("quarter"),
    ]
