"""Variance and correlation aggregates built on exact integer sums.

Floating-point moments depend on the order in which Spark merges partial aggregates, so identical
series could rank differently and a constant series could have nonzero variance. Sums of integer
ticks are order-independent. They are cast to double only in the final step, and can be stored and
re-aggregated later.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.decimals import TICKS_PER_UNIT, from_ticks, to_ticks


def _scaled_covariance(
    count: Column, sum_x: Column, sum_y: Column, sum_xy: Column
) -> Column:
    """Return `count * sum_xy - sum_x * sum_y` as a double.

    Uses exact decimal arithmetic up to 38 digits and falls back to floating point on overflow.
    """
    exact = F.try_subtract(F.try_multiply(sum_xy, count), F.try_multiply(sum_x, sum_y))
    approx = sum_xy.cast("double") * count - sum_x.cast("double") * sum_y.cast("double")
    return F.coalesce(exact.cast("double"), approx)


@dataclass(frozen=True)
class Moments:
    """Aggregates over the non-null values of a scale-4 decimal column."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, value: Column) -> Self:
        ticks = to_ticks(value)
        return cls(F.count(value), F.sum(ticks), F.try_sum(ticks * ticks))

    @classmethod
    def merged(cls, prefix: str) -> Self:
        """Merge the per-group partial aggregates produced by `parts`."""
        return cls(
            F.sum(f"{prefix}_count"),
            F.sum(f"{prefix}_total").cast("decimal(28,0)"),
            F.try_sum(f"{prefix}_squares"),
        )

    def parts(self, prefix: str) -> list[Column]:
        return [
            self.count.alias(f"{prefix}_count"),
            self.total.alias(f"{prefix}_total"),
            self.squares.alias(f"{prefix}_squares"),
        ]

    def scatter(self) -> Column:
        return _scaled_covariance(self.count, self.total, self.total, self.squares)

    def mean(self) -> Column:
        return F.try_divide(self.total.cast("double"), self.count) / TICKS_PER_UNIT

    def rounded_mean(self) -> Column:
        return from_ticks(F.try_divide(self.total, self.count))

    def stddev(self) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        return self._stddev_in_ticks() / TICKS_PER_UNIT

    def rounded_stddev(self) -> Column:
        return from_ticks(self._stddev_in_ticks())

    def _stddev_in_ticks(self) -> Column:
        count = self.count.cast("double")
        return F.sqrt(F.try_divide(self.scatter(), count * (count - 1)))


@dataclass(frozen=True)
class PairMoments:
    """Aggregates over the rows where two scale-4 decimal columns are both non-null."""

    x: Moments
    y: Moments
    products: Column

    @classmethod
    def of(cls, x: Column, y: Column) -> Self:
        return cls(
            Moments.of(F.when(y.isNotNull(), x)),
            Moments.of(F.when(x.isNotNull(), y)),
            F.try_sum(to_ticks(x) * to_ticks(y)),
        )

    def scatter(self) -> Column:
        return _scaled_covariance(
            self.x.count, self.x.total, self.y.total, self.products
        )

    def correlation(self) -> Column:
        """Return the Pearson correlation, or null for fewer than two pairs or a constant series."""
        return F.try_divide(self.scatter(), F.sqrt(self.x.scatter() * self.y.scatter()))

    def slope(self) -> Column:
        """Return the least-squares slope of y on x, or null if x is constant."""
        return F.try_divide(self.scatter(), self.x.scatter())

    def intercept(self) -> Column:
        return self.y.mean() - self.slope() * self.x.mean()
