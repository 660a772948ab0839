"""The roll-up cube over symbol, category, year and quarter.

Bars are first pre-aggregated into one cell per fund and quarter. Only those cells are expanded
into the 16 grouping sets, and a correction only requires recomputing the affected cell.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.decimals import rounded_mean, overflow_safe_sum
from quotemill.functions.moments import Moments
from quotemill.operators.staging import RETURN_COLUMN
from quotemill.operators.star import StarSchema, year_and_quarter
from quotemill.sources.tables import CUBE_DIMENSIONS, PRICE_CUBE, SUBTOTAL_FLAGS

# Label for a rolled-up dimension: Polish for "all".
ALL_LABEL = "(wszystkie)"


def price_cube(star: StarSchema) -> DataFrame:
    """Compute price, volume, return and volatility measures for all 16 grouping sets."""
    return roll_up(
        build_cube_cells(star.bars, star.fund_key).join(star.funds, star.fund_key)
    )


def build_cube_cells(staged_bars: DataFrame, fund_key: str = "symbol") -> DataFrame:
    """Compute mergeable partial aggregates for every cube measure, per fund, year and quarter."""
    return staged_bars.groupBy(fund_key, *year_and_quarter()).agg(
        F.count("*").alias("bar_count"),
        F.sum("close").alias("close_total"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        overflow_safe_sum("volume").alias("total_volume"),
        *Moments.of(F.col(RETURN_COLUMN)).parts("return"),
    )


def merge_cells(cells: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Merge partial aggregates by `group_cols`, year and quarter."""
    return cells.groupBy(*group_cols, "year", "quarter").agg(
        *[
            F.sum(name).alias(name)
            for name in ("bar_count", "close_total", "total_volume")
        ],
        F.min("min_close").alias("min_close"),
        F.max("max_close").alias("max_close"),
        *Moments.merged("return").parts("return"),
    )


def roll_up(cells: DataFrame) -> DataFrame:
    """Build the cube from cells that include their fund's symbol and category."""
    # A zero-count placeholder cell ensures the grand total row exists even for empty input.
    empty_cell = cells.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("bar_count")
    )
    return_moments = Moments.merged("return")
    cube = (
        cells.unionByName(empty_cell, allowMissingColumns=True)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            *[F.grouping(name).alias(flag) for name, flag in SUBTOTAL_FLAGS.items()],
            F.sum("bar_count").alias("trading_days"),
            rounded_mean(F.sum("close_total"), F.sum("bar_count")).alias("avg_close"),
            F.min("min_close").alias("min_close"),
            F.max("max_close").alias("max_close"),
            F.sum("total_volume").alias("total_volume"),
            return_moments.rounded_mean().alias("avg_return_pct"),
            return_moments.rounded_stddev().alias("volatility_stddev"),
        )
        .filter((F.col("trading_days") > 0) | (F.least(*SUBTOTAL_FLAGS.values()) == 1))
    )
    labels = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(ALL_LABEL))
        for name in CUBE_DIMENSIONS
    }
    return PRICE_CUBE.conform(cube.withColumns(labels))


def cube_slice(
    cube: DataFrame, keep: Collection[str] = (), collapse: Collection[str] = ()
) -> DataFrame:
    """Return the rows grouped by the dimensions in `keep` and rolled up over those in `collapse`.

    Other dimensions are unconstrained. Filtering uses the subtotal flags, so a dimension value is
    never mistaken for a subtotal.
    """
    if unknown := {*keep, *collapse} - set(CUBE_DIMENSIONS):
        raise ValueError(f"Not dimensions of the cube: {sorted(unknown)}")
    if overlap := set(keep) & set(collapse):
        raise ValueError(f"Cannot both keep and collapse: {sorted(overlap)}")
    for name in (*keep, *collapse):
        cube = cube.filter(F.col(SUBTOTAL_FLAGS[name]) == int(name in collapse))
    return cube
