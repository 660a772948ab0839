"""Top-N rows, medians and surrogate keys, computed without moving a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.slicing import Slicing, sum_after, sum_before


def top_n_per_period(
    df: DataFrame, period_cols: Sequence[str], value_col: str, n: int = 1
) -> DataFrame:
    """Return the top `n` rows by `value_col` per calendar period, with their rank as `place`.

    Ties are kept and nulls are excluded. Each task emits only its top values per period, so the
    shuffle and broadcast sizes are bounded by the number of periods, even if all rows tie.
    """
    if n == 1:
        top_values = df.groupBy(*period_cols).agg(
            F.max(value_col).alias(value_col), F.lit(1).alias("place")
        )
    else:
        by_value = Window.partitionBy(*period_cols).orderBy(
            F.desc_nulls_last(value_col)
        )
        top_values = (
            df.select(
                *period_cols, value_col, F.row_number().over(by_value).alias("_number")
            )
            .filter(F.col("_number") <= n)
            .groupBy(*period_cols, value_col)
            .agg(F.min("_number").alias("place"))
        )
    return df.join(F.broadcast(top_values), [*period_cols, value_col])


def compute_group_medians(
    df: DataFrame, slicing: Slicing, value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's exact `median` of a scale-4 decimal column, plus any `extra_aggs`.

    `slicing` defines the groups and must order by `value_col`. Nulls are ignored.
    """
    non_null_flag = F.col(value_col).isNotNull().cast("int")
    ranked = slicing.scan(
        df, below=sum_before(non_null_flag), above=sum_after(non_null_flag)
    )
    middle_value = F.when(F.abs(F.col("below") - F.col("above")) <= 1, F.col(value_col))
    median = ((F.min(middle_value) + F.max(middle_value)) / 2).cast("decimal(19,5)")
    return ranked.groupBy(*slicing.keys).agg(median.alias("median"), *extra_aggs)


def with_surrogate_keys(
    df: DataFrame,
    existing: DataFrame,
    key_col: str,
    sort_key: Column,
    tiebreaker: Column,
) -> DataFrame:
    """Add sequential keys in sort order, starting after the highest existing key (at least 0)."""
    max_key = existing.agg(F.greatest(F.max(key_col), F.lit(0))).scalar()
    slicing = Slicing.measure(df, [], sort_key, tiebreaker)
    numbered = slicing.scan(df, **{key_col: sum_before(F.lit(1))})
    return numbered.withColumn(key_col, F.col(key_col) + 1 + max_key)
