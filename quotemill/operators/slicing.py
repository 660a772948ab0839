"""Skew-resistant window functions: rank, lag, lead and running aggregates.

A window function sends an entire group to one task, which fails when the group is all funds on a
date or all deliveries of the benchmark. This module splits such skewed groups into contiguous
slices of their sort order. Each slice gets its own window, and the contribution of the other
slices is joined in as one summary row.

Slice boundaries are sampled, as in range partitioning. They only affect load balancing, never the
result. Groups that fit in one task are not split, and no slicing is added to the query plan when
there are no skewed groups.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.skew import HotKeySample, sample_hot_keys
from quotemill.sources.scratch import materialize_columns

_SLICE = "_slice"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_NULL_POSITION = 1e300


class SlicedWindowFunction(NamedTuple):
    """A window function that can be evaluated across the slices of a group.

    `over` applies the function over an ordered window of either rows or slice summaries. `summary`
    aggregates a slice's values, given their sort key, into the value other slices need. `combine`
    merges the result within a slice with the carry-over from other slices, which may be null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> SlicedWindowFunction:
    """Return the previous row's `value`, or null for the first row. `value` must not be null."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lag(column).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's `value`, or null for the last row. `value` must not be null."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def min_before(value: Column) -> SlicedWindowFunction:
    """Return the minimum non-null `value` over the preceding rows, or null if there is none."""

    def over(column: Column, window: WindowSpec) -> Column:
        return F.min(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return SlicedWindowFunction(value, over, lambda column, _: F.min(column), F.least)


def sum_before(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the preceding rows. `value` must not be null."""
    return _running_sum(
        value,
        lambda column, window: _sum_through(column, window, Window.currentRow) - column,
    )


def sum_after(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the following rows. `value` must not be null."""

    def over(column: Column, window: WindowSpec) -> Column:
        total = _sum_through(column, window, Window.unboundedFollowing)
        return total - _sum_through(column, window, Window.currentRow)

    return _running_sum(value, over)


def _running_sum(
    value: Column, over: Callable[[Column, WindowSpec], Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        over,
        lambda column, _: F.sum(column),
        lambda local_sum, carry: local_sum + F.zeroifnull(carry),
    )


def _sum_through(value: Column, window: WindowSpec, frame_end: int) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, frame_end))


@dataclass(frozen=True)
class Slicing:
    """Windows partitioned by non-null `keys`, ordered by numeric `position`, then integer `tiebreak`."""

    keys: list[str]
    position: Column
    tiebreak: Column
    is_heavy: Column | None = None
    slice_number: Column | None = None

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        position: Column,
        tiebreak: Column | None = None,
    ) -> Self:
        """Detect skewed groups and choose their slice boundaries. Scans `rows` twice."""
        unsliced = cls(
            list(keys),
            position,
            (F.lit(0) if tiebreak is None else tiebreak).cast("long"),
        )
        sort_key = F.struct(
            position.alias("position"), unsliced.tiebreak.alias("tiebreak")
        )
        sample = sample_hot_keys(rows, keys, sort_key)
        if sample is None:
            return unsliced

        boundaries, (_, sort_key_type) = (
            _choose_slice_boundaries(sample),
            rows.select(sort_key).dtypes[0],
        )
        boundary_array = F.from_json(
            F.lit(json.dumps(boundaries)), f"array<{sort_key_type}>"
        )
        slice_number = _count_boundaries_below(
            boundary_array, len(boundaries), sort_key
        )
        return replace(unsliced, is_heavy=sample.is_hot, slice_number=slice_number)

    @classmethod
    def for_ranking(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        value_col: str,
        row_id: str,
        descending: bool = False,
    ) -> Self:
        """Build a slicing to rank `rows` by `value_col`, treating null as the largest value."""
        position = F.coalesce(F.col(value_col).cast("double"), F.lit(_NULL_POSITION))
        return cls.measure(
            rows, keys, -position if descending else position, F.hash(row_id)
        )

    def unsliced(self) -> Self:
        """Return a copy with slicing disabled, for rows known to be in non-skewed groups."""
        return replace(self, is_heavy=None, slice_number=None)

    def also_by(self, *keys: str) -> Self:
        """Return a copy with extra partition `keys`. Groups can only shrink, so boundaries are reused."""
        return replace(self, keys=[*keys, *self.keys])

    def rank(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's rank by position within its group; ties share a rank and leave a gap."""
        if self.is_heavy is None:
            group_window = Window.partitionBy(*self.keys).orderBy(self.position)
            return rows.withColumn(output_col, F.rank().over(group_window).cast("long"))

        sliced_df = self._sliced(rows)
        slice_keys = [*self.keys, _SLICE]
        with_offsets_df = sliced_df.join(
            self._rows_ahead(sliced_df), slice_keys, "left"
        )
        return with_offsets_df.select(
            *rows.columns, self._rank_over_slices().alias(output_col)
        )

    def rank_in_order(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Like `rank`, but use range partitioning so that adjacent groups are colocated."""
        if self.is_heavy is None:
            return self.rank(rows.repartitionByRange(*self.keys), output_col)

        # Slices are counted and then ranked, so materialize the rows to avoid recomputing them.
        # Materializing the counts lets Spark see whether they are small enough to broadcast.
        sliced_df = materialize_columns(self._sliced(rows))
        slice_keys = [*self.keys, _SLICE]
        with_offsets_df = sliced_df.join(
            materialize_columns(self._rows_ahead(sliced_df)), slice_keys, "left"
        )
        rank = self._rank_over_slices().alias(output_col)
        return with_offsets_df.repartitionByRange(*slice_keys).select(
            *rows.columns, rank
        )

    def scan(self, rows: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add a column for each of `window_fns`. The order of tied rows is unspecified."""
        if self.is_heavy is None:
            group_window = Window.partitionBy(*self.keys).orderBy(
                self.position, self.tiebreak
            )
            return rows.withColumns(
                {
                    name: fn.over(fn.value, group_window)
                    for name, fn in window_fns.items()
                }
            )

        sliced_df = self._sliced(rows)
        slice_keys = [*self.keys, _SLICE]
        sort_key = F.struct(self.position, self.tiebreak)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        summaries_df = (
            sliced_df.filter(self.is_heavy)
            .groupBy(*slice_keys)
            .agg(
                *[
                    fn.summary(fn.value, sort_key).alias(name)
                    for name, fn in window_fns.items()
                ]
            )
        )
        carry_df = summaries_df.select(
            *slice_keys,
            *[
                fn.over(F.col(name), summary_window).alias(f"_{name}")
                for name, fn in window_fns.items()
            ],
        )
        slice_window = Window.partitionBy(*slice_keys).orderBy(
            self.position, self.tiebreak
        )
        output_cols = [
            fn.combine(fn.over(fn.value, slice_window), F.col(f"_{name}")).alias(name)
            for name, fn in window_fns.items()
        ]
        return sliced_df.join(carry_df, slice_keys, "left").select(
            *rows.columns, *output_cols
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _SLICE, F.when(self.is_heavy, self.slice_number).otherwise(0)
        )

    def _rows_ahead(self, sliced_df: DataFrame) -> DataFrame:
        """Compute each slice's rank offset, `_ahead`: how many rows of its skewed group rank before it."""
        slice_keys = [*self.keys, _SLICE]
        sizes_df = (
            sliced_df.filter(self.is_heavy)
            .groupBy(*slice_keys)
            .agg(F.count("*").alias("_rows"), F.min(self.position).alias("_start"))
        )
        # Slices with the same start position contain only tied rows, so they share an offset.
        cumulative_count = F.sum("_rows").over(
            Window.partitionBy(*self.keys).orderBy("_start")
        )
        tied_count = F.sum("_rows").over(Window.partitionBy(*self.keys, "_start"))
        return sizes_df.select(
            *slice_keys, (cumulative_count - tied_count).alias("_ahead")
        )

    def _rank_over_slices(self) -> Column:
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(self.position)
        return F.rank().over(slice_window) + F.coalesce("_ahead", F.lit(0))


def _choose_slice_boundaries(sample: HotKeySample) -> list[dict]:
    """Choose boundaries shared by all skewed groups, splitting wherever one reaches the slice size."""
    boundaries, sample_counts = set(), Counter()
    for (position, tiebreak), key_hash in sorted(sample.rows):
        sample_counts[key_hash] += 1
        if sample_counts[key_hash] == sample.per_piece:
            # Bound the position on both sides so that its ties never share a slice with other rows.
            boundaries.update(
                (position, bound) for bound in (_LOWEST, tiebreak, _HIGHEST)
            )
            sample_counts.clear()
    return [
        {"position": position, "tiebreak": bound}
        for position, bound in sorted(boundaries)
    ]


def _count_boundaries_below(
    boundaries: Column, boundary_count: int, sort_key: Column
) -> Column:
    """Count the sorted `boundaries` that are less than `sort_key`, using binary search."""
    steps = F.lit([2**bit for bit in reversed(range(boundary_count.bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) < sort_key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)
