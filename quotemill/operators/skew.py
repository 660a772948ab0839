"""Hot key detection and salted joins for skewed data.

Spark only splits a skewed join automatically when both sides come directly from a shuffle. Most
joins here look up an aggregate of the same rows, or feed another one, so they are salted explicitly.

Hot keys are detected by sampling. The sample only affects load balancing, never the result, and
no salting is added to the query plan when there are no hot keys.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotemill.session import get_shuffle_parallelism

MIN_ROWS_SETTING = "spark.quotemill.minPieceRows"
DEFAULT_MIN_ROWS = 50_000

# Splits are hash-partitioned across tasks, so the load only balances if each task gets several.
_SPLITS_PER_TASK = 4

# Together these limit a sample to about 320,000 rows of a few numeric values each.
_MAX_SPLITS = 10_000
_SAMPLES_PER_SPLIT = 32


class HotKeySample(NamedTuple):
    """Sampled hot key rows, with the key hash last. Every `per_piece` rows represent one split."""

    rows: list[Row]
    per_piece: int
    is_hot: Column


def sample_hot_keys(
    df: DataFrame, keys: Sequence[str], *columns: Column
) -> HotKeySample | None:
    """Sample `columns` for keys that exceed the target split size, or return None if none do.

    `df` is scanned twice, so pass the cheapest DataFrame with a representative key distribution.
    """
    spark, row_count = df.sparkSession, df.count()
    rows_per_split = max(
        int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))),
        row_count
        // min(_SPLITS_PER_TASK * get_shuffle_parallelism(spark), _MAX_SPLITS),
    )
    if row_count <= rows_per_split:
        return None

    key_hash = F.xxhash64(F.lit(0), *keys)
    samples_per_split = min(_SAMPLES_PER_SPLIT, rows_per_split)
    sample = (
        df.sample(samples_per_split / rows_per_split, seed=0)
        .select(*columns, key_hash)
        .collect()
    )
    hot_keys = {
        key
        for key, count in Counter(row[-1] for row in sample).items()
        if count > samples_per_split
    }
    if not hot_keys:
        return None
    return HotKeySample(
        [row for row in sample if row[-1] in hot_keys],
        samples_per_split,
        key_hash.isin(*hot_keys),
    )


@dataclass(frozen=True)
class Salting:
    """Salted joins on `keys`, which distribute the rows of hot keys by the hash of `row_id`."""

    keys: list[str]
    row_id: list[str]
    is_hot: Column | None = None
    pieces: int = 1

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], row_id: Sequence[str]) -> Self:
        sample = sample_hot_keys(df, keys)
        if sample is None:
            return cls(list(keys), list(row_id))
        max_key_count = max(Counter(sample.rows).values())
        return cls(
            list(keys),
            list(row_id),
            sample.is_hot,
            math.ceil(max_key_count / sample.per_piece),
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        only_if: str = "true",
    ) -> DataFrame:
        """Join `df` to a lookup table with few rows per key, using an inner or left-sided join.

        Join keys must have the same types on both sides. `only_if` is an extra SQL join condition.
        """
        join_keys = self.keys
        if self.is_hot is not None:
            num_salts, join_keys = F.when(self.is_hot, self.pieces).otherwise(1), [
                *join_keys,
                "_salt",
            ]
            df = df.withColumn("_salt", F.pmod(F.hash(*self.row_id), num_salts))
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
        lookup_aliases = {name: f"_lookup_{name}" for name in join_keys}
        condition = " AND ".join(
            [
                *(f"{name} = {lookup_aliases[name]}" for name in join_keys),
                f"({only_if})",
            ]
        )
        joined_df = df.join(
            lookup_df.withColumnsRenamed(lookup_aliases), F.expr(condition), how
        )
        return joined_df.drop("_salt", *lookup_aliases.values())
