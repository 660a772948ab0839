"""Blocked Bloom filters stored as small tables. Each hash sets a few bits in one 64-bit word."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of words per filter, which bounds the broadcast size.
MAX_FILTER_WORDS = 1 << 22

_BITS_PER_HASH = 6


def bloom_probe(key_hash: Column, num_words: int) -> dict[str, Column]:
    """Return the `word` index and bit `mask` for a hash in a filter of `num_words` words."""
    secondary_hash = F.xxhash64(key_hash)
    positions = [
        F.shiftright(secondary_hash, 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_HASH)
    ]
    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return {
        "word": F.pmod(key_hash, F.lit(num_words)),
        "mask": reduce(lambda a, b: a.bitwiseOR(b), bits),
    }


def build_bloom_filter(probes: DataFrame) -> DataFrame:
    return probes.groupBy("word").agg(F.bit_or("mask").alias("bits"))


def flag_possible_matches(probes: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `is_suspect`, which is true if the filter might contain the row's hash."""
    has_all_bits = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return probes.join(F.broadcast(bloom_filter), "word", "left").withColumn(
        "is_suspect", has_all_bits
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Drop most rows whose `join_key` is not in `keys_df`, to reduce the shuffle in a later join.

    The filter size is bounded, so its false positive rate grows with the number of keys.
    """
    probe_columns = bloom_probe(F.xxhash64(join_key), MAX_FILTER_WORDS)
    bloom_filter = build_bloom_filter(
        keys_df.select(join_key).withColumns(probe_columns)
    )
    return (
        flag_possible_matches(df.withColumns(probe_columns), bloom_filter)
        .filter("is_suspect")
        .select(*df.columns)
    )
