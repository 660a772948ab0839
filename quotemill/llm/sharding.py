"""Uniform random shuffle into exactly sized shards using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008): under a uniform permutation,
the row counts that each partition sends to each shard follow a multivariate hypergeometric
distribution. Once that matrix is sampled, only local permutations and one exchange are needed.
"""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.columns import AliasedDocuments
from quotemill.llm.workspace import keep
from quotemill.session import get_shuffle_parallelism

# Caps the size of the broadcast matrix. Input partitions are coalesced until it fits.
MAX_MATRIX_CELLS = 1 << 20

# monotonically_increasing_id stores the row number in its low bits and the partition ID above them.
_ROW_BITS = 33


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot`, a contiguous zero-based index within the shard.

    Shard sizes differ by at most one row, and every permutation is equally likely. Assignment
    ignores row values, so nulls, duplicate texts and duplicate rows are distributed like any other.
    The result is deterministic for the same input, partitioning and seed.
    """
    if not 1 <= shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_CELLS}")
    aliased_docs = AliasedDocuments(docs)
    permuted_df = keep(
        _permute_within_partitions(
            aliased_docs.rows.coalesce(MAX_MATRIX_CELLS // shards), seed
        )
    )
    sharded_df = permuted_df.join(
        F.broadcast(_sample_shard_boundaries(permuted_df, shards, seed)), "partition"
    ).withColumn(
        "shard", F.size(F.filter("cuts", lambda boundary: boundary <= F.col("place")))
    )
    return aliased_docs.restore(
        _permute_shards(sharded_df, shards, seed), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: list[int], shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that each partition sends to each shard."""
    rng = np.random.default_rng(seed)
    total_rows = sum(partition_sizes)
    capacity = [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]
    matrix = np.zeros((len(partition_sizes), shards), np.int64)
    for partition, unassigned in enumerate(partition_sizes):
        later_capacity = sum(capacity)
        for shard in range(shards):
            later_capacity -= capacity[shard]
            assigned = _sample_hypergeometric(
                rng, capacity[shard], later_capacity, unassigned
            )
            matrix[partition, shard] = assigned
            capacity[shard] -= assigned
            unassigned -= assigned
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, draws: int
) -> int:
    """Sample a hypergeometric count by inversion. NumPy's sampler is limited to a billion items."""
    if not draws:
        return 0
    # By Hoeffding's inequality, the probability mass beyond this radius is below double precision.
    mean = draws * n_good // (n_good + n_bad)
    radius = 5 * math.isqrt(min(draws, n_good)) + 6
    low = max(0, draws - n_bad, mean - radius)
    high = min(draws, n_good, mean + radius)
    counts = np.arange(low, high, dtype=np.float64)
    ratios = (
        (n_good - counts)
        * (draws - counts)
        / ((counts + 1) * (n_bad - draws + counts + 1))
    )
    log_mass = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    mass = np.exp(log_mass - log_mass.max())
    return low + int(rng.choice(len(mass), p=mass / mass.sum()))


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's `partition` ID and a random index within it (`place`), without an exchange."""
    return (
        df.withColumn("ticket", F.monotonically_increasing_id())
        .sortWithinPartitions(F.xxhash64(F.lit(seed), "ticket"))
        .withColumn("partition", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id() % (1 << _ROW_BITS))
        .drop("ticket")
    )


def _sample_shard_boundaries(
    permuted_df: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Sample the exclusive end offset of each shard's rows within each partition (`cuts`)."""
    partition_sizes = dict(sorted(permuted_df.groupBy("partition").count().collect()))
    end_offsets = (
        sample_communication_matrix(list(partition_sizes.values()), shards, seed)
        .cumsum(axis=1)
        .tolist()
    )
    rows = [
        {"partition": partition, "cuts": offsets}
        for partition, offsets in zip(partition_sizes, end_offsets, strict=True)
    ]
    boundaries = F.from_json(
        F.lit(json.dumps(rows)), "array<struct<partition:int,cuts:array<bigint>>>"
    )
    return permuted_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(boundaries)
    )


def _permute_shards(sharded_df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add a random `slot`. Shards are permuted in random buckets so no task holds a whole shard."""
    num_buckets = math.ceil(
        4 * get_shuffle_parallelism(sharded_df.sparkSession) / shards
    )
    sort_key = F.xxhash64(F.lit(seed), "partition", "place")
    sharded_df = sharded_df.withColumns(
        {"lot": sort_key, "part": F.pmod(sort_key, F.lit(num_buckets))}
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    bucket_offsets = (
        sharded_df.groupBy("shard", "part")
        .count()
        .select(
            "shard", "part", (cumulative_count - F.col("count")).alias("first_slot")
        )
    )
    bucket_window = Window.partitionBy("shard", "part").orderBy(
        "lot", "partition", "place"
    )
    return sharded_df.join(F.broadcast(bucket_offsets), ["shard", "part"]).withColumn(
        "slot", F.col("first_slot") + F.row_number().over(bucket_window) - 1
    )
