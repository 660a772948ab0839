"""Tests for uniformly random shard assignment with exact shard sizes."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.conftest import EDGE_CASE_ROWS


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_assigns_each_row_a_unique_slot_in_balanced_shards(frame, shards):
    rows = [
        *EDGE_CASE_ROWS,
        *[(1, "a flood of one row")] * 100,
        *[(n, f"text {n}") for n in range(201)],
    ]
    actual = shuffle_into_shards(frame(rows), shards).collect()

    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    sizes = [
        len(rows) // shards + (shard < len(rows) % shards) for shard in range(shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in actual) == expected_slots


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    docs = spark.range(4000, numPartitions=3).selectExpr("id AS doc_id", "'' AS text")
    first, same_seed, other_seed = (
        shuffle_into_shards(docs, seed=seed).orderBy("doc_id").toPandas()
        for seed in (1, 1, 2)
    )
    assert first.equals(same_seed)
    assert (first.shard == other_seed.shard).mean() == pytest.approx(1 / 8, abs=0.03)
    assert (first.shard == first.shard.shift()).mean() == pytest.approx(1 / 8, abs=0.03)
    assert (
        max(abs(first.doc_id.corr(first.shard)), abs(first.doc_id.corr(first.slot)))
        < 0.06
    )


def test_communication_matrix_follows_hypergeometric_distribution():
    draws = Counter(
        int(sample_communication_matrix([5, 0, 7], 3, seed)[2, 1])
        for seed in range(3000)
    )
    for count in range(5):
        probability = math.comb(4, count) * math.comb(8, 7 - count) / math.comb(12, 7)
        assert draws[count] / 3000 == pytest.approx(probability, abs=0.025)


def test_communication_matrix_is_exact_for_billions_of_rows():
    sizes = [7 * 10**9, 1, 5 * 10**9 + 2]
    matrix = sample_communication_matrix(sizes, 8, seed=0)
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) == 1
    assert 0 < abs(matrix[0] - sizes[0] / 8).max() < 100_000


def test_shard_files_are_sorted_by_slot(frame, tmp_path):
    write_shards(
        shuffle_into_shards(frame([(n, "x") for n in range(50)]), 2), f"{tmp_path}/out"
    )
    for shard in range(2):
        files = (tmp_path / f"out/shard={shard}").glob("*.parquet")
        slots = [pq.read_table(path)["slot"].to_pylist() for path in files]
        assert (
            all(part == sorted(part) for part in slots) and sum(map(len, slots)) == 25
        )
