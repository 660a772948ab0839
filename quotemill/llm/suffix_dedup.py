"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would be too large, so windows are first partitioned by content:

1. Split texts into segments whose windows share a minimizer. Identical windows have the same
   minimizer, so a segment with a unique one contains no repeats, and only its key is shuffled.
2. Deduplicate the remaining segments and bucket them by minimizer. Segments of a skewed minimizer
   are split again with longer n-grams, at most until the n-gram length equals the window size.
3. Build a BWT for each shard of a bucket. Merging a bucket's BWTs yields the blocks of suffixes
   that share a window-length prefix, which are the repeats.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import AliasedDocuments, with_non_inlined_columns, has_word
from quotemill.llm.distinct import (
    distinct_texts,
    join_results_by_text_key,
    with_text_key,
)
from quotemill.llm.kernels.bwt import (
    Shard,
    build_shard,
    remove_intervals,
    find_repeated_intervals,
)
from quotemill.llm.kernels.minimizers import MAX_WINDOW, Segmenter
from quotemill.llm.workspace import Materializer, keep, workspace
from quotemill.operators.skew import Salting
from quotemill.session import get_shuffle_parallelism

WINDOW = 400

# A merge task needs about 80 times the bucket size in memory.
BUCKET_BYTES = 1 << 17
_SHARDS_PER_BUCKET = 2
# A minimizer is skewed if its distinct segments would fill more than this many buckets.
_SKEW_THRESHOLD_BUCKETS = 16

# Longer than most boilerplate lines, which would otherwise all produce shared minimizers.
_MAX_INITIAL_NGRAM_LENGTH = 100

_SEGMENTS_PER_BATCH = 2_000
_SPANS_TYPE = "array<struct<start:long,end:long>>"


def find_repeats(
    docs: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each text's repeated `spans`, and the remaining content as `kept_bytes` and `kept_text`.

    A byte of the UTF-8 text is removed if it lies in a substring of `window` bytes that also occurs
    elsewhere, in the same or another text. All occurrences are removed. Spans are maximal half-open
    byte ranges. `kept_text` also drops partial characters left at span boundaries.

    Null texts are treated as empty, and a duplicate row counts as another occurrence of its text.
    `doc_id` is ignored, and `bucket_bytes` only affects task size.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}")
    aliased_docs = AliasedDocuments(docs)
    keyed_df = with_text_key(aliased_docs.rows)
    with workspace(docs.sparkSession) as materialize:
        eligible_df = keyed_df.filter(F.octet_length("text") >= window)
        texts = materialize(
            distinct_texts(eligible_df).withColumn("size", F.octet_length("text"))
        )
        segments = _partition_windows(texts, window, bucket_bytes, materialize)
        repeats = materialize(_find_repeats_in_buckets(segments, window, bucket_bytes))
        intervals = keep(_intervals_per_text(texts, segments, repeats))
    return aliased_docs.restore(
        _apply_removal_intervals(join_results_by_text_key(keyed_df, intervals)),
        "spans",
        "kept_bytes",
        "kept_text",
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove repeated substrings from `text`, dropping rows that the removal leaves with no words."""
    aliased_docs = AliasedDocuments(docs)
    has_repeats = F.size("spans") > 0
    retained_df = find_repeats(aliased_docs.rows, window).filter(
        ~has_repeats | has_word(F.col("kept_text"))
    )
    text = F.when(has_repeats, F.col("kept_text")).otherwise(F.col("text"))
    return aliased_docs.restore(retained_df.withColumn("text", text))


def _partition_windows(
    texts: DataFrame, window: int, bucket_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return segments that cover each occurrence of a repeated window once.

    Identical windows share a `key`. Skewed keys are split to bound the data size per key.
    """
    sources = texts.selectExpr("node", "0L AS start", "binary(text) AS data")
    ngram_length = min(math.ceil(window / 2), _MAX_INITIAL_NGRAM_LENGTH)
    finalized_dfs = []
    while True:
        segments = materialize(
            _find_candidate_segments(sources, window, ngram_length, materialize)
        )
        skewed_keys = materialize(
            segments.select("key", "digest", "size")
            .distinct()
            .groupBy("key")
            .agg(F.sum("size").alias("size"))
            .filter(F.col("size") > _SKEW_THRESHOLD_BUCKETS * bucket_bytes)
            .select("key")
        )
        if ngram_length == window or skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, segments)
        salting = Salting.measure(segments, ["key"], ["node", "start"])
        finalized_dfs.append(
            materialize(salting.join(segments, skewed_keys, "left_anti"))
        )
        sources = materialize(
            salting.join(segments, skewed_keys, "left_semi").select(
                "node", "start", "data"
            )
        )
        ngram_length = window - (window - ngram_length) // 8


def _find_candidate_segments(
    sources: DataFrame, window: int, ngram_length: int, materialize: Materializer
) -> DataFrame:
    """Return segments whose minimizer occurs more than once, extracting bytes only for those."""
    keys = materialize(_extract_segments(sources, window, ngram_length).drop("data"))
    key_flags = keys.groupBy("key").agg(
        F.expr("count(*) > 1 OR bool_or(recurs) AS is_shared")
    )
    candidate_keys = (
        Salting.measure(keys, ["key"], ["node", "start"])
        .join(keys, materialize(key_flags.filter("is_shared")), "left_semi")
        .groupBy("node", F.col("source_start").alias("start"))
        .agg(F.collect_set("key").alias("wanted"))
    )
    segments = _extract_segments(
        sources.join(candidate_keys, ["node", "start"]), window, ngram_length
    )
    digest_expr = (
        "unhex(sha2(concat(unhex(lpad(hex(key), 16, '0')), data), 256)) AS digest"
    )
    return segments.selectExpr(
        "node", "start", "key", "data", digest_expr, "length(data) AS size"
    )


def _extract_segments(sources: DataFrame, window: int, ngram_length: int) -> DataFrame:
    """Split each source into minimizer segments.

    If `sources` has a `wanted` column, return only the segments with those keys, including their
    bytes. Otherwise return all segments with empty `data`.
    """

    def iter_segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        segmenter = Segmenter(window, ngram_length)
        for batch in batches:
            metadata = batch.drop_columns("data").to_pylist()
            for source, content in zip(metadata, batch["data"], strict=True):
                node = source["node"]
                source_start = source["start"]
                data = content.as_py()
                candidate_keys = set(source.get("wanted", ()))
                for start, end, key, recurs in segmenter.segments(data):
                    if not candidate_keys or key in candidate_keys:
                        segment_data = data[start:end] if candidate_keys else b""
                        yield node, source_start, source_start + start, key, recurs, segment_data

    def iter_segment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_segment_rows(batches)
        column_names = ["node", "source_start", "start", "key", "recurs", "data"]
        while chunk := list(islice(rows, _SEGMENTS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk, strict=True)], column_names
            )

    schema = "node long, source_start long, start long, key long, recurs boolean, data binary"
    return sources.mapInArrow(iter_segment_batches, schema)


def _find_repeats_in_buckets(
    segments: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return each distinct segment's repeated byte ranges (`low` to `high`), keyed by `digest`."""

    def build_shard_bwt(shard: pa.Table) -> pa.Table:
        bwt_shard = build_shard(shard["data"].to_pylist(), shard["copies"].to_numpy())
        metadata = {
            "bucket": shard["bucket"][0].as_py(),
            "digests": shard["digest"].to_pylist(),
        }
        return pa.table(
            {name: [value] for name, value in (metadata | bwt_shard._asdict()).items()}
        )

    def merge_bucket_bwts(bucket: pa.Table) -> pa.Table:
        shards = [
            Shard(
                row.pop("transform"),
                **{name: np.array(values) for name, values in row.items()},
            )
            for row in bucket.select(Shard._fields).to_pylist()
        ]
        segment_indices, low, high = find_repeated_intervals(shards, window)
        digests = bucket["digests"].combine_chunks().flatten()
        return pa.table(
            {"digest": digests.take(segment_indices), "low": low, "high": high}
        )

    sizes = segments.select("digest", "size").distinct()
    num_buckets = (sizes.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    num_partitions = get_shuffle_parallelism(segments.sparkSession)
    return (
        segments.groupBy("key", "digest")
        .agg(F.first("data").alias("data"), F.count("*").alias("copies"))
        .select(
            F.pmod(F.xxhash64("key"), F.lit(num_buckets)).alias("bucket"),
            F.pmod(F.hash("digest"), F.lit(_SHARDS_PER_BUCKET)).alias("shard"),
            "digest",
            "data",
            "copies",
        )
        .repartition(num_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(
            build_shard_bwt,
            "bucket long, digests array<binary>, transform binary, "
            "first_rows array<long>, lengths array<long>, copies array<long>",
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_bucket_bwts, "digest binary, low long, high long")
    )


def _intervals_per_text(
    texts: DataFrame, segments: DataFrame, repeats: DataFrame
) -> DataFrame:
    """Collect the repeated `intervals` for each `text_key` that has any.

    A text with exact duplicates gets an interval covering its full length.
    """
    segment_offsets = segments.select("node", "start", "digest")
    substring_intervals = (
        Salting.measure(segment_offsets, ["digest"], ["node", "start"])
        .join(segment_offsets, repeats)
        .selectExpr("node", "start + low AS low", "start + high AS high")
    )
    full_text_intervals = texts.filter("copies > 1").selectExpr(
        "node", "0L AS low", "size AS high"
    )
    return (
        substring_intervals.unionByName(full_text_intervals)
        .groupBy("node")
        .agg(F.collect_list(F.array("low", "high")).alias("intervals"))
        .join(texts, "node")
        .select("text_key", "intervals")
    )


def _apply_removal_intervals(df: DataFrame) -> DataFrame:
    """Remove the `intervals` from each text. Texts without intervals never leave the JVM."""
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    result_type = pa.struct(
        {"spans": spans_type, "kept_bytes": pa.binary(), "kept_text": pa.string()}
    )

    @F.arrow_udf(f"spans {_SPANS_TYPE}, kept_bytes binary, kept_text string")
    def remove_intervals_udf(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        pairs = zip(texts, intervals.to_pylist(), strict=True)
        results = (
            ranges and remove_intervals(data.as_py(), ranges) for data, ranges in pairs
        )
        return pa.array(results, result_type, size=len(texts))

    text = F.coalesce("text", F.lit(""))
    affected_text = F.when(F.isnotnull("intervals"), text.cast("binary"))
    return with_non_inlined_columns(
        df, cut=remove_intervals_udf(affected_text, "intervals")
    ).withColumns(
        {
            "spans": F.coalesce("cut.spans", F.array().cast(_SPANS_TYPE)),
            "kept_bytes": F.coalesce("cut.kept_bytes", text.cast("binary")),
            "kept_text": F.coalesce("cut.kept_text", text),
        }
    )
