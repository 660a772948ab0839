"""Predefined queries that run the corpus operators on a folder's `documents` and `labels` tables.

Each query covers every document and returns digests in place of the generated texts and token IDs.
The classifiers exclude one fold of the documents from training and flag it as `held_out`.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import byte_bpe, packing
from quotemill.llm.exact_dedup import mark_copies
from quotemill.llm.jaccard_join import cluster_near_duplicates
from quotemill.llm.language_id import fit_language_model, identify_language
from quotemill.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    threshold_by_quantile,
)
from quotemill.llm.quality_rules import clean_lines
from quotemill.llm.sharding import shuffle_into_shards
from quotemill.llm.suffix_dedup import find_repeats
from quotemill.llm.toxicity import fit_toxicity_model, score_toxicity

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 1


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to `filename` in the local `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repartition_to_cores(docs: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer input files than cluster cores."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(num_cores) if len(docs.inputFiles()) < num_cores else docs


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot by uniform shuffle into 8 shards of equal row count."""
    return shuffle_into_shards(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is retained."""
    marked_df = mark_copies(read_documents(spark, folder).select("doc_id", "text"))
    return marked_df.drop("text")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and `kept` flag."""
    docs = repartition_to_cores(read_documents(spark, folder)).select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(1, of=3)
    model = fit_language_model(docs.filter(~held_out))
    return identify_language(repartition_to_cores(docs), model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, _read_labels(spark, folder, "quality").filter(~held_out)
    )
    scored_df = score_quality(repartition_to_cores(docs), model).select(
        "doc_id", "strength"
    )
    return threshold_by_quantile(scored_df).select(
        "doc_id", held_out, "score", "predicted", "strength"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, _read_labels(spark, folder, "toxic").filter(~held_out)
    )
    return score_toxicity(repartition_to_cores(docs), model).select(
        "doc_id", held_out, "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the chunks produced by packing the documents into 2,048-token sequences."""

    @F.arrow_udf("long")
    def checksum_uint32_ids(packed_ids: pa.Array, lengths: pa.Array) -> pa.Array:
        chunks = zip(packed_ids.to_pylist(), lengths.to_pylist(), strict=True)
        ids = (
            np.frombuffer(data, f"<u{len(data) // length}") for data, length in chunks
        )
        return pa.array([zlib.crc32(chunk.astype("<u4")) for chunk in ids], pa.int64())

    docs = repartition_to_cores(read_documents(spark, folder)).select("doc_id", "text")
    tokenized_df = packing.tokenize(
        docs, get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    crc = checksum_uint32_ids("token_ids", "length").alias("ids_crc32")
    return packing.pack_documents(tokenized_df).select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its IDs and decoded bytes."""
    vocabulary = byte_bpe.load_vocabulary(
        get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.round_trip(
        repartition_to_cores(read_documents(spark, folder)), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.75 on 5-word shingles."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return cluster_near_duplicates(docs).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document stats and remaining `text`."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return find_repeats(docs).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "kept_text AS text",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Flag rows whose `doc_id` hashes to `fold`. A null `doc_id` belongs to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    return labels_df.select("doc_id", F.col(label_col).alias("label"))
