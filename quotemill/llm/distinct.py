"""Helpers to process each distinct text once and join the result back to all of its duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import Salting


def with_text_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "text_key", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )


def distinct_texts(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per `text_key` with its `text`, number of `copies`, `first_id` and `node` id.

    Node ids are unique, but non-deterministic until the result is materialised.
    """
    return (
        keyed_docs.groupBy("text_key")
        .agg(
            F.first("text").alias("text"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def join_results_by_text_key(keyed_docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results` (one row per `text_key`), salting heavily duplicated keys to avoid skew."""
    return Salting.measure(keyed_docs, ["text_key"], ["doc_id"]).join(
        keyed_docs, results, "left"
    )
