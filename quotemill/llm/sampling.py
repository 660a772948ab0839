"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a sample's row count (`rows`) and total text size (`text_bytes`).

    Texts larger than an eighth of `text_bytes` are skipped, not truncated. Each label gets an equal
    share if it has enough rows. The sample is independent of the input partitioning.
    """

    rows: int = 3_000
    text_bytes: int = 8 << 20


class Examples(NamedTuple):
    texts: list[str]
    labels: list


def sample_examples(labelled_df: DataFrame, limits: SampleLimits) -> Examples:
    """Sample examples from rows with `doc_id`, `text` and `label`, ignoring null labels."""
    return _collect_examples(
        _stratified_sample(labelled_df.select("doc_id", "text", "label"), limits.rows),
        limits,
    )


def sample_by_labels(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Examples:
    """Sample a separate table of `doc_id` and `label`, then join it to the document texts.

    Label rows are sampled individually, so a document with two labels can be an example of both.
    """
    sampled_labels = _stratified_sample(
        labels.select("doc_id", "label").filter("doc_id IS NOT NULL"), limits.rows
    )
    return _collect_examples(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        limits,
    )


def _stratified_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct rows and add `turn`, the expected rank within the label."""
    df = df.filter("label IS NOT NULL")
    counts = (
        df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(limit)
        .collect()
    )
    count_by_label = F.create_map(*(F.lit(value) for pair in counts for value in pair))
    label_count = count_by_label[F.col("label")] if counts else F.lit(0)
    expected_rank = (
        F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE * label_count
    )
    sampled_df = df.withColumn("turn", expected_rank).filter(
        F.col("turn") * len(counts) < limit
    )
    return sampled_df.distinct().orderBy("turn").limit(limit)


def _collect_examples(sampled_df: DataFrame, limits: SampleLimits) -> Examples:
    text_size = F.octet_length("text")
    rank_window = Window.orderBy("turn", "text", "label")
    rows = (
        sampled_df.fillna({"text": ""})
        .filter(text_size <= limits.text_bytes // 8)
        .orderBy("turn", "text", "label")
        .limit(limits.rows)
        .withColumn(
            "bytes",
            F.sum(text_size).over(
                rank_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(F.col("bytes") <= limits.text_bytes)
        .select("turn", "text", "label")
        .collect()
    )
    rows.sort()
    return Examples([row.text for row in rows], [row.label for row in rows])
