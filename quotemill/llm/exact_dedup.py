"""Exact deduplication that uses a Bloom filter to shuffle only candidate duplicates.

The first pass builds a blocked Bloom filter of the hashes that may occur more than once. The second
pass probes it with each row. Rows that do not match are guaranteed unique and skip the shuffle;
the remaining candidates are grouped by SHA-256.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.bloom import (
    MAX_FILTER_WORDS,
    build_bloom_filter,
    bloom_probe,
    flag_possible_matches,
)
from quotemill.llm.columns import (
    AliasedDocuments,
    with_non_inlined_columns,
    lower_ascii,
)
from quotemill.llm.workspace import keep
from quotemill.operators.skew import Salting

# Gives a false positive rate of about 0.1% for unique texts.
_TEXTS_PER_WORD = 2

_VERDICT = ("keep_id", "group_size", "kept", "text_sha256")


def mark_copies(docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS) -> DataFrame:
    """Flag exact duplicates by adding `keep_id`, `group_size`, `kept` and `text_sha256` to each row.

    Texts are compared after lowercasing A to Z, and null is treated as empty. Exactly one row per
    group is kept: the one with the largest `doc_id`, with nulls sorting first and ties going to the
    last row. `text_sha256` is the digest of the lowercased text.

    The filter is folded to at most `max_filter_words` words so it can be broadcast. A filter that
    is too small for the corpus sends more rows through the shuffle but never changes the result.
    """
    aliased = AliasedDocuments(docs)
    text = F.coalesce("text", F.lit(""))
    # Unicode lowercasing is faster than the ASCII-only rule and at worst adds a few false positives.
    hashed_df = with_non_inlined_columns(
        aliased.rows, text_hash=F.xxhash64(F.lower(text))
    )
    probes = hashed_df.withColumns(
        bloom_probe(F.col("text_hash"), docs.count() // _TEXTS_PER_WORD + 1)
    )
    folded_word = {"word": F.col("word") % max_filter_words}
    bloom_filter = keep(
        build_bloom_filter(_find_duplicate_probes(probes).withColumns(folded_word))
    )

    flagged_df = flag_possible_matches(probes.withColumns(folded_word), bloom_filter)
    flagged_df = flagged_df.withColumn("text_sha256", F.sha2(lower_ascii(text), 256))
    unique_df = flagged_df.filter("NOT is_suspect").withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    grouped_df = _group(
        flagged_df.filter("is_suspect").select(*aliased.rows.columns, "text_sha256")
    )
    return aliased.restore(unique_df, *_VERDICT).union(
        aliased.restore(grouped_df, *_VERDICT)
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return the rows that `mark_copies` keeps, with only the original columns of `docs`."""
    aliased = AliasedDocuments(docs)
    return aliased.restore(mark_copies(aliased.rows, max_filter_words).filter("kept"))


def _find_duplicate_probes(probes: DataFrame) -> DataFrame:
    """Return the distinct probes whose bits were all set at least twice.

    Duplicates are counted map-side before the shuffle, so each word collects only its few distinct
    masks.
    """
    repeated_bits_sql = """aggregate(
        masks,
        named_struct('once', 0L, 'twice', 0L),
        (seen, next) -> named_struct(
            'once', seen.once | next.mask,
            'twice', seen.twice | IF(next.count > 1, next.mask, seen.once & next.mask)),
        seen -> seen.twice)"""
    return (
        probes.groupBy("word", "mask")
        .count()
        .groupBy("word")
        .agg(F.collect_list(F.struct("mask", "count")).alias("masks"))
        .withColumn("twice", F.expr(repeated_bits_sql))
        .select("word", "twice", F.inline("masks"))
        .filter("mask & twice = mask")
    )


def _group(candidates: DataFrame) -> DataFrame:
    """Group candidates by SHA-256 and mark the row to keep, using a salted join to avoid skew."""
    candidates = keep(candidates.withColumn("serial", F.monotonically_increasing_id()))
    groups = keep(
        candidates.groupBy("text_sha256").agg(
            F.max(F.struct("doc_id", "serial")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
    )
    salting = Salting.measure(candidates, ["text_sha256"], ["serial"])
    return salting.join(candidates, groups).withColumns(
        {
            "keep_id": F.col("keeper.doc_id"),
            "kept": F.col("serial") == F.col("keeper.serial"),
        }
    )
