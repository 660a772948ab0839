"""Order-preserving packing of tokenized documents into training sequences with minimum-cost cuts.

Cuts are planned from lengths alone. Consecutive documents are grouped into runs, and each run is
solved optimally and independently. Token IDs are shuffled only once, in the join with the plan.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from quotemill.llm.columns import AliasedDocuments, with_non_inlined_columns
from quotemill.llm.kernels.cuts import CutCosts, find_candidate_cuts, find_optimal_cuts
from quotemill.llm.kernels.lexicon import CachedWordTokenizer
from quotemill.llm.kernels.words import distinct, lengths_to_offsets, iter_text_batches
from quotemill.llm.sharing import broadcast_with_code
from quotemill.llm.workspace import Materializer, keep, workspace
from quotemill.session import get_shuffle_parallelism

_TOKENS_SCHEMA = "token_ids binary, doc_tokens long, sentence_ends array<int>"
_CHUNKS_SCHEMA = (
    "serial long, run long, sequence long, start long, length long, offset long"
)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Add `token_ids`, `doc_tokens` (the token count) and `sentence_ends` for `pack_documents`.

    `tokenizer_path` is a local `tokenizers` file whose tokenizer must discard whitespace. `end_id`
    is appended to every text, so a null or empty text yields only that ID. IDs are packed
    little-endian, using two bytes each if the vocabulary fits and four otherwise.
    """
    tokenizer = CachedWordTokenizer(Tokenizer.from_file(tokenizer_path), end_id)
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    @F.arrow_udf(_TOKENS_SCHEMA)
    def tokenize_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [tokenizer_bc.value.tokenize(b) for b in iter_text_batches(texts)]
        )

    aliased = AliasedDocuments(docs)
    df = with_non_inlined_columns(aliased.rows, tokens=tokenize_texts("text")).select(
        "*", "tokens.*"
    )
    return aliased.restore(df, "token_ids", "doc_tokens", "sentence_ends")


def pack_documents(
    tokenized_df: DataFrame,
    window: int = 2048,
    costs: CutCosts = CutCosts(),
    windows_per_run: int = 1024,
) -> DataFrame:
    """Pack documents, in `doc_id` order, into sequences of at most `window` tokens.

    In the input, `token_ids` is an array or packed bytes, `doc_tokens` is the token count, and the
    optional `sentence_ends` holds each sentence's exclusive end offset in tokens.

    Returns one row per chunk with `doc_id`, `start` within the document, `length`, the chunk's
    `token_ids`, `doc_tokens`, `sequence_id` and `offset` within the sequence. The last two start
    at 0 and leave no gaps. Other columns are dropped.

    Padding plus `costs` is minimized within each run of about `windows_per_run` sequences, and each
    run boundary wastes at most one sequence. Null `doc_id`s sort first and ties are broken by
    content hash. Duplicate rows are all packed, and rows without tokens produce no chunks. The
    result is independent of partitioning.
    """
    ends = (
        F.col("sentence_ends")
        if "sentence_ends" in tokenized_df.columns
        else F.lit(None)
    )
    docs = keep(
        tokenized_df.select(
            "doc_id",
            "token_ids",
            F.col("doc_tokens").cast("long"),
            F.coalesce(ends, F.array()).cast("array<int>").alias("sentence_ends"),
            F.xxhash64("token_ids").alias("content"),
            F.monotonically_increasing_id().alias("serial"),
        )
    ).filter("doc_tokens > 0")
    with workspace(tokenized_df.sparkSession) as materialize:
        sort_keys = ["doc_id", "content", "serial"]
        offsets_df = _with_exclusive_prefix_sum(
            docs.drop("token_ids"), sort_keys, "doc_tokens", materialize
        )
        runs_df = offsets_df.withColumn(
            "run", F.expr(f"before div {window * windows_per_run}")
        )
        chunks_df = materialize(_plan_chunks(runs_df, window, costs))
        counts_df = chunks_df.groupBy("run").agg(
            (F.max("sequence") + 1).alias("sequences")
        )
        first_ids_df = _with_exclusive_prefix_sum(
            counts_df, ["run"], "sequences", materialize
        )
        sequence_id = F.col("before") + F.col("sequence")
        plan_df = keep(
            chunks_df.join(first_ids_df, "run").withColumn("sequence_id", sequence_id)
        )
    return _split_into_chunks(docs, plan_df)


def assemble_sequences(chunks_df: DataFrame, window: int = 2048) -> DataFrame:
    """Return one row per sequence with `token_ids`, required `padding`, `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    grouped_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), (window - F.sum("length")).alias("padding")
    )
    ids_type = chunks_df.schema["token_ids"].dataType
    empty_ids = F.lit(b"") if ids_type == BinaryType() else F.array().cast(ids_type)
    return grouped_df.select(
        "sequence_id",
        F.aggregate("parts.token_ids", empty_ids, lambda a, b: F.concat(a, b)).alias(
            "token_ids"
        ),
        "padding",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, sort_keys: Sequence[str], value_col: str, materialize: Materializer
) -> DataFrame:
    """Add `before`, the sum of `value_col` over preceding rows. `sort_keys` must be a unique key.

    Each task sums one range partition; only the partition totals go through a global window.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *sort_keys
    )
    ranges_df = materialize(partitioned_df.withColumn("range", F.spark_partition_id()))

    def exclusive_sum(window: Window) -> Column:
        return F.sum(value_col).over(window) - F.col(value_col)

    totals_df = ranges_df.groupBy("range").agg(F.sum(value_col).alias(value_col))
    bases_df = totals_df.select(
        "range", exclusive_sum(Window.orderBy("range")).alias("base")
    )
    offset = F.col("base") + exclusive_sum(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    return ranges_df.join(F.broadcast(bases_df), "range").select(
        *df.columns, offset.alias("before")
    )


def _plan_chunks(runs_df: DataFrame, window: int, costs: CutCosts) -> DataFrame:
    def plan_run(run: pa.Table) -> pa.Table:
        run = run.sort_by("before")
        doc_offsets = lengths_to_offsets(run["doc_tokens"].to_numpy())
        ends = run["sentence_ends"].combine_chunks()
        sentence_ends = (
            ends.flatten().to_numpy()
            + doc_offsets[ends.value_parent_indices().to_numpy()]
        )
        candidates, penalties = find_candidate_cuts(
            doc_offsets, sentence_ends, window, costs
        )
        cuts = find_optimal_cuts(candidates.tolist(), penalties.tolist(), window)

        boundaries = distinct(np.concatenate([doc_offsets, cuts]))
        starts = boundaries[:-1]
        doc_idx, seq_idx = (
            np.searchsorted(bins, starts, "right") - 1 for bins in (doc_offsets, cuts)
        )
        return pa.table(
            {
                "serial": run["serial"].take(doc_idx),
                "run": run["run"].take(doc_idx),
                "sequence": seq_idx,
                "start": starts - doc_offsets[doc_idx],
                "length": np.diff(boundaries),
                "offset": starts - cuts[seq_idx],
            }
        )

    return runs_df.groupBy("run").applyInArrow(plan_run, _CHUNKS_SCHEMA)


def _split_into_chunks(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    ids = F.col("token_ids")
    start = F.col("start")
    length = F.col("length")
    if docs.schema["token_ids"].dataType == BinaryType():
        bytes_per_token = F.expr("octet_length(token_ids) div doc_tokens")
        chunk = F.substring(ids, start * bytes_per_token + 1, length * bytes_per_token)
    else:
        chunk = F.slice(ids, start + 1, length)
    return docs.join(plan_df, "serial").select(
        "doc_id",
        start,
        length,
        chunk.alias("token_ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
