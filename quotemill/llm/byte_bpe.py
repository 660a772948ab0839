"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

Results can differ for Unicode characters so recent that only one of the two regex engines supports
them.
"""

import base64
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import AliasedDocuments, with_non_inlined_columns
from quotemill.llm.kernels.prefix_bpe import (
    Vocabulary,
    decode_ids,
    encode_texts,
    reencode_text,
)
from quotemill.llm.kernels.words import iter_text_batches
from quotemill.llm.sharing import broadcast_with_code

# Pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 4 << 20


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a local file with a base64 token and its rank on each line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add each text's `token_ids`, without special tokens. Null or empty text yields no tokens.

    Each row is encoded independently, in time linear in its length regardless of word length.
    """
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        batches = iter_text_batches(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [encode_texts(broadcast_vocab.value, batch) for batch in batches]
        )

    aliased = AliasedDocuments(docs)
    return aliased.restore(
        with_non_inlined_columns(aliased.rows, token_ids=encode_udf("text")),
        "token_ids",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode then decode in one UDF, using one Python worker and vocabulary per task, not two."""
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        batches = iter_text_batches(texts, _BATCH_BYTES)
        token_ids = pa.concat_arrays(
            [encode_texts(broadcast_vocab.value, batch) for batch in batches]
        )
        decoded = decode_ids(broadcast_vocab.value, token_ids)
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    aliased = AliasedDocuments(docs)
    result_df = with_non_inlined_columns(
        aliased.rows, both=round_trip_udf("text")
    ).select("*", "both.*")
    return aliased.restore(result_df, "token_ids", "decoded")


def reencode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Incrementally update the `token_ids` from `encode` after `text` is edited or extended.

    The result matches a full re-encode, but ids before and after the edited span are reused.
    Null ids and null text are treated as empty.
    """
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def reencode_udf(token_ids: pa.Array, texts: pa.Array) -> pa.Array:
        updated_ids = (
            reencode_text(broadcast_vocab.value, ids.as_py() or [], text.as_py() or "")
            for ids, text in zip(token_ids, texts, strict=True)
        )
        return pa.array(updated_ids, pa.list_(pa.int32()), size=len(texts))

    return docs.withColumn("token_ids", reencode_udf("token_ids", "text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is not necessarily valid UTF-8.

    Null ids decode to null, and an out-of-vocabulary id raises an error.
    """
    broadcast_vocab = broadcast_with_code(df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return decode_ids(broadcast_vocab.value, token_ids)

    return df.withColumn("decoded", decode_udf("token_ids"))
