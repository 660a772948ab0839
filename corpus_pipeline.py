"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. See the operators in `quotemill.llm` for
how nulls, duplicate rows and ties are handled. Every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.exact_dedup import drop_exact_duplicates
from quotemill.llm.jaccard_join import drop_near_duplicates
from quotemill.llm.language_id import drop_unidentified, fit_language_model
from quotemill.llm.packing import pack_documents, tokenize
from quotemill.llm.queries import (
    EOS_TOKEN_ID,
    WORD_TOKENIZER_FILE,
    read_documents,
    repartition_to_cores,
    get_tokenizer_path,
)
from quotemill.llm.suffix_dedup import remove_repeats
from quotemill.llm.workspace import keep

# About 40 words, so repeated passages of over 50 words are removed even if the words are short.
MIN_REPEAT_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identifiable language, using a model fit on `sf_dir`."""
    return drop_unidentified(
        repartition_to_cores(docs), fit_language_model(read_documents(spark, sf_dir))
    )


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty, and recompute `n_chars` if present."""
    deduped_df = remove_repeats(docs, MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks, with ids, packed into 2,048-token sequences."""
    return pack_documents(
        tokenize(docs, get_tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_per_text),
    ("jaccard_join", keep_one_per_class),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
