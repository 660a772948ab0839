"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

import hashlib
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quotemill.llm import queries, statements
from quotemill.llm.byte_bpe import encode, load_vocabulary
from quotemill.llm.exact_dedup import mark_copies
from quotemill.llm.packing import tokenize
from quotemill.llm.quality_rules import clean_lines
from quotemill.llm.queries import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    get_tokenizer_path,
)
from quotemill.llm.sharding import shuffle_into_shards
from quotemill.llm.workspace import keep
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support.rows import assert_same_rows

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.shard_assignment: "doc_id bigint, size bigint, text_crc32 bigint, law string, "
    "shard int, slot bigint, grown_shard int",
    queries.predicted_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.quality_scores: SCORES_SCHEMA,
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, "
    "text_sha256 string",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, "
    "decoded_sha256 string",
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.repeated_passages: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
    "kept_sha256 string",
    queries.line_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    corpus_pipeline.run: "doc_id bigint, start bigint, length bigint, token_ids binary",
}

# The operators' internal column names, a name that needs quoting, and one like a temporary alias.
CONFLICTING_COLUMNS = (
    "node size count key word mask serial text_key partition place words a.b _carried_0"
)


def to_ddl(df) -> str:
    return ", ".join(" ".join(column) for column in df.dtypes)


def test_empty_tables_return_expected_schema(spark, realistic, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{realistic}/{name}").empty_table(), tmp_path / name
        )

    def run_query(query) -> tuple[str, list]:
        df = query(spark.newSession(), str(tmp_path))
        return to_ddl(df)[: len(LEADING_COLUMNS[query])], df.collect()

    with ThreadPoolExecutor(4) as pool:
        actual = list(pool.map(run_query, LEADING_COLUMNS))
    assert actual == [(columns, []) for columns in LEADING_COLUMNS.values()]


@pytest.mark.parametrize("query", [queries.exact_copies, queries.near_duplicates])
def test_query_matches_reference_sql(spark, realistic, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{realistic}/documents.parquet").create_view("documents")
        expected = conn.sql(
            getattr(statements, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, realistic), expected)


@pytest.mark.parametrize(
    ("query", "table", "truth", "answer", "accuracy"),
    [
        (queries.predicted_languages, "documents", "lang", "lang_pred", 0.98),
        (queries.quality_scores, "labels", "quality", "predicted", 0.95),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.93),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, realistic, tmp_path, query, table, truth, answer, accuracy
):
    actual = query(spark, realistic).toPandas().set_index("doc_id").sort_index()
    labeled = pq.read_table(f"{realistic}/{table}.parquet")
    labels = labeled.to_pandas().set_index("doc_id")[truth]
    held_out = actual.held_out[labels.index]
    assert (actual[answer][labels.index] == labels)[held_out].mean() >= accuracy

    masked_labels = pa.array(labels, labeled[truth].type, mask=held_out.to_numpy())
    pq.write_table(
        pq.read_table(f"{realistic}/documents.parquet"), tmp_path / "documents.parquet"
    )
    masked_table = labeled.set_column(
        labeled.column_names.index(truth), truth, masked_labels
    )
    pq.write_table(masked_table, tmp_path / f"{table}.parquet")
    assert (
        query(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        .equals(actual)
    )


@pytest.mark.parametrize(
    "query", [queries.shard_assignment, queries.exact_copies, queries.line_quality]
)
def test_native_operators_run_entirely_in_jvm(spark, realistic, capsys, query):
    query(spark, realistic).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (shuffle_into_shards, "slot"),
        (mark_copies, "kept"),
        (clean_lines, "kept"),
        (
            lambda docs: tokenize(docs, get_tokenizer_path(WORD_TOKENIZER_FILE), 1),
            "token_ids",
        ),
        (
            lambda docs: encode(
                docs, load_vocabulary(get_tokenizer_path(BYTE_RANKS_FILE))
            ),
            "token_ids",
        ),
    ],
)
def test_extra_columns_pass_through_unless_replaced_by_output(frame, operator, added):
    names = CONFLICTING_COLUMNS.split()
    docs = frame(
        EDGE_CASE_ROWS,
        **{name: [name] * len(EDGE_CASE_ROWS) for name in [*names, added.upper()]},
    )
    actual = operator(docs).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        list(row[2 : 2 + len(names)]) == names and added.upper() not in row
        for row in actual
    )


def test_each_pipeline_stage_produces_expected_output(spark, frame, tmp_path):
    passage = generate_text(1, 90)
    original = generate_text(2, 200)
    texts = {
        10: generate_text(10, 20_000),
        11: generate_text(11, 80, "abc").upper(),
        12: generate_text(11, 80, "abc"),
        13: original,
        14: f"{original} One more sentence.",
        15: f"{generate_text(15, 200)}<{passage}",
        16: f"{generate_text(16, 200)}>{passage}",
        17: passage,
    }
    rows = [*EDGE_CASE_ROWS, *texts.items()]
    extra_columns = ["lang", "score", *CONFLICTING_COLUMNS.split()]
    docs = frame(rows, **{name: ["en"] * len(rows) for name in extra_columns})
    docs = docs.withColumn("n_chars", F.length("text"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_stage, input_schema = [], to_ddl(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
        assert to_ddl(docs) == input_schema
    assert ids_by_stage == [
        [-7, 0, 5, 5, 5, 10, 11, 12, 13, 14, 15, 16, 17],
        [-7, 0, 5, 5, 10, 12, 13, 14, 15, 16, 17],
        [-7, 0, 5, 5, 10, 12, 13, 15, 16, 17],
        [-7, 0, 5, 5, 10, 12, 13, 15, 16],
    ]
    for row in docs.where("doc_id >= 10").collect():
        assert (row.text, row.score) == (texts[row.doc_id].removesuffix(passage), "en")
        assert row.n_chars == len(row.text)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert (
        sorted(row.doc_id or 0 for row in packed_df.where("start = 0").collect())
        == ids_by_stage[-1]
    )


def test_checksums_match_output_content(spark, frame, tmp_path):
    rows = [(1, "Hello wörld"), (2, None), (3, "<" + "ab" * 201 + ">")]
    frame(rows).write.parquet(str(tmp_path / "documents.parquet"))

    def run_query(query, *columns: str) -> list[tuple]:
        return query(spark, str(tmp_path)).orderBy("doc_id").select(*columns).collect()

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    text = rows[0][1]
    assert run_query(queries.shard_assignment, "size", "text_crc32")[:2] == [
        (13, zlib.crc32(text.encode())),
        (1, 0),
    ]
    assert run_query(
        queries.bpe_round_trip, "n_tokens", "ids_sha256", "decoded_sha256"
    )[:2] == [
        (4, sha256("15496 266 30570 335"), sha256(text)),
        (0, sha256(""), sha256("")),
    ]
    assert run_query(
        queries.repeated_passages, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        (12, 0, 0, sha256(text)),
        (0, 0, 0, sha256("")),
        (404, 402, 1, sha256("<>")),
    ]
    ids = [
        *Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE)).encode(text).ids,
        1,
    ]
    assert run_query(queries.packed_pieces, "length", "ids_crc32", "offset")[:2] == [
        (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), 0),
        (1, zlib.crc32(b"\x01\0\0\0"), len(ids)),
    ]


def test_repeated_passages_returns_deduplicated_text(spark, frame, tmp_path):
    passage = " ".join(f"word{i}" for i in range(80))
    rows = [(1, f"<{passage}>"), (2, f"({passage})"), (3, "Hello wörld")]
    frame(rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["<>", "()", "Hello wörld"]


def test_repeated_passages_are_measured_in_bytes_not_words(spark, frame, tmp_path):
    many_words = " ".join(f"w{i:03}" for i in range(80))
    one_word = "".join(f"é{i:03}" for i in range(80))
    texts = [f"<{many_words}>", f"({many_words})", f"<{one_word}>", f"({one_word})"]
    frame(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    assert result_df.select("n_bytes", "n_removed", "text").collect() == [
        (401, 0, texts[0]),
        (401, 0, texts[1]),
        (402, 400, "<>"),
        (402, 400, "()"),
    ]
