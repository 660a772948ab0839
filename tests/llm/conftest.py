"""Small corpora for testing the corpus operators. All texts are synthetic."""

import random
from collections.abc import Callable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, "A row without an id, but with words enough."),
    (None, None),
    (5, "The same row twice over, id and all."),
    (5, "The same row twice over, id and all."),
    (5, "The same id on another text."),
    (-7, "É İ ΟΔΟΣ ǅ 漢字 🙂 no break wide space nul\x00 \x1c \x85 é <|endoftext|>"),
    (2**62, "12345 ... !!!"),
]


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = ("ka", "lo", "mi", "né", "su")
) -> str:
    """Generate synthetic sentences with `n_words` words in total."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    parts = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    )
    return "".join(parts).rstrip(" ,.\n") + "."


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that takes (doc_id, text) rows and extra columns as lists."""

    def make_df(rows: Sequence[tuple], **extra_columns: list) -> DataFrame:
        columns = {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
        return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)

    return make_df
