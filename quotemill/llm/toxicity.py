"""Toxicity scoring with a string-kernel model that also detects insults with gaps or insertions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import AliasedDocuments, with_non_inlined_columns
from quotemill.llm.kernels.insults import ToxicityModel
from quotemill.llm.kernels.words import iter_text_batches
from quotemill.llm.sampling import SampleLimits, sample_by_labels
from quotemill.llm.sharing import broadcast_with_code

THRESHOLD = 0.3


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    num_landmarks: int = 256,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of labelled sentences or documents, capped by `limits`.

    `labels` has `doc_id` and `label` (1 for toxic, 0 for clean); nulls are ignored. With no toxic
    examples, nothing is classified as toxic. Scoring time is proportional to `num_landmarks`.
    """
    examples = sample_by_labels(docs, labels, limits)
    return ToxicityModel.fit(examples.texts, examples.labels, num_landmarks)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1, based on all of a text's sentences, and the `predicted` label.

    Rows are scored independently. Null texts and texts with no words score 0.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.scores(batch)
                    for batch in iter_text_batches(texts)
                ]
            )
        )

    aliased_docs = AliasedDocuments(docs)
    scored_df = with_non_inlined_columns(aliased_docs.rows, score=score_udf("text"))
    predicted = (F.col("score") >= threshold).cast("int")
    return aliased_docs.restore(
        scored_df.withColumn("predicted", predicted), "score", "predicted"
    )
