"""Document quality scores learned from pairwise preferences, thresholded at a corpus quantile."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.kernels.preferences import QualityModel
from quotemill.llm.sampling import SampleLimits, sample_by_labels
from quotemill.llm.workspace import keep

THRESHOLD = 0.3

# The approximate quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = SampleLimits(),
    pairs_per_doc: int = 16,
) -> QualityModel:
    """Train a ranking model with logistic loss on the feature differences of preference pairs.

    `labels_df` has `doc_id` and a numeric `label` (higher is better); null labels are ignored. In a
    sample capped by `limits`, each document is paired with `pairs_per_doc` random documents, and
    pairs with equal labels are dropped. If no pairs remain, every text gets strength 0.
    """
    examples = sample_by_labels(docs, labels_df, limits)
    labels = np.array(examples.labels, float)
    left = np.repeat(np.arange(len(labels)), pairs_per_doc)
    right = np.random.default_rng(0).permutation(left)
    left_preferred = labels[left] > labels[right]
    labels_differ = labels[left] != labels[right]
    chosen, rejected = np.where(left_preferred, [left, right], [right, left])[
        :, labels_differ
    ]
    return QualityModel.fit(examples.texts, chosen, rejected)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `strength`, the log-odds that the full text is preferred over a borderline text.

    Null texts are treated as empty.
    """

    @F.arrow_udf("double")
    def predict_strength(texts: pa.Array) -> pa.Array:
        return pa.array([model.strength(text.as_py()) for text in texts], pa.float64())

    return docs.withColumn("strength", predict_strength("text"))


def threshold_by_quantile(
    scored_df: DataFrame,
    reject_share: float | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a 0-1 `score` that equals `threshold` at the `reject_share` quantile of `strength`.

    `predicted` is 1 at or above that cutoff. `reject_share` defaults to the fraction of rows the
    model expects to rank below a borderline text. `scored_df` is materialized once, so first drop
    any columns that are not needed downstream.
    """
    scored_df = keep(scored_df)
    if reject_share is None:
        reject_share = (
            scored_df.agg(F.avg(_sigmoid(-F.col("strength")))).first()[0] or 0.0
        )
    quantile = F.percentile_approx("strength", reject_share, _QUANTILE_ACCURACY)
    cutoff = scored_df.agg(quantile).first()[0] or 0.0

    meets_cutoff = F.col("strength") >= cutoff
    score = _sigmoid(F.col("strength") - cutoff + math.log(threshold / (1 - threshold)))
    # Clamp so that floating-point rounding cannot put a score on the wrong side of the threshold.
    score = F.when(meets_cutoff, F.greatest(score, F.lit(threshold))).otherwise(
        F.least(score, F.lit(math.nextafter(threshold, 0)))
    )
    return scored_df.withColumns(
        {"score": score, "predicted": meets_cutoff.cast("int")}
    )


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))
