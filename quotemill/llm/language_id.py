"""Hierarchical language identification: predict the family, then the language within it.

Closely related languages are distinguished by one-vs-one classifiers. Each is trained on only two
languages, so its weights focus on the features that separate them.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columns import AliasedDocuments, with_non_inlined_columns
from quotemill.llm.kernels.languages import UNDETERMINED, LanguageModel
from quotemill.llm.sampling import SampleLimits, sample_examples
from quotemill.llm.sharing import broadcast_with_code

# Families of closely related languages, by ISO 639-1 code.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    limits: SampleLimits = SampleLimits(),
) -> LanguageModel:
    """Train on a sample, capped by `limits`, of rows with a `lang` and a letter in their `text`.

    A language not listed in `families` is treated as its own family.
    """
    df = labelled_df.select("doc_id", "text", F.col("lang").alias("label"))
    examples = sample_examples(df, limits)
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    return LanguageModel.fit(examples.texts, examples.labels, family_by_lang)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, classifying each full text independently.

    Null texts and texts without letters get `und` and 0, as do all texts if the model is untrained.
    """
    model_bc = broadcast_with_code(docs.sparkSession, model)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.identify(text.as_py()) for text in texts], result_type
        )

    aliased = AliasedDocuments(docs)
    df = with_non_inlined_columns(aliased.rows, verdict=identify("text")).select(
        "*", "verdict.*"
    )
    return aliased.restore(df, "lang_pred", "score")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least `min_score`."""
    aliased = AliasedDocuments(docs)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return aliased.restore(identify_language(aliased.rows, model).filter(is_identified))
