"""Text column expressions, and aliasing to keep input and intermediate columns from colliding."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def has_word(text: Column) -> Column:
    return F.coalesce(text.rlike(WORD_PATTERN), F.lit(False))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster built-in `lower` for pure ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that Catalyst cannot inline into downstream lambdas and filters.

    An array expression inlined into a lambda would be re-evaluated for each of its elements.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


class AliasedDocuments:
    """Exposes documents as `rows`, with internal aliases for all columns but `doc_id` and `text`."""

    def __init__(self, docs: DataFrame) -> None:
        self._names = {
            name if name.lower() in ("doc_id", "text") else f"_carried_{index}": name
            for index, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._names)

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the original column names and append `added_columns`.

        An added column replaces an original column of the same name.
        """
        original_columns = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_columns
        ]
        return df.select(*original_columns, *added_columns)
