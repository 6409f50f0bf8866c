"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitise_text(text), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Hash doc_id and text into a 16-byte row key that tolerates null or duplicate doc_ids."""
    return F.unhex(F.md5(F.concat_ws("", F.col("doc_id"), F.lit(":"), F.col("text"))))


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the text column and recompute n_chars if that column exists."""
    documents = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length(sanitise_text()).cast("long"))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
