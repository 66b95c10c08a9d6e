"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

# A word is a maximal run of Unicode letters and combining marks, in any script.
WORD_PATTERN = r"[\p{L}\p{M}]+"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def clean_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a free-text label for comparison, returning null if it is empty."""
    return F.lower(trim_to_null(text))


def clean_phone(text: ColumnOrName) -> Column:
    """Strip non-digits from a phone number; return null for placeholders with no nonzero digit."""
    return F.when(
        F.regexp_like(text, F.lit("[1-9]")), F.regexp_replace(text, "[^0-9]", "")
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into an array of lowercase words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
