"""Word tokenization using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters, digits and combining marks. Length is capped so that text without spaces still yields many tokens.
_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]{1,32}"


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, dropping punctuation and whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
