"""Words of a text as Spark columns, alike on every platform and locale."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
NOT_WORDY = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_of(column: str) -> Column:
    """The text, empty for NULL."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The runs of characters between white space."""
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def alphanumeric_words(text: Column) -> Column:
    """Runs of 0-9, a-z and everything beyond ASCII; upper-case A-Z separates, so lower it first."""
    return F.array_remove(F.split(text, NOT_WORDY), "")
