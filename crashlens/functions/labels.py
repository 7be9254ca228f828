"""Column expressions for reading crash labels.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and push down where Spark can push them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare number: optional spaces, an optional sign and digits, optionally a
# point and digits, optional spaces.  Group 1 is the integer part.
BARE_NUMBER_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"

# A valid vehicle identification number: 17 digits or letters other than I, O and Q.
VIN_PATTERN = r"^[A-HJ-NPR-Z0-9]{17}\z"

# The licence types that count as a valid licence.
VALID_LICENCE_TYPES = ["DRIVER LICENSE", "COMMERCIAL DRIVER LIC."]

# Injury labels, from worst to none.
KILLED = "KILLED"
INJURY_LABELS = ["POSSIBLE INJURY", "NON-INCAPACITATING INJURY", "INCAPACITATING INJURY"]
SEVERITY_LABELS = ["KILLED", "INCAPACITATING INJURY", "NON-INCAPACITATING INJURY",
                   "POSSIBLE INJURY", "NOT INJURED"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Read a label as an integer when it is a bare number, else NULL.

    After trimming spaces the text must be an optional sign and digits,
    optionally followed by a point and digits; the value is the integer part.
    Anything else (words, NULL, values beyond the int range) reads as NULL.
    """
    digits = F.regexp_extract(_col(c), BARE_NUMBER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def first_digits_int(c) -> Column:
    """The integer value of the first run of digits in a label, else NULL."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def any_of(conditions) -> Column:
    """OR of several boolean columns; NULL members do not stop others from matching."""
    conds = [F.coalesce(_col(c), F.lit(False)) for c in conditions]
    return reduce(lambda a, b: a | b, conds)


def any_contains(columns, text: str, ignore_case: bool = False) -> Column:
    """True when at least one of ``columns`` contains ``text`` (case-sensitive by default)."""
    if ignore_case:
        return any_of([F.upper(_col(c)).contains(text.upper()) for c in columns])
    return any_of([_col(c).contains(text) for c in columns])


def is_known(c, sentinels=("NA",)) -> Column:
    """True when the value is neither NULL nor one of the sentinel labels."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(sentinels))


def not_in_labels(c, labels) -> Column:
    """True when the value is not NULL and not exactly one of ``labels``."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(labels))


def contains_word(c, word: str) -> Column:
    """True when ``word`` occurs delimited by start, end or a non-letter (case-sensitive)."""
    return _col(c).rlike(rf"(^|[^A-Za-z]){word}([^A-Za-z]|$)")


def clean_label(c) -> Column:
    """Trim leading and trailing spaces and upper-case; inner spaces stay as they are."""
    return F.upper(F.trim(_col(c)))


def clean_vin(c) -> Column:
    """A VIN trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def valid_vin(clean) -> Column:
    """True for a cleaned VIN of 17 allowed characters that are not all the same."""
    clean = _col(clean)
    return clean.rlike(VIN_PATTERN) & ~clean.rlike(r"^(.)\1*$")


def age_band(c) -> Column:
    """The largest multiple of ten not above the age; NULL for a NULL age."""
    c = _col(c)
    return (F.floor(c / 10) * 10).cast("int")


def licensed(c="DRVR_LIC_TYPE_ID") -> Column:
    """True when the licence type is a valid licence."""
    return _col(c).isin(VALID_LICENCE_TYPES)
