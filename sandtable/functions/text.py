"""Whitespace handling and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, to_column

WHITESPACE = " \t\n\x0b\x0c\r"
INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.when(to_column(text) != "", to_column(text))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal number as a double, or return null. A cast accepts ``NaN`` and ``1d``."""
    return F.when(
        full_match(text, rf"\s*{NUMBER_PATTERN}\s*"), to_column(text).try_cast("double")
    )
