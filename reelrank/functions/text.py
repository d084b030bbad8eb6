"""Typing and formatting of catalogue text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalogue's marker for a missing value: the two characters backslash, N.
MISSING_MARKER = "\\N"
DIGITS_PATTERN = r"^[0-9]+\z"


def _column(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def missing_to_null(value) -> Column:
    """Null for an empty cell or the missing marker, else the text unchanged."""
    cell = _column(value)
    return F.when((cell == "") | (cell == MISSING_MARKER), F.lit(None).cast("string")).otherwise(cell)


def digits_int(value) -> Column:
    """Integer when the trimmed text is digits only and fits 32 bits, else null."""
    trimmed = F.trim(_column(value))
    return F.when(trimmed.rlike(DIGITS_PATTERN), trimmed.try_cast("int"))


def flag(value) -> Column:
    """``'1'`` is true, ``'0'`` is false, anything else null."""
    cell = _column(value)
    return F.when(cell == "1", F.lit(True)).when(cell == "0", F.lit(False))


def comma_list(value) -> Column:
    """The text split on commas, in stored order; null stays null."""
    return F.split(_column(value), ",", -1)


def plain_decimal(value) -> Column:
    """A double as plain decimal text without an exponent.

    Java's ``%f`` formatting keeps the shortest digits that identify the
    double and pads with zeros, so the text reads back to the same double;
    the padding zeros are then removed.
    """
    number = _column(value)
    fixed = F.format_string("%.340f", number)
    trimmed = F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1")
    return F.when(number.isNotNull(), F.regexp_replace(trimmed, r"\.$", ".0"))


def preview_cell(value, width: int = 20) -> Column:
    """A cell as the console preview shows it: ``NULL`` for null, and text
    longer than ``width`` characters cut to ``width - 3`` followed by ``...``."""
    text = F.coalesce(_column(value).cast("string"), F.lit("NULL"))
    if width < 4:
        return F.substring(text, 1, width)
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)


MICROS_PER_DAY = 86_400_000_000


def utc_day(value) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    ``to_date`` would use the session's zone; counting whole days since the
    epoch from the instant does not.
    """
    days = F.floor(F.unix_micros(_column(value)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
