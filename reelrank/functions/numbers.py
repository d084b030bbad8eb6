"""Reading numbers from catalogue text.

The catalogue stores numbers as text, and some cells are malformed
(``1,204``, ``500.5``, ``9e3``, ``NaN``, ``7,3``). These rules accept only
plain decimal notation after trimming spaces, so every engine reads a cell
the same way and bad text becomes null instead of a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits: a whole number such as a vote count.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits, and optionally a point and more digits: a rating.
DECIMAL_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _column(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def whole_number(value) -> Column:
    """Text to bigint: trimmed sign-and-digits that fit 64 bits, else null."""
    trimmed = F.trim(_column(value))
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast("bigint"))


def decimal_number(value) -> Column:
    """Text to double: trimmed sign, digits and optional fraction, else null."""
    trimmed = F.trim(_column(value))
    return F.when(trimmed.rlike(DECIMAL_NUMBER_PATTERN), trimmed.try_cast("double"))
