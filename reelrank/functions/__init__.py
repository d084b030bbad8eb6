"""Column expressions that read the catalogue's text cells."""

from reelrank.functions.text import (
    comma_list,
    digits_int,
    flag,
    missing_to_null,
    preview_cell,
    plain_decimal,
    utc_day,
)
from reelrank.functions.numbers import decimal_number, whole_number

__all__ = [
    "comma_list",
    "decimal_number",
    "digits_int",
    "flag",
    "missing_to_null",
    "plain_decimal",
    "preview_cell",
    "utc_day",
    "whole_number",
]
