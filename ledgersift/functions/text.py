"""Parsing and normalization of user-entered text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, translate

_SPACE = r"\p{IsWhite_Space}"
# The lookbehind ensures each whitespace run is tried only once, keeping matching linear on long pasted text.
_PADDING = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"

_VISIBLE_ASCII = string.digits + string.ascii_letters + string.punctuation
_FULL_WIDTH = "".join(
    chr(ord(char) - ord("0") + ord("\N{FULLWIDTH DIGIT ZERO}"))
    for char in _VISIBLE_ASCII
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs, line breaks and no-break spaces."""
    return regexp_replace(text, _PADDING, "")


def parse_integer(text: Column | str) -> Column:
    """Trim and parse an optionally signed integer of up to 18 digits. Return null if invalid."""
    return regexp_extract(strip(text), r"\A[+-]?[0-9]{1,18}\z", 0).try_cast("long")


def normalize_account_name(account: Column | str) -> Column:
    """Normalize an account name: trim it, convert full-width characters to ASCII and uppercase ASCII letters."""
    return translate(
        strip(account), _VISIBLE_ASCII + _FULL_WIDTH, _VISIBLE_ASCII.upper() * 2
    )
