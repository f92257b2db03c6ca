"""Column expressions for strict CSV parsing.

Spark's CSV source silently repairs malformed quoting and applies one header to all files. Ledger ingestion must
detect malformed lines and respect each file's own header, so it parses lines with these expressions instead.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from ledgersift.functions.text import strip

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Missing-value markers written by spreadsheets and data tools.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FIELD_CONTENT = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# A cast alone would also accept "inf", "12d" and "0x1p3". Restricting the characters limits it to decimals.
_NUMBER_CHARACTERS = r"\A[0123456789.eE +-]*\z"
_PLAIN_INTEGER = r"\A[+-]?+[0-9]++\z"
_LONG_OVERFLOW_THRESHOLD = 1e19


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or only spaces and tabs. The comparison short-circuits the trim for most lines."""
    return (line < "!") & (btrim(line, lit(" \t")) == "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted field values. Return null if the line violates RFC 4180 quoting.

    A line never contains a newline, so it is a safe delimiter once the quotes are removed.
    """
    newline_delimited = regexp_replace(
        concat(lit(","), line), f",{_FIELD_CONTENT}", "\n$1$2"
    )
    unquoted_fields = split(
        replace(substr(newline_delimited, lit(2)), lit('""'), lit('"')), "\n"
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), unquoted_fields
    )


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return when(~text.isin(*NULL_MARKERS), text)


def header_names(line: Column) -> Column:
    """Parse a header into trimmed, lowercase column names. Malformed quotes are ignored."""
    line = regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")
    fields = coalesce(split_fields(line), split(replace(line, lit('"')), ","))
    return transform(fields, lambda field: _lower(strip(field)))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse an ASCII decimal, or return null. Integers must be whole and in range; doubles may overflow."""
    if isinstance(data_type, DoubleType):
        return when(text.rlike(_NUMBER_CHARACTERS), text.try_cast(data_type))
    # Lambdas are excluded from whole-stage codegen, so this large, rarely used fallback does not slow the common path.
    integral_value = transform(array(text), _parse_integral_value)[0]
    return when(text.rlike(_PLAIN_INTEGER), text.try_cast(data_type)).when(
        text.rlike(_NUMBER_CHARACTERS), integral_value.try_cast(data_type)
    )


def _lower(name: Column) -> Column:
    """Lowercase a name. ASCII names bypass Spark's ``lower``, which takes seconds to load its Unicode tables."""
    ascii_lower = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(name) == octet_length(name), ascii_lower).otherwise(lower(name))


def _parse_integral_value(number: Column) -> Column:
    """Parse text like ``25.0`` or ``2.5E+1``, checking that it is integral from its digits rather than by rounding."""
    digits = regexp_replace(number, r"[eE].*|[^0-9]", "")
    significant_digits = rtrim(digits, lit("0"))
    scale = length(regexp_extract(number, r"\.([0-9]*)", 1))
    exponent = coalesce(
        regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1).try_cast("double"), lit(0)
    )
    is_integral = exponent + length(digits) - length(significant_digits) >= scale
    in_range = F.abs(number.try_cast("double")) < _LONG_OVERFLOW_THRESHOLD
    return when(
        in_range,
        when(significant_digits == "", 0).when(
            is_integral, number.try_cast("decimal(38,0)")
        ),
    )
