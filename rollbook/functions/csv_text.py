"""Strict parsing and validation of individual CSV lines and their values.

Spark's CSV parser silently repairs malformed quoting and skips blank lines. Every delivered line
must be accounted for, so these expressions enforce RFC 4180 strictly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
NULL_LITERAL = "NULL"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"

# Required text format for each column type.
_TYPE_PATTERNS = {
    "bigint": r"[0-9]+",
    "int": r"[0-9]+",
    "double": r"[0-9]+(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9:]{5,8}(\.[0-9]+)?)?",
}
_ID_PATTERN = r"[0-9]{1,18}"


def is_well_quoted(line: Column) -> Column:
    """Check that every quote in the line opens a field, closes one, or is escaped by doubling."""
    return ~line.contains('"') | _matches_fully(line, _RECORD_PATTERN)


def split_raw(line: Column) -> Column:
    """Split a correctly quoted line into unquoted fields."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into unquoted, cleaned fields."""
    return transform(split_raw(line), clean_value)


def clean_value(text: Column) -> Column:
    """Trim spaces from the text, returning null if the result is empty or the literal ``NULL``."""
    return when(~trim(text).isin("", NULL_LITERAL), trim(text))


def is_id(text: Column) -> Column:
    """Check that the text is 1 to 18 ASCII digits; false for null."""
    return text.isNotNull() & _matches_fully(text, _ID_PATTERN)


def is_valid_for_type(text: Column, data_type: str) -> Column:
    """Check that the text is null, or matches the type's format and is within its range."""
    if data_type == "string":
        return lit(True)
    return text.isNull() | (
        _matches_fully(text, _TYPE_PATTERNS[data_type])
        & text.try_cast(data_type).isNotNull()
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
