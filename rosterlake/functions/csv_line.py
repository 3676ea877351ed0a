"""Strict validation and parsing of individual CSV extract lines.

Spark's CSV reader is too permissive for pre-load validation: it repairs stray quotes, skips
blank lines and does not enforce length limits. This module compiles the staging schema into
regular expressions instead, so a valid line needs only a single match in the JVM.

Fields may be double-quoted, with embedded quotes escaped by doubling. An empty field is
null, or the empty string if quoted. Integers are ASCII digits with an optional sign and optional
surrounding spaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from rosterlake.schema import STAGING, Field

# Possessive quantifiers and atomic groups keep matching linear on long or malformed lines.
_ANY_FIELD = '(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_MAX_VALUE_BY_TYPE = {"int": 2**31 - 1, "bigint": 2**63 - 1}


def _bounded_int_pattern(max_value: int) -> str:
    """Build a regex matching integers from 0 to `max_value`, allowing leading zeros."""
    digits = str(max_value)
    below_max_patterns = [
        rf"{digits[:pos]}[0-{int(digit) - 1}]\d{{{len(digits) - pos - 1}}}"
        for pos, digit in enumerate(digits)
        if digit != "0"
    ]
    fewer_digits_pattern = rf"\d{{1,{len(digits) - 1}}}+(?!\d)"
    return rf"(?:0(?=\d))*+(?>{'|'.join([fewer_digits_pattern, *below_max_patterns, digits])})"


def _field_type_pattern(field: Field) -> str:
    """Build a regex matching values that are valid for the field's data type."""
    if field.type == "string":
        return _ANY_FIELD
    max_value = _MAX_VALUE_BY_TYPE[field.type]
    int_pattern = f" *+(?:[+]?{_bounded_int_pattern(max_value)}|-{_bounded_int_pattern(max_value + 1)}) *+"
    # Fast path: most values are empty or plain digits too short to overflow.
    fast_path = rf"\d{{0,{len(str(max_value)) - 1}}}+(?![^,])"
    return f'(?>{fast_path}|{int_pattern}|"{int_pattern}")'


def _valid_field_pattern(field: Field) -> str:
    """Build a regex matching values that satisfy the field's data type and maximum length."""
    if field.type != "string":
        return _field_type_pattern(field)
    length_suffix = f"{{0,{field.max_length}}}+ *+"
    return f'(?>"(?:[^"]|""){length_suffix}"|[^",]{length_suffix})'


def _record_pattern(pattern_fn: Callable[[Field], str]) -> str:
    """Build a regex that matches a full staging record and captures its key."""
    field_patterns = [
        f"({pattern_fn(f)})" if f.name == STAGING.key else pattern_fn(f)
        for f in STAGING.fields
    ]
    return rf"\A{','.join(field_patterns)}\z"


# Error reason -> regex a line must match to pass that check, with the most basic check first.
_VALIDATION_PATTERNS = {
    "quote": rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z",
    "field_count": _record_pattern(lambda field: _ANY_FIELD),
    "integer": _record_pattern(_field_type_pattern),
    "length": _record_pattern(_valid_field_pattern),
}


def is_readable(line_col: str) -> Column:
    """Return whether the line is non-null and valid UTF-8."""
    return is_valid_utf8(line_col).eqNullSafe(True)


def extract_valid_key(line_col: str) -> Column:
    """Extract the employee number, returning null if and only if the line is invalid."""
    key = regexp_extract(line_col, _VALIDATION_PATTERNS["length"], 1)
    return when(is_readable(line_col), btrim(key, lit('"')).try_cast("bigint"))


def first_validation_error(line_col: str) -> Column:
    """Return the first validation error for a line where `extract_valid_key` is null."""
    format_errors = [
        when(~col(line_col).rlike(pattern), reason)
        for reason, pattern in _VALIDATION_PATTERNS.items()
    ]
    read_error = when(isnull(line_col), "hidden_name").when(
        ~is_readable(line_col), "encoding"
    )
    return coalesce(read_error, *format_errors, lit("null_key"))


def split_fields(line_col: str) -> Column:
    """Split a valid line into an array of unquoted strings."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).when(field != "", field)

    quote_aware_fields = regexp_extract_all(
        concat(line_col, lit(",")), lit(f"({_ANY_FIELD}),")
    )
    fields = when(col(line_col).contains('"'), quote_aware_fields).otherwise(
        split(line_col, ",")
    )
    return transform(fields, unquote)
