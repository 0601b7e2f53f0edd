"""Strict parsing of a single CSV record.

Spark's CSV reader repairs malformed quoting and cannot distinguish quoted from unquoted null markers.
Both matter when validating a supplier's file, so fields are extracted with a regex instead.
"""

from skyherald.functions.literals import text

# Possessive quantifiers keep matching linear and avoid recursion on very long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    return f"regexp_extract_all(concat({line}, ','), {text(_FIELD_PATTERN)}, 1)"


def is_well_formed(line: str, fields: str, expected_count: int) -> str:
    """Check that `split_raw_fields` found exactly `expected_count` fields and consumed the whole line."""
    return f"(size({fields}) = {expected_count} AND concat_ws(',', {fields}) = {line})"


def unquote_field(raw_field: str, null_marker: str) -> str:
    """Unquote and unescape a raw field, returning null for the unquoted null marker."""
    return f"""CASE
        WHEN {raw_field} = {text(null_marker)} THEN NULL
        WHEN startswith({raw_field}, '"') THEN replace(substring({raw_field}, 2, length({raw_field}) - 2), '""', '"')
        ELSE {raw_field} END"""


def parse_strict_number(value: str, sql_type: str) -> str:
    """Cast a string to int, bigint or finite double, returning null unless it is a plain number of that type."""
    cast_expr = f"try_cast(trim({value}) AS {sql_type})"
    if sql_type == "double":
        is_valid = f"{value} RLIKE {text(_DECIMAL_PATTERN)} AND abs({cast_expr}) < double('inf')"
    else:
        is_valid = f"{value} RLIKE {text(_INTEGER_PATTERN)}"
    return f"IF({is_valid}, {cast_expr}, NULL)"
