"""Column expressions for parsing and validating CSV fields.

Spark's CSV reader silently repairs malformed quoting and supports only one null marker. Every line of the exports
must be accounted for, so they are read as text and parsed with these expressions instead.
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
    transform,
    when,
)

# Strings that represent null in the exports.
MISSING_VALUES = ("", "null", "NULL", "NA", "N/A", "NaN", "None")

# Regex for the valid values of each type, narrowest type first.
TYPE_PATTERNS = {
    "bigint": r"\A-?\d{1,18}\z",
    "double": r"\A-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?\z",
    "boolean": r"\A(?i:true|false)\z",
}

# Possessive quantifiers prevent backtracking, so matching takes linear time and long fields can't overflow the stack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
# Matches any complete fields (allowing text after a closing quote), followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)


def split_fields(line: Column, blank_is_null: bool = False) -> Column:
    """Split a record into unquoted fields. Return null if a quoted field is unclosed or has trailing text.

    With ``blank_is_null``, an unquoted empty field becomes null, and only ``""`` is parsed as an empty string.
    """
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    plain_fields, quoted_fields = split(line, ","), regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    if blank_is_null:
        plain_fields, quoted_fields = (
            transform(fields, lambda field: when(field != "", field))
            for fields in (plain_fields, quoted_fields)
        )
    return when(~line.contains('"'), plain_fields).when(
        is_well_formed, transform(quoted_fields, _unquote)
    )


def ends_inside_quotes(line: Column, starts_inside: bool = False) -> Column:
    """Check whether a line ends inside a quoted field. Set ``starts_inside`` if the line continues such a field."""
    if starts_inside:
        return ~line.contains('"') | line.rlike(
            rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})'
        )
    return line.contains('"') & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def present_value(field: Column) -> Column:
    """Return the field, or null if it is one of ``MISSING_VALUES``."""
    return when(~field.isin(*MISSING_VALUES), field)


def fits_type(value: Column, type_name: str) -> Column:
    """Check whether a value can be parsed as the given type. Null is valid for every type."""
    return (
        lit(True)
        if type_name == "string"
        else value.isNull() | value.rlike(TYPE_PATTERNS[type_name])
    )


def fits_wide_type(value: Column, type_name: str) -> Column:
    """Like ``fits_type``, but also accept 19-digit integers that fit in 64 bits."""
    if type_name != "bigint":
        return fits_type(value, type_name)
    return (
        value.isNull()
        | value.rlike(r"\A-?\d+\z") & value.try_cast("bigint").isNotNull()
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
