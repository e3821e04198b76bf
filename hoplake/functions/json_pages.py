"""Strict parsing of page bodies. A valid page is a single JSON array containing only objects."""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    expr,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from hoplake.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# End-of-body sentinel: an array of objects and nulls, randomized so that input cannot spoof it.
_END_FLAGS = [bool(secrets.randbits(1)) for _ in range(48)]
_END_MARKER = f"[{','.join('{}' if is_object else 'null' for is_object in _END_FLAGS)}]"

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'

# Matches the decimal point of very small, large or high-precision numbers that may be reformatted
# when parsed as doubles. This cheap pre-check lets most pages skip the rewrite.
_REFORMATTED_DECIMAL_PATTERN = r"\.(?=[0-9]++[\s,}])(?:000|(?<=[0-9]{8}\.)|[0-9]{9})"

# Maps a value's first character to its JSON type, after strings are tagged with an "s" prefix.
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _parse_page(body: ColumnOrName, element_type: DataType) -> Column:
    """Parse the body as an array of ``element_type``; null unless the entire body is a valid page.

    ``from_json`` accepts a single object as an array and ignores trailing text. To reject both,
    the body is wrapped in an outer array that must parse to exactly two items: the page followed
    by the end marker.
    """
    wrapped = concat(lit("["), body, lit(f",{_END_MARKER}]"))
    parsed = from_json(
        wrapped, ArrayType(ArrayType(element_type)), _STRICT_JSON_OPTIONS
    )

    def extract_valid_page(items: Column) -> Column:
        page = get(items, 0)
        flags = transform(get(items, 1), lambda item: item.isNotNull())
        has_end_marker = (size(items) == 2) & (
            flags == expr(f"array{tuple(_END_FLAGS)}")
        )
        return when(has_end_marker & forall(page, lambda item: item.isNotNull()), page)

    # Bind the result to a lambda variable so the body is parsed once, not once per reference.
    return transform(array(parsed), extract_valid_page)[0]


def record_count(body: ColumnOrName) -> Column:
    """Count the objects on the page without reading their values; null if malformed."""
    return array_size(_parse_page(body, StructType()))


def parse_page_records(body: ColumnOrName, schema: StructType) -> Column:
    """Parse the page into an array of structs with an all-string ``schema``; null if malformed.

    Keys must match exactly, missing keys yield null, and non-string values become strings.
    """
    return _parse_page(_quote_decimals(as_column(body), schema), schema)


def _quote_decimals(body: Column, schema: StructType) -> Column:
    """Quote decimals to preserve their formatting. Spark would turn 0.0005 into 5.0E-4."""
    keys = "|".join(re.escape(name) for name in schema.names)
    decimal_pattern = rf'("(?:{keys})"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)\.[0-9]++)(?![eE])'
    quoted = regexp_replace(body, decimal_pattern, '$1"$2"')
    return when(body.rlike(_REFORMATTED_DECIMAL_PATTERN), quoted).otherwise(body)


def parse_type_tagged_objects(body: ColumnOrName) -> Column:
    """Parse the page's objects into string maps, prefixing keys and string values with "s".

    A value's first character then identifies its ``json_type``. Duplicate keys are preserved.
    """
    tagged = regexp_replace(body, _STRING_TOKEN, '"s$1')
    return _parse_page(tagged, MapType(StringType(), StringType()))


def json_type(first_char: Column) -> Column:
    """Infer the JSON type of a ``parse_type_tagged_objects`` value from its first character."""
    type_expr = when(first_char.isNull(), "null")
    for character, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(first_char == character, type_name)
    return type_expr.otherwise("number")
