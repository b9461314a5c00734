"""Strict, typed parsing of JSON responses.

`from_json` alone is too permissive for feeds that can be malformed in many ways: it ignores content
after the first value, accepts single quotes and NaN, and coerces any value into a string field.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, MapType, StructType

from kerbflow.functions import ColumnOrName, as_column
from kerbflow.functions.values import let
from kerbflow.schemas import DOUBLE, BOOLEAN, TEXT, columns

# Marker type for `read_reply`: an integer of any size, clamped to the range of a long.
ANY_INTEGER = DecimalType(38)
# Marker type for `read_reply`: an object read as its keys and the JSON types of their values.
KEY_TYPES = MapType(TEXT, TEXT)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "upset",
}
# The sentinel key is random so that a response body cannot spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PREFIX = "~"


def parse_reply(body: ColumnOrName, schema: StructType) -> Column:
    """Parse `body` into a `schema` struct in one pass; null unless it is exactly one JSON object.

    The body is wrapped in a two-element array, followed by a sentinel. The sentinel is parsed as
    the second element only if the body is not truncated and has no trailing content. The parser
    recovers from both type mismatches and some syntax errors, so a body flagged as corrupt is
    parsed again with an empty schema to check its syntax alone.

    Some valid bodies cannot be parsed this way, such as those with mixed-type arrays. The result,
    or that array, is then null; fall back to `read_reply` in those cases.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), as_column(body), lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def parse_wrapped(body_schema: StructType) -> Column:
        array_type = ArrayType(columns(body_schema, **{_SENTINEL: BOOLEAN}))
        return from_json(
            wrapped, columns(**{_SENTINEL: array_type}, upset=TEXT), _JSON_OPTIONS
        )

    def extract_valid_body(result: Column) -> Column:
        is_well_formed = (
            result["upset"].isNull() | parse_wrapped(columns())["upset"].isNull()
        )
        return when(
            get(result[_SENTINEL], 1)[_SENTINEL] & is_well_formed,
            get(result[_SENTINEL], 0),
        )

    return let(parse_wrapped(schema), extract_valid_body)


def read_reply(body: ColumnOrName, schema: StructType) -> Column:
    """Parse `body` like `parse_reply`; a few times slower, but correct for every body.

    Missing or mistyped values become null at any depth, and duplicate keys keep their last value.
    Every JSON string is prefixed first, so all values can be read as strings without losing their
    original JSON type.
    """
    prefixed_body = regexp_replace(
        body, f'"({_STRING_CONTENT_PATTERN})"', f'"{_STRING_PREFIX}$1"'
    )
    return let(
        parse_reply(prefixed_body, _to_string_schema(schema)),
        lambda parsed: _cast_fields(parsed, schema),
    )


def quote_numbers(body: ColumnOrName) -> Column:
    """Quote the numbers in a well-formed JSON body so that parsing preserves their formatting."""
    skip_pattern = f'(?:"{_STRING_CONTENT_PATTERN}"|[^"0-9-]++)*+'
    return regexp_replace(body, rf"\G({skip_pattern})([0-9.eE+-]++)", '$1"$2"')


def _to_string_schema(schema: StructType) -> StructType:
    return columns(**{_STRING_PREFIX + name: TEXT for name in schema.names})


def _cast_fields(raw_struct: Column, schema: StructType) -> Column:
    fields = (
        _typed(raw_struct[_STRING_PREFIX + field.name], field.dataType).alias(
            field.name
        )
        for field in schema
    )
    return when(raw_struct.isNotNull(), struct(*fields))


def _typed(text: Column, data_type: DataType) -> Column:
    """Convert JSON `text` with prefixed strings to `data_type`, or null on a type mismatch."""
    if isinstance(data_type, StructType):
        raw_struct = when(
            text.startswith("{"), from_json(text, _to_string_schema(data_type))
        )
        return let(raw_struct, lambda parsed: _cast_fields(parsed, data_type))
    if isinstance(data_type, ArrayType):
        elements = when(text.startswith("["), from_json(text, ArrayType(TEXT)))
        return transform(
            elements, lambda element: _typed(element, data_type.elementType)
        )
    if data_type == KEY_TYPES:
        members = map_entries(when(text.startswith("{"), from_json(text, data_type)))
        return transform(members, _key_and_type)
    if data_type == TEXT:
        return when(text.startswith(_STRING_PREFIX), substr(text, lit(2)))
    if data_type == BOOLEAN:
        return when(text.isin("true", "false"), text == "true")
    if data_type == ANY_INTEGER:
        long_bound = when(text.startswith("-"), -(2**63)).otherwise(2**63 - 1)
        return when(
            text.rlike(r"\A-?\d+\z"), coalesce(text.try_cast("long"), long_bound)
        )
    is_number = text.rlike(r"\A-?\d" if data_type == DOUBLE else r"\A-?\d+\z")
    return when(is_number, text.try_cast(data_type.simpleString()))


def _key_and_type(member: Column) -> Column:
    first_char = left(member["value"], lit(1))
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_PREFIX, "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return struct(
        _typed(member["key"], TEXT).alias("field"), json_type.alias("json_type")
    )
