"""Strict parsing of JSON text containing a single object or an array of objects.

`from_json` alone is too permissive: it ignores text after the first value, coerces numbers to
strings and returns partial results for malformed documents. This module wraps the text in an array
ending in a sentinel, which the parser only reaches if everything before it is well formed. The
sentinel's name is random, so the input cannot spoof it. Documents that clearly match the schema are
parsed once. The few others are reparsed level by level, keeping each key's last raw value before
casting it.

The expression has several nodes per field, so it is built as a SQL string, which takes one JVM call
instead of hundreds.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_like
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.sql_text import quoted, string_literal, type_name

JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Matches the contents of a JSON string, without the enclosing quotes.
JSON_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

_UNLIMITED = 2**31 - 1
_FROM_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'flawed',
    'maxNestingDepth', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}', 'maxStringLen', '{_UNLIMITED}'
)"""
_END_MARKER = f"end_{secrets.token_hex(12)}"
_LIST_START = string_literal(rf"\A{JSON_WHITESPACE_PATTERN}\[")
_NON_STRING_VALUE = string_literal(r'\A([-0-9{\[]|(true|false|"-?Infinity")\z)')
# Raw values lose their quotes, so strings get this prefix to distinguish them from other types.
_STRING_TAG = "s"
_STRING = string_literal(f'"({JSON_STRING_BODY_PATTERN}"?)')
_INTEGER_BITS = {IntegerType(): 32, LongType(): 64}


def is_empty_document(column: str) -> Column:
    """Check whether `column` is null, blank, JSON null, an empty object or an empty array."""
    empty_pattern = rf"\A{JSON_WHITESPACE_PATTERN}(null|\{{{JSON_WHITESPACE_PATTERN}\}}|\[{JSON_WHITESPACE_PATTERN}\])?{JSON_WHITESPACE_PATTERN}\z"
    return coalesce(regexp_like(quoted(column), lit(empty_pattern)), lit(True))


def parse_objects(column: str, schema: StructType, saturate: bool = False) -> Column:
    """Parse the JSON in `column` into an array of `schema` structs.

    Returns null unless the text is a valid JSON object or an array containing only objects.
    A field that is missing, of the wrong JSON type or out of range becomes null without affecting
    the others. For duplicate keys, the last value is used. With `saturate`, out-of-range integers
    are clamped to the bounds of their type.
    """
    text = quoted(column)
    is_array = f"(NOT startswith({text}, '{{') AND {text} RLIKE {_LIST_START})"
    arrays = f"parsed.{_END_MARKER}"
    items = f"get({arrays}, 0)"
    is_valid = f"""parsed.flawed IS NULL
        AND size({arrays}) = 2 AND get(get({arrays}, 1), 0).{_END_MARKER}
        AND (size({items}) = 1 OR {is_array}) AND forall({items}, item -> item IS NOT NULL)"""

    def parse_and_bind(source: str, item_schema: StructType, expression: str) -> str:
        envelope = f"""concat(
            '{{"{_END_MARKER}":[', IF({is_array}, '', '['),
            {source},
            IF({is_array}, '', ']'), ',[{{"{_END_MARKER}":true}}]]}}'
        )"""
        item_ddl = type_name(
            StructType([*item_schema, StructField(_END_MARKER, BooleanType())])
        )
        envelope_ddl = f"{_END_MARKER} ARRAY<ARRAY<{item_ddl}>>, flawed STRING"
        return _bind_once(_from_json(envelope, envelope_ddl), "parsed", expression)

    def transform_items(expression: str) -> str:
        return f"IF({is_valid}, transform({items}, item -> {expression}), NULL)"

    parsed_fields = ", ".join(
        f"item.{quoted(name)} AS {quoted(name)}" for name in schema.names
    )
    maybe_coerced = f"exists({items}, item -> {_may_be_coerced('item', schema)})"
    tagged_text = f"""regexp_replace({text}, {_STRING}, '"{_STRING_TAG}$1')"""
    result_sql = f"""IF(
        parsed.flawed IS NULL AND {maybe_coerced} IS NOT TRUE,
        {transform_items(f"struct({parsed_fields})")},
        {parse_and_bind(tagged_text, _build_raw_schema(schema), transform_items(_cast_fields("item", schema, saturate)))}
    )"""
    return expr(parse_and_bind(text, schema, result_sql))


def _from_json(text: str, schema_ddl: str) -> str:
    return f"from_json({text}, {string_literal(schema_ddl)}, {_FROM_JSON_OPTIONS})"


def _bind_once(value: str, name: str, expression: str) -> str:
    """Bind `value` to a SQL lambda variable in `expression`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _may_be_coerced(value: str, data_type: DataType) -> str:
    """Build SQL that checks whether `from_json` may have silently coerced any part of `value`."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _may_be_coerced(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({value}, element -> {_may_be_coerced('element', data_type.elementType)})"
    if isinstance(data_type, StringType):
        return f"{value} RLIKE {_NON_STRING_VALUE}"
    if isinstance(data_type, DoubleType):
        return f"abs({value}) = double('inf')"
    return "false"


def _build_raw_schema(schema: StructType) -> StructType:
    """Build an all-string schema for tagged JSON, prefixing each field name with the tag."""
    return StructType(
        [StructField(_STRING_TAG + name, StringType()) for name in schema.names]
    )


def _cast_fields(raw: str, schema: StructType, saturate: bool) -> str:
    fields = (
        _cast_value(
            f"{raw}.{quoted(_STRING_TAG + field.name)}", field.dataType, saturate
        )
        + f" AS {quoted(field.name)}"
        for field in schema
    )
    return f"struct({', '.join(fields)})"


def _cast_value(raw: str, data_type: DataType, saturate: bool) -> str:
    """Build SQL that casts a tagged raw value to `data_type`, with null for incompatible values."""
    if isinstance(data_type, StructType):
        members = _from_json(raw, type_name(_build_raw_schema(data_type)))
        value = _bind_once(
            members, "members", _cast_fields("members", data_type, saturate)
        )
        return f"IF(startswith({raw}, '{{'), {value}, NULL)"
    if isinstance(data_type, ArrayType):
        element = _cast_value("element", data_type.elementType, saturate)
        value = f"transform({_from_json(raw, 'ARRAY<STRING>')}, element -> {element})"
        return f"IF(startswith({raw}, '['), {value}, NULL)"
    if isinstance(data_type, StringType):
        return f"IF(startswith({raw}, '{_STRING_TAG}'), substring({raw}, 2), NULL)"
    value = f"try_cast({raw} AS {type_name(data_type)})"
    if isinstance(data_type, DoubleType):
        # JSON has no infinity, so an infinite result means the number overflowed a double.
        return f"IF(abs({value}) < double('inf'), {value}, NULL)"
    if saturate and data_type in _INTEGER_BITS:
        limit = 2 ** (_INTEGER_BITS[data_type] - 1)
        return f"""coalesce({value}, CASE
            WHEN {raw} RLIKE '^[0-9]+$' THEN {limit - 1} WHEN {raw} RLIKE '^-[0-9]+$' THEN {-limit}
        END)"""
    return value
