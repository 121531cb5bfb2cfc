"""Count the leaf fields of JSON documents with an unknown schema.

Before the shuffle, each document is validated and reduced to its shape: the same text with string
values emptied and numbers replaced by 0. Spark counts the shapes, which have low cardinality.
Traversing arbitrarily nested objects requires a stack, which Spark expressions lack, so a small
Python UDF traverses each distinct shape.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline, regexp_replace
from pyspark.sql.types import BooleanType, StructType

from skyledger.functions.json_objects import (
    JSON_STRING_BODY_PATTERN,
    JSON_WHITESPACE_PATTERN,
    is_empty_document,
    parse_objects,
)
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_STRING = f'"{JSON_STRING_BODY_PATTERN}"'
# Each pattern consumes all text up to its next value, so a match never starts inside a string.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}{JSON_WHITESPACE_PATTERN}:)*+){_STRING}'
_UP_TO_NUMBER = rf'\G((?:[^-0-9"]++|{_STRING})*+)[-0-9][-+.eE0-9]*+'
_TOKEN = re.compile(rf"{_STRING}|[][{{}}0]|true|false|null")
_TYPE_BY_START = {
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# The only field never occurs in the data, so parsing with this schema just validates the JSON.
_PLACEHOLDER_SCHEMA = StructType().add("no such field", BooleanType())


def count_leaves(
    df: DataFrame, json_col: str, key: str, group: str, seen_at: str
) -> DataFrame:
    """Return the `objects` count and `first_seen` time per `group`, leaf `path` and `json_type`.

    Only non-empty JSON objects and arrays containing only objects are counted. Duplicate documents
    with the same `key` count once. Paths are dot-separated, to any depth, and nested arrays are
    treated as leaves. The types are array, boolean, number, string and null.

    One object can contain the same path twice (`{"a.b": 1, "a": {"b": 2}}`), so three totals are
    also returned: type `any` counts objects that have the path, type `non_null` counts those where
    it is non-null, and type `object`, with a null path, counts all objects.
    """

    @arrow_udf("ARRAY<STRUCT<path: STRING, json_type: STRING, objects: BIGINT>>")
    def count_path_types_udf(shapes: pa.Array) -> pa.Array:
        row_type = pa.struct(
            {"path": pa.string(), "json_type": pa.string(), "objects": pa.int64()}
        )
        return pa.array(
            [_count_path_types(shape.as_py()) for shape in shapes], pa.list_(row_type)
        )

    return (
        df.filter(
            ~is_empty_document(json_col)
            & parse_objects(json_col, _PLACEHOLDER_SCHEMA).isNotNull()
        )
        .select(key, group, seen_at, _mask_json_values(json_col).alias("shape"))
        .distinct()
        .groupBy(group, "shape")
        .agg(F.count("*").alias("documents"), F.min(seen_at).alias("first_seen"))
        .select(group, "documents", "first_seen", inline(count_path_types_udf("shape")))
        .groupBy(group, "path", "json_type")
        .agg(
            expr("sum(documents * objects) AS objects"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def _mask_json_values(json_col: str) -> Column:
    strings_masked = regexp_replace(json_col, _UP_TO_STRING_VALUE, '$1""')
    return regexp_replace(strings_masked, _UP_TO_NUMBER, r"$1\0")


def _count_path_types(shape: str) -> list[tuple[str | None, str, int]]:
    document = _parse_shape(shape)
    objects = document if isinstance(document, list) else [document]
    counts = Counter(
        path_type for obj in objects for path_type in _collect_path_types(obj)
    )
    return [(*path_type, count) for path_type, count in counts.items()]


def _parse_shape(shape: str) -> dict | list:
    """Parse a valid shape into dicts and lists of type names, avoiding `json`'s recursion limit."""
    stack, key = [[]], None
    for token in _TOKEN.findall(shape):
        parent = stack[-1]
        if token in "]}":
            stack.pop()
        elif isinstance(parent, dict) and key is None:
            key = json.loads(token)
        else:
            value = (
                {} if token == "{" else [] if token == "[" else _TYPE_BY_START[token[0]]
            )
            if key is None:
                parent.append(value)
            else:
                parent[key], key = value, None
            if token in "[{":
                stack.append(value)
    return stack[0][0]


def _iter_leaves(obj: dict) -> Iterator[tuple[str, str]]:
    stack = [("", obj)]
    while stack:
        prefix, members = stack.pop()
        for key, value in members.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))
            else:
                yield prefix + key, "array" if isinstance(value, list) else value


def _collect_path_types(obj: dict) -> set[tuple[str | None, str]]:
    path_types = {(None, "object")}
    for path, json_type in _iter_leaves(obj):
        # JSON can contain unpaired surrogates, which UTF-8 cannot encode.
        path = path.encode("utf-8", "replace").decode("utf-8")
        path_types |= {(path, json_type), (path, "any")}
        if json_type != "null":
            path_types.add((path, "non_null"))
    return path_types
