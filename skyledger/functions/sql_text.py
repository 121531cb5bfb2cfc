"""Helpers for safely rendering identifiers, literals and types in Spark SQL."""

from collections.abc import Collection
from datetime import date

from pyspark.sql.types import ArrayType, DataType, StructType


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that dots are not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Collection[date | int]) -> str:
    """Build a SQL IN predicate for dates or integers, or `false` if `values` is empty."""
    literals = (
        f"DATE '{v}'" if isinstance(v, date) else str(v) for v in sorted(values)
    )
    return f"{quoted(column)} IN ({', '.join(literals)})" if values else "false"


def type_name(data_type: DataType) -> str:
    """Return the DDL for a data type, with quoted field names and without NOT NULL."""
    if isinstance(data_type, StructType):
        return f"STRUCT<{schema_to_ddl(data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{type_name(data_type.elementType)}>"
    return data_type.simpleString()


def schema_to_ddl(schema: StructType) -> str:
    """Render a schema as a `name TYPE, ...` DDL string."""
    return ", ".join(
        f"{quoted(field.name)} {type_name(field.dataType)}" for field in schema
    )
