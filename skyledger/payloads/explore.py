"""Preview and profile raw API payloads without assuming that they match the declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, expr, lit, try_element_at
from pyspark.sql.types import DataType, NumericType, StructType

from skyledger.functions.clock import utc_date
from skyledger.operators.json_leaves import count_leaves
from skyledger.operators.reshape import flatten, leaf_fields
from skyledger.schema import PAYLOAD_SCHEMA
from skyledger.workspace import checkpoint

_IS_VALUE_TYPE = "json_type IN ('array', 'boolean', 'number', 'string')"


def preview(payloads: DataFrame, num_rows: int = 5, separator: str = ".") -> DataFrame:
    """Return the first `num_rows` payloads in arrival order, flattened."""
    return flatten(payloads.orderBy("seq").limit(num_rows), separator)


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return each observed leaf path with its JSON types and its presence and non-null counts."""
    leaf_counts = checkpoint(_count_daily_leaves(responses))
    total_payloads = (
        leaf_counts.filter("json_type = 'object'").agg(F.sum("objects")).scalar()
    )
    types_sql = f"array_sort(collect_set(json_type) FILTER (WHERE {_IS_VALUE_TYPE}))"
    return (
        leaf_counts.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(
            expr(f"array_join({types_sql}, ',') AS json_types"),
            expr("sum(IF(json_type = 'any', objects, 0)) AS present"),
            expr("sum(IF(json_type = 'non_null', objects, 0)) AS non_null"),
        )
        .withColumn("payloads", total_payloads)
    )


def detect_schema_drift(
    responses: DataFrame, schema: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """Report, per UTC day, leaf fields that are not in `schema` or have a mismatched type.

    The load silently ignores both cases, so API changes show up in this report first.
    """
    type_map_entries = [
        lit(item)
        for path, data_type in leaf_fields(schema)
        for item in (".".join(path), _json_type(data_type))
    ]
    return (
        _count_daily_leaves(responses)
        .withColumn("expected", try_element_at(create_map(*type_map_entries), "path"))
        .filter(f"{_IS_VALUE_TYPE} AND json_type IS DISTINCT FROM expected")
        .selectExpr(
            "utc_day",
            "path",
            "json_type",
            "IF(expected IS NULL, 'unexpected', 'mistyped') AS finding",
            "objects AS payloads",
            "first_seen",
        )
    )


def _count_daily_leaves(responses: DataFrame) -> DataFrame:
    successful = responses.filter("status = 200").withColumn(
        "utc_day", utc_date("polled_at")
    )
    return count_leaves(
        successful, "body", key="seq", group="utc_day", seen_at="polled_at"
    )


def _json_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return data_type.typeName()
