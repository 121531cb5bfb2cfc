"""Flatten, rename and cast nested payloads into observation rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, posexplode, struct

from skyledger.errors import ConstraintError
from skyledger.operators.conform import conform_to_schema
from skyledger.operators.reshape import (
    drop_columns,
    first_element,
    flatten,
    rename_columns,
)
from skyledger.payloads.gate import REQUIRED_FIELDS, validate_responses
from skyledger.schema import OBSERVATION_SCHEMA, RAW_COLUMNS

# These fields are optional for the raw table and only required in strict mode.
STRICT_FIELDS = ("weather", "sys.type", "sys.sunrise", "sys.sunset")

_COLUMN_BY_PATH = {
    col.payload_path: col.name for col in RAW_COLUMNS if col.payload_path
}


def normalize(
    payloads: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return one observation row per payload, with the `keep` columns first, without a shuffle.

    Weather conditions come from the first element of `weather`. Unmapped fields are dropped, and
    columns with no source field are null. With `strict`, any payload reported by
    `find_missing_fields` fails the whole batch instead.
    """
    if strict:
        _require_complete_payloads(payloads)
    if "weather" in payloads.columns:
        payloads = first_element(payloads, "weather")
    flat = flatten(payloads)
    unmapped = [
        name
        for name in flat.columns
        if name not in _COLUMN_BY_PATH and name not in keep
    ]
    renamed = rename_columns(drop_columns(flat, unmapped), _COLUMN_BY_PATH)
    return conform_to_schema(renamed, OBSERVATION_SCHEMA, keep)


def extract_observations(
    validated: DataFrame, keep: Sequence[str], strict: bool = False
) -> DataFrame:
    """Explode and normalize the `payloads` array. `position` is the zero-based array index."""
    exploded = validated.select(
        *keep, posexplode("payloads").alias("position", "payload")
    )
    return normalize(
        exploded.select(*keep, "position", "payload.*"), [*keep, "position"], strict
    )


def extract_response_observations(responses: DataFrame) -> DataFrame:
    """Return deduplicated observations keyed by `seq` and `position`, including incomplete ones.

    Bodies are parsed in the scan stage, so only the typed rows are shuffled for deduplication.
    """
    validated = validate_responses(responses.filter("status = 200"))
    return extract_observations(validated, ["seq"]).distinct()


def find_missing_fields(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per payload and missing field. `required` flags fields the raw table needs."""
    checks = [
        struct(
            lit(field).alias("missing_field"),
            lit(field in REQUIRED_FIELDS).alias("required"),
            expr(_is_missing_sql(field)).alias("lacking"),
        )
        for field in (*REQUIRED_FIELDS, *STRICT_FIELDS)
    ]
    check_results = payloads.select(
        *keep, inline(array(*checks)), expr("id AS city_id")
    )
    return check_results.filter("lacking").drop("lacking")


def _is_missing_sql(field: str) -> str:
    return (
        "coalesce(array_size(weather), 0) = 0"
        if field == "weather"
        else f"{field} IS NULL"
    )


def _require_complete_payloads(payloads: DataFrame) -> None:
    counts = find_missing_fields(payloads).groupBy("missing_field").count().collect()
    if counts:
        raise ConstraintError(
            f"Payloads lack fields, this many times: {dict(sorted(counts))}"
        )
