"""The gate: parse each response and decide whether it may be loaded."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    forall,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from skyledger.functions.clock import FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND
from skyledger.functions.json_objects import is_empty_document, parse_objects
from skyledger.schema import PAYLOAD_SCHEMA, RESPONSE_SCHEMA
from skyledger.sources.quarantine import Quarantine

REQUIRED_FIELDS = ("id", "name", "dt")


def payload_schema(*fields: str) -> StructType:
    """The required fields and the named top-level ones. Parsing skips the others cheaply."""
    return StructType([PAYLOAD_SCHEMA[name] for name in (*REQUIRED_FIELDS, *fields)])


def is_failed_poll() -> Column:
    """Whether a response's status is missing or other than 200."""
    return expr("status IS DISTINCT FROM 200")


def validate_responses(
    responses: DataFrame, schema: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """Add the parsed `payloads` and a `verdict`, the first of these that applies.

    - `http_error`: the poll failed, whatever the body holds.
    - `empty`: no body, white space, JSON null, `{}` or `[]`.
    - `malformed`: not valid JSON, or neither an object nor a list of only objects.
    - `incomplete`: some payload lacks an integer id, a string name or an integer dt.
    - `unfit`: some id is beyond 64 bits, or some dt outside the years 1 to 9999.
    - `accepted`.

    One such payload refuses the whole response. `payloads` is null for the first three verdicts.
    """
    return _parse_and_validate(responses, "body", is_failed_poll(), schema)


def validate_documents(
    documents: DataFrame, schema: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """The same as `with_verdicts` for the `content` of saved files, which have no status."""
    return _parse_and_validate(documents, "content", lit(False), schema)


def _parse_and_validate(
    rows: DataFrame, text: str, has_failed: Column, schema: StructType
) -> DataFrame:
    is_empty = is_empty_document(text)
    parsed = when(~(has_failed | is_empty), parse_objects(text, schema))
    any_integers = parse_objects(text, payload_schema(), saturate=True)

    def judged(payloads: Column) -> Column:
        verdict = (
            when(forall(payloads, _meets_raw_constraints), "accepted")
            .when(has_failed, "http_error")
            .when(is_empty, "empty")
            .when(payloads.isNull(), "malformed")
            .when(forall(any_integers, _is_complete), "unfit")
            .otherwise("incomplete")
        )
        return struct(payloads.alias("payloads"), verdict.alias("verdict"))

    # As a plain column, the parse would be copied into every later filter and run again there.
    return rows.select("*", inline(transform(array(parsed), judged)))


def _is_complete(payload: Column) -> Column:
    return reduce(and_, (payload[name].isNotNull() for name in REQUIRED_FIELDS))


def _meets_raw_constraints(payload: Column) -> Column:
    return _is_complete(payload) & payload["dt"].between(
        FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND
    )


def accepted(gated: DataFrame) -> DataFrame:
    """The gated responses that may be loaded."""
    return gated.filter("verdict = 'accepted'")


def drop_accepted_bodies(gated: DataFrame) -> DataFrame:
    """Let go of the bodies that have done their duty, before a cache or a shuffle."""
    return gated.withColumn("body", expr("IF(verdict = 'accepted', NULL, body)"))


def quarantine_rejected(gated: DataFrame, quarantine: Quarantine) -> None:
    """Set rejected responses aside, with their verdict and body, under `responses`."""
    rejected = gated.filter("verdict != 'accepted'")
    quarantine.add("responses", rejected.select(*RESPONSE_SCHEMA.names, "verdict"))


def build_validation_report(responses: DataFrame) -> DataFrame:
    """Each response once, with its verdict, its number of payloads and, if rejected, its body.

    These verdicts go by JSON types alone. Whether a value fits its column is the load's concern.
    """
    judged = validate_responses(responses, payload_schema()).replace(
        "unfit", "accepted", "verdict"
    )
    gated = drop_accepted_bodies(judged)
    return gated.withColumn(
        "payloads", expr("coalesce(array_size(payloads), 0)")
    ).distinct()
