"""Validation and dry-run reports for a pending hand-off. Nothing here writes to the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    timestamp_micros,
    unix_micros,
)

from skyledger.operators.ranking import latest_per_key
from skyledger.operators.reshape import require_columns
from skyledger.operators.sequences import collapse_runs, quantile_slice
from skyledger.plans.load import IS_INCOMPLETE, conform_handoff, drop_rejected_batches
from skyledger.schema import OBSERVATION_KEY, OBSERVATION_SCHEMA, REQUIRED_COLUMNS
from skyledger.sources.quarantine import Quarantine

_COMPARED_COLUMNS = [
    name for name in OBSERVATION_SCHEMA.names if name not in OBSERVATION_KEY
]


def validate_batches(handoff: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return each batch's required-column null counts, duplicate key count and `accepted` flag.

    Duplicate keys do not reject a batch, because the load keeps the latest row. Rows with a null
    in a required column are quarantined under `incomplete_rows`.
    """
    require_columns(handoff, ["seq", "batch_id", *REQUIRED_COLUMNS])
    quarantine.add("incomplete_rows", handoff.filter(IS_INCOMPLETE))

    rows = handoff.selectExpr(
        "seq", "batch_id", *OBSERVATION_KEY, "city_name IS NULL AS unnamed"
    )
    key_counts = (
        rows.distinct()
        .groupBy("batch_id", *OBSERVATION_KEY)
        .agg(count("*").alias("copies"), count_if("unnamed").alias("unnamed"))
    )
    is_duplicate = "copies > 1 AND city_id IS NOT NULL AND datetime IS NOT NULL"
    return (
        key_counts.groupBy("batch_id")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(IF(city_id IS NULL, copies, 0)) AS null_city_id"),
            expr("sum(unnamed) AS null_city_name"),
            expr("sum(IF(datetime IS NULL, copies, 0)) AS null_datetime"),
            expr(f"count_if({is_duplicate}) AS repeated_keys"),
        )
        .selectExpr(
            "*", "null_city_id + null_city_name + null_datetime = 0 AS accepted"
        )
    )


def deduplicate_handoff(handoff: DataFrame) -> DataFrame:
    """Return the latest conformed row per key from accepted batches, as a load would write it."""
    accepted = drop_rejected_batches(conform_handoff(handoff))
    return latest_per_key(accepted, OBSERVATION_KEY, ["seq"])


def build_change_report(raw: DataFrame, handoff: DataFrame) -> DataFrame:
    """Dry-run the upsert and report each key's `action`, changed columns and nulled value count."""
    # A hand-off spans days and the table spans years, so filter by time to avoid a full scan.
    micros = unix_micros("datetime")
    start, end = handoff.agg(F.min(micros), F.max(micros)).first()
    existing = raw.filter(
        col("datetime").between(
            timestamp_micros(lit(start)), timestamp_micros(lit(end))
        )
    ).selectExpr(*OBSERVATION_KEY, f"struct({', '.join(_COMPARED_COLUMNS)}) AS stored")

    diff_sql = ", ".join(
        f"IF({name} <=> stored.{name}, NULL, '{name}')" for name in _COMPARED_COLUMNS
    )
    changed_columns = expr(f"IF(stored IS NULL, '', concat_ws(',', {diff_sql}))")
    nulled_count_sql = " + ".join(
        f"int({name} IS NULL AND stored.{name} IS NOT NULL)"
        for name in _COMPARED_COLUMNS
    )
    return (
        deduplicate_handoff(handoff)
        .join(existing, list(OBSERVATION_KEY), "left")
        .withColumn("changed_columns", changed_columns)
        .selectExpr(
            *OBSERVATION_KEY,
            "seq",
            """CASE WHEN stored IS NULL THEN 'insert'
                    WHEN changed_columns = '' THEN 'unchanged'
                    ELSE 'update' END AS action""",
            "changed_columns",
            f"{nulled_count_sql} AS values_erased",
        )
    )


def observation_revisions(handoff: DataFrame) -> DataFrame:
    """Return keys delivered more than once, with the number of times their temperature changed."""
    deliveries = (
        conform_handoff(handoff)
        .filter("city_id IS NOT NULL AND datetime IS NOT NULL")
        .select(*OBSERVATION_KEY, "seq", "temperature")
    )
    seq_slice = quantile_slice(handoff, "seq")
    unchanged_runs = collapse_runs(
        deliveries.distinct(), OBSERVATION_KEY, "seq", seq_slice, same=["temperature"]
    )
    return (
        unchanged_runs.groupBy(*OBSERVATION_KEY)
        .agg(
            F.sum("run_rows").alias("deliveries"),
            F.min("run_start").alias("first_seq"),
            F.max("run_end").alias("last_seq"),
            min_by("temperature", "run_start").alias("first_temperature"),
            max_by("temperature", "run_start").alias("last_temperature"),
            (count("*") - 1).alias("temperature_changes"),
        )
        .filter("deliveries > 1")
    )
