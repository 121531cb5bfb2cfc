"""Load step: conform normalized rows, enforce the raw table's constraints and upsert."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from skyledger.errors import ConstraintError
from skyledger.operators.conform import conform_to_schema
from skyledger.operators.merge import OUTCOME, Outcome
from skyledger.operators.reshape import require_columns
from skyledger.plans.warehouse import STORED_RAW_SCHEMA, Warehouse
from skyledger.schema import OBSERVATION_KEY, RAW_SCHEMA, REQUIRED_COLUMNS
from skyledger.sources.handoff import FILE_ORDER
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.table import Upsert

# The `source_name` of rows ingested from the polled API.
DEFAULT_SOURCE = "openweather_api"

IS_INCOMPLETE = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: per-key upsert outcomes, final raw row count and deliveries processed."""

    upsert: Upsert
    raw_rows: int
    deliveries: Sequence[str] = ()

    @property
    def written(self) -> DataFrame:
        """The raw rows inserted or updated by the load."""
        return self.upsert.written


def import_raw_table(warehouse: Warehouse, observations: DataFrame) -> None:
    """Bulk-load rows from an existing raw table, preserving their audit columns.

    Keys are assumed to be new and unique, so rows are appended without checking for duplicates.
    """
    require_columns(observations, RAW_SCHEMA.names)
    with warehouse.writing():
        warehouse.raw.append(
            conform_to_schema(observations, STORED_RAW_SCHEMA),
            size=observations.count(),
        )


def load(
    warehouse: Warehouse,
    handoff: DataFrame,
    run_at: datetime,
    source: str = DEFAULT_SOURCE,
) -> LoadResult:
    """Upsert hand-off rows in `seq` order and log the raw row count."""
    rows = get_loadable_rows(handoff, warehouse.quarantine)
    with warehouse.writing():
        return LoadResult(
            upsert_raw(warehouse, rows, run_at, source), log_raw_row_count(warehouse)
        )


def get_loadable_rows(handoff: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return conformed rows from the batches that satisfy the raw table's constraints.

    Batches are atomic: one row with a null city id, name or timestamp rejects the whole batch.
    With a `batch_id` column, rejected batches are quarantined under `batches` and the rest are
    returned. Without it, the hand-off is a single batch and rejection raises `ConstraintError`.
    """
    require_columns(handoff, ["seq", *REQUIRED_COLUMNS])
    rows = conform_handoff(handoff)
    if "batch_id" in rows.columns:
        rejected_rows = rows.join(_find_rejected_batches(rows), "batch_id", "left_semi")
        if not rejected_rows.isEmpty():
            quarantine.add("batches", rejected_rows)
        rows = drop_rejected_batches(rows)
    elif not rows.filter(IS_INCOMPLETE).isEmpty():
        raise ConstraintError(
            f"Nothing was loaded: a row has no {' or '.join(REQUIRED_COLUMNS)}"
        )
    return rows


def conform_handoff(handoff: DataFrame) -> DataFrame:
    """Conform rows to the stored raw schema, keeping the ordering and batch columns."""
    batch_columns = ["batch_id"] if "batch_id" in handoff.columns else []
    return conform_to_schema(
        handoff, STORED_RAW_SCHEMA, [*get_load_order_columns(handoff), *batch_columns]
    )


def get_load_order_columns(rows: DataFrame) -> list[str]:
    """Return the columns of `rows` that define load order."""
    return [name for name in (FILE_ORDER, "seq", "position") if name in rows.columns]


def with_audit_columns(rows: DataFrame, run_at: datetime, source: str) -> DataFrame:
    """Set the `ingested_at` and `source_name` audit columns."""
    return rows.withColumns({"ingested_at": lit(run_at), "source_name": lit(source)})


def drop_rejected_batches(rows: DataFrame) -> DataFrame:
    """Drop every batch that has a null in a required column."""
    return rows.join(_find_rejected_batches(rows), "batch_id", "left_anti")


def _find_rejected_batches(rows: DataFrame) -> DataFrame:
    return rows.filter(IS_INCOMPLETE).select("batch_id").distinct()


def upsert_raw(
    warehouse: Warehouse,
    rows: DataFrame,
    run_at: datetime,
    source: str = DEFAULT_SOURCE,
) -> Upsert:
    """Upsert complete, conformed rows, keyed by city and timestamp.

    The latest row per key, by `seq` and then `position`, overwrites every payload column, even
    with null. Existing rows keep their `source_name`.

    Rows with a `polled_at` come from API responses. The table tracks the latest response per key,
    even across corrections from other sources. Only a newer response overwrites the row, so load
    order does not matter. Rows from older responses are quarantined under `stale`.
    """
    response_seq = expr("IF(polled_at IS NULL, NULL, seq)")
    rows = with_audit_columns(rows, run_at, source).withColumn(
        "response_seq", response_seq
    )
    with warehouse.writing():
        upsert = warehouse.raw.upsert(
            rows,
            OBSERVATION_KEY,
            get_load_order_columns(rows),
            keep=["source_name"],
            version="response_seq",
        )
    if stale_count := upsert.count(Outcome.STALE):
        logger.warning(
            "Skipped %d rows whose keys a later response has written", stale_count
        )
        warehouse.quarantine.add("stale", upsert.only(Outcome.STALE).rows.drop(OUTCOME))
    return upsert


def log_raw_row_count(warehouse: Warehouse) -> int:
    """Log and return the raw table's row count."""
    row_count = warehouse.raw.count()
    logger.info("%s holds %d rows", warehouse.raw.name, row_count)
    return row_count
