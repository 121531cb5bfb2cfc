"""Ingest API responses into the raw table. Responses are always landed first, then read back."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from skyledger.payloads import gate
from skyledger.payloads.normalize import extract_observations
from skyledger.payloads.saved_files import normalize_folder
from skyledger.plans.load import (
    LoadResult,
    conform_handoff,
    load,
    log_raw_row_count,
    upsert_raw,
)
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.landing import CORRUPT_RECORD_COLUMN, new_delivery_name
from skyledger.sources.table import Upsert
from skyledger.workspace import cached


def ingest(warehouse: Warehouse, responses: DataFrame, run_at: datetime) -> LoadResult:
    """Land responses and upsert their payloads into the raw table. No mart is built."""
    delivery = warehouse.landing.land(responses)
    return _load_landed(
        warehouse, [delivery], warehouse.landing.salvage(delivery), run_at
    )


def replay(warehouse: Warehouse, run_at: datetime) -> LoadResult:
    """Restore a lost or corrupt raw table from the landing folder without calling the API.

    Existing rows, including corrections, are left unchanged. Each row's `response_seq` and
    `polled_at` identify its source response.
    """
    pending_deliveries = warehouse.waiting_deliveries()
    return _load_landed(
        warehouse, pending_deliveries, warehouse.landing.salvage(), run_at
    )


def load_waiting(warehouse: Warehouse, run_at: datetime) -> LoadResult | None:
    """Transform and load all pending deliveries. Return None if there are none.

    Deliveries are marked as loaded only after their rows are written, so the next run picks up
    anything a failed run landed.
    """
    with warehouse.writing():
        deliveries = warehouse.waiting_deliveries()
        if not deliveries:
            return None
        for delivery in sorted({*deliveries} - {*warehouse.handoffs.waiting()}):
            transform(warehouse, delivery)
        load_result = load(warehouse, warehouse.handoffs.read(*deliveries), run_at)
        warehouse.handoffs.mark_loaded(*deliveries)
    return replace(load_result, deliveries=deliveries)


def upsert_responses(
    warehouse: Warehouse, responses: DataFrame, run_at: datetime
) -> Upsert:
    """Quarantine rejected responses and upsert the valid ones."""
    with _validated_observations(warehouse, responses) as observations:
        return upsert_raw(warehouse, conform_handoff(observations), run_at)


def transform(warehouse: Warehouse, delivery: str, strict: bool = False) -> str:
    """Normalize a landed delivery into its own hand-off and return the hand-off's path."""
    responses = warehouse.landing.salvage(delivery)
    with _validated_observations(warehouse, responses, strict) as observations:
        return warehouse.handoffs.write(delivery, observations)


def transform_documents(warehouse: Warehouse, folder: str, strict: bool = False) -> str:
    """Normalize a folder of saved responses into a new hand-off and return the hand-off's path.

    Each numbered file is one batch, ordered by file number. All other files form a single batch
    that sorts first.
    """
    rows = normalize_folder(warehouse.spark, folder, warehouse.quarantine, strict)
    batch_id = coalesce("file_id", lit(-1))
    batches = rows.withColumns({"seq": batch_id, "batch_id": batch_id})
    return warehouse.handoffs.write(new_delivery_name(), batches)


def _load_landed(
    warehouse: Warehouse,
    deliveries: Sequence[str],
    responses: DataFrame,
    run_at: datetime,
) -> LoadResult:
    with warehouse.writing():
        upsert = upsert_responses(warehouse, responses, run_at)
        warehouse.handoffs.mark_loaded(*deliveries)
        return LoadResult(upsert, log_raw_row_count(warehouse), deliveries)


@contextmanager
def _validated_observations(
    warehouse: Warehouse, responses: DataFrame, strict: bool = False
) -> Iterator[DataFrame]:
    """Quarantine rejected responses and yield observations from the rest, parsing only once."""
    with cached(
        gate.drop_accepted_bodies(_validate_landed_responses(responses))
    ) as validated:
        gate.quarantine_rejected(validated, warehouse.quarantine)
        yield extract_observations(
            gate.accepted(validated), ["seq", "polled_at"], strict
        )


def _validate_landed_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, rejecting corrupt records individually so they do not block the run."""
    validated = gate.validate_responses(responses)
    if CORRUPT_RECORD_COLUMN not in responses.columns:
        return validated
    verdict = when(isnotnull(CORRUPT_RECORD_COLUMN), "damaged").otherwise(
        col("verdict")
    )
    return validated.withColumns(
        {"verdict": verdict, "body": coalesce(CORRUPT_RECORD_COLUMN, "body")}
    )
