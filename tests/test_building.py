"""Tests for incremental builds, full refreshes, schema changes, backfills and retries."""

import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from skyledger.plans.backfill import backfill
from skyledger.plans.load import import_raw_table, load
from skyledger.plans.scheduled import Retries
from skyledger.schema import PAYLOAD_SCHEMA, RESPONSE_SCHEMA
from skyledger.sources.folders import read_text
from tests.rows import (
    create_handoff_df,
    make_observation,
    payload,
    response,
    create_response_df,
    utc,
    values,
)

FIRST = utc("2026-02-16")
SECOND = utc("2026-02-17")
THIRD = utc("2026-02-18")
NO_DELAY_RETRIES = Retries(delay=timedelta(0))


def load_incremental_edge_cases(warehouse):
    """Load a correction, a late-arriving row, another city at the watermark, and a row after it."""
    rows = [
        make_observation(2, "2026-02-15 12:00", temperature=2.0),
        make_observation(3, "2026-02-15 11:00"),
        make_observation(4, "2026-02-15 12:00"),
        make_observation(5, "2026-02-15 12:00:01"),
    ]
    load(warehouse, create_handoff_df(warehouse.spark, *rows), SECOND)


def make_two_response_batches(spark):
    return (
        create_response_df(spark, response(n, payload(n, f"2026-02-1{n}")))
        for n in (7, 8)
    )


def get_load_timestamps(warehouse):
    return values(warehouse.readings.read(), "id_cidade", "data_carga_dw")


def test_retry_policy_stops_after_three_attempts():
    attempts = []
    with pytest.raises(ZeroDivisionError):
        NO_DELAY_RETRIES.run(lambda: attempts.append(1) or 1 / 0)
    assert len(attempts) == 3
