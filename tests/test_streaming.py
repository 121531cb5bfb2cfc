"""Check that streaming results are unaffected by out-of-order data, duplicates and crashes."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.schema import HANDOFF_SCHEMA
from skyledger.sources.handoff import stream_handoff
from skyledger.streaming import duckdb_sql
from skyledger.streaming.observations import (
    CurrentConditions,
    LiveDailyCity,
    RecurringIngest,
)
from skyledger.streaming.polls import Outages, PollErrorWindows
from tests import odd_export
from tests.comparing import assert_matches_sql
from tests.rows import create_df, payload, response, create_response_df, utc, values


def make_shuffled_overlapping_batches(table_name):
    rows = odd_export.generate_tables()[table_name]
    random.Random(1).shuffle(rows)
    return rows[: len(rows) * 2 // 3], rows[len(rows) // 2 :]


def land(job, *responses):
    job.warehouse.landing.land(
        create_response_df(job.warehouse.spark, *responses).coalesce(1)
    )
    return job.warehouse.landing.stream()


def crash_before_checkpoint_commit(job, stream_df, monkeypatch):
    """Fail after writing a batch but before its checkpoint commit, so a restart replays it."""
    original_apply = job.apply
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(job, "apply", lambda batch_df: original_apply(batch_df) or 1 / 0)
        job.drain(stream_df)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        pytest.param(
            CurrentConditions, duckdb_sql.LIVE_CURRENT_CONDITIONS, id="conditions"
        ),
        pytest.param(PollErrorWindows, duckdb_sql.POLL_ERROR_WINDOWS, id="windows"),
        pytest.param(Outages, duckdb_sql.OUTAGES, id="outages"),
    ],
)
def test_response_streams_handle_out_of_order_data(
    warehouse, odd_dir, monkeypatch, kind, expected
):
    first_batch, second_batch = make_shuffled_overlapping_batches("api_responses")
    job = kind(warehouse)
    job.drain(land(job, *first_batch))
    crash_before_checkpoint_commit(job, land(job, *second_batch), monkeypatch)

    restarted_job = kind(warehouse)
    restarted_job.drain(warehouse.landing.stream())
    assert_matches_sql(restarted_job.read(), expected, odd_dir)


def test_live_daily_mart_handles_out_of_order_data(
    spark, warehouse, odd_dir, monkeypatch, tmp_path
):
    for batch in make_shuffled_overlapping_batches("handoff_rows"):
        create_df(spark, batch, HANDOFF_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path), "append"
        )
    stream_df = stream_handoff(spark, str(tmp_path), files_per_batch=1)
    crash_before_checkpoint_commit(LiveDailyCity(warehouse), stream_df, monkeypatch)

    restarted_job = LiveDailyCity(warehouse)
    restarted_job.drain(stream_df)
    assert_matches_sql(restarted_job.read(), duckdb_sql.LIVE_DAILY_CITY, odd_dir)


def test_recurring_ingest_ignores_late_arriving_stale_update(warehouse, monkeypatch):
    job = RecurringIngest(warehouse)
    crash_before_checkpoint_commit(
        job, land(job, response(2, payload(1, temp=2))), monkeypatch
    )
    job.drain(
        land(
            job,
            response(1, [payload(1, temp=1), payload(2, "2026-02-15 13:00", temp=3)]),
        )
    )

    assert values(job.read(), "city_id", "temperature") == [(1, 2), (2, 3)]
    assert values(warehouse.readings.read(), "id_cidade", "temperatura_celsius") == [
        (1, 2),
        (2, 3),
    ]


def test_late_arriving_failure_merges_two_outages_across_midnight(warehouse):
    def make_failure(seq, timestamp):
        return response(seq, None, 429, timestamp)

    job = Outages(warehouse)
    job.drain(
        land(
            job,
            make_failure(1, "2026-02-15 23:55"),
            make_failure(2, "2026-02-16 00:15"),
        )
    )
    assert job.read().count() == 2
    job.drain(land(job, make_failure(3, "2026-02-16 00:05")))
    assert values(job.read()) == [
        (1, utc("2026-02-15 23:55"), utc("2026-02-16 00:15"), 3, 3)
    ]


def test_running_stream_processes_late_data_without_stateful_operators(warehouse):
    job = PollErrorWindows(warehouse)
    query = job.start(warehouse.landing.stream(), every=timedelta(milliseconds=200))
    try:
        for seq, timestamp in enumerate(
            ["2026-02-15 12:00", "2026-02-15 12:01", "2026-02-14 12:00"]
        ):
            land(job, response(seq, None, 503, timestamp))
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.read(), "polls") == [1] * 4 + [2] * 4
    assert not query.lastProgress.stateOperators
