"""Replay an export through the streaming jobs in a scratch warehouse.

The exported rows arrive as files in several batches. The job stops after each batch and resumes
from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.scratch import create_scratch_warehouse
from skyledger.plans.warehouse import Warehouse
from skyledger.rehearsal import deliveries
from skyledger.sources import export
from skyledger.sources.handoff import stream_handoff
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.observations import (
    CurrentConditions,
    LiveDailyCity,
    RecurringIngest,
)
from skyledger.streaming.polls import Outages, PollErrorWindows


def stream_recurring_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses, updating the marts after each batch, and return the raw table."""
    return _stream_responses(
        RecurringIngest(create_scratch_warehouse(spark, data_dir)), data_dir
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses and return the latest observation per city."""
    return _stream_responses(CurrentConditions(Warehouse.scratch(spark)), data_dir)


def stream_poll_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses and return the API failure rate in sliding one-hour windows."""
    return _stream_responses(PollErrorWindows(Warehouse.scratch(spark)), data_dir)


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses and return each location's outages, including ongoing ones."""
    return _stream_responses(Outages(Warehouse.scratch(spark)), data_dir)


def stream_daily_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all normalised rows and return the live daily mart with all corrections applied."""
    job = LiveDailyCity(Warehouse.scratch(spark))
    feed_path = f"{job.warehouse.root}/feed"
    for batch_df in deliveries(export.handoff(spark, data_dir)):
        batch_df.write.mode("append").parquet(feed_path)
        job.drain(stream_handoff(spark, feed_path))
    return job.read()


def _stream_responses(job: StreamingJob, data_dir: str) -> DataFrame:
    landing_zone = job.warehouse.landing
    for batch_df in deliveries(export.responses(job.warehouse.spark, data_dir)):
        landing_zone.land(batch_df)
        job.drain(landing_zone.stream())
    return job.read()
