"""End-to-end runs of each job against a scratch warehouse seeded from an export.

Each job writes real tables to the shared folder and returns the result read back from them.
The export itself is never modified.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from skyledger.functions.clock import utc_now
from skyledger.models.layers import (
    DAILY_GRAIN,
    GRAIN_KEY,
    LOADED_AT,
    OBSERVED_AT,
    daily_city_from_raw,
)
from skyledger.plans.backfill import backfill
from skyledger.plans.daily_table import DailyTable
from skyledger.plans.documentation import document_warehouse
from skyledger.plans.ingest import ingest, replay
from skyledger.plans.load import import_raw_table, load
from skyledger.plans.run_log import RunLog
from skyledger.plans.scheduled import Retries, load_and_build, run_once
from skyledger.plans.scratch import build_scratch_warehouse, create_scratch_warehouse
from skyledger.plans.totals import control_totals
from skyledger.plans.warehouse import Warehouse
from skyledger.rehearsal import (
    EARLY_BUILD,
    LAST_BUILD,
    LAST_DELIVERIES,
    RUN_TIME,
    deliveries,
    raw_as_of,
)
from skyledger.schema import OBSERVATION_SCHEMA, RAW_SCHEMA
from skyledger.sources import export
from skyledger.sources.quarantine import Quarantine

_NO_DELAY_RETRY_POLICY = Retries(delay=timedelta(0))


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = LAST_BUILD,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Land, transform, load and build incrementally, then return the daily mart."""
    warehouse = build_scratch_warehouse(spark, data_dir, built_at)
    responses = export.responses(spark, data_dir)
    run_once(warehouse, responses, now=lambda: run_at, retries=_NO_DELAY_RETRY_POLICY)
    return spark.table(warehouse.daily_view)


def ingest_responses(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Land, validate, normalize and upsert the responses, then return the raw table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest(warehouse, export.responses(spark, data_dir), run_at)
    return warehouse.raw.read().selectExpr(*RAW_SCHEMA.names)


def replay_landed_responses(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the raw table from the landing folder alone and return it with provenance columns."""
    warehouse = Warehouse.scratch(spark)
    for delivery in deliveries(export.responses(spark, data_dir)):
        warehouse.landing.land(delivery)
    replay(warehouse, run_at)
    rebuilt = warehouse.raw.read()
    return rebuilt.selectExpr(
        *OBSERVATION_SCHEMA.names, "response_seq AS seq", "polled_at"
    )


def load_handoff(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Conform, validate and upsert the pending batches, then return the raw table."""
    handoff = export.handoff(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    load(warehouse, handoff, run_at)
    return warehouse.raw.read().selectExpr(*RAW_SCHEMA.names)


def build_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Run an initial build of all layers and return control totals per local day."""
    return control_totals(build_scratch_warehouse(spark, data_dir, run_at))


def refresh_touched_days(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = LAST_BUILD,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Return the materialized daily mart after a load; `refreshed` flags recomputed city-days."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    daily = DailyTable(warehouse)
    daily.rebuild(built_at)
    daily.refresh(
        load(warehouse, export.handoff(spark, data_dir), run_at).written, run_at
    )
    daily_rows = daily.table.read()
    return daily_rows.withColumn("refreshed", col("refreshed_at") == run_at).drop(
        "refreshed_at"
    )


def backfill_from_archive(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = LAST_BUILD,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Load the archived payloads, rebuild the affected days and return the readings mart."""
    warehouse = build_scratch_warehouse(spark, data_dir, built_at)
    backfill(warehouse, export.archive(spark, data_dir), run_at)
    return warehouse.readings.read()


def catch_up_deliveries(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = LAST_BUILD,
    start_times: Sequence[datetime] = LAST_DELIVERIES,
) -> DataFrame:
    """Return the run log for four runs plus a retry of the second, which fails after landing."""
    warehouse = build_scratch_warehouse(spark, data_dir, built_at)
    responses = export.responses(spark, data_dir)
    run_log = RunLog(warehouse)
    delivery_index = sum(
        (col("polled_at") >= start).cast("int") for start in start_times
    )
    first, failed, *rest = (
        responses.filter(delivery_index == n) for n in range(len(start_times) + 1)
    )

    def run_and_log(delivery: DataFrame | None) -> None:
        run_log.add(
            run_once(warehouse, delivery, retries=_NO_DELAY_RETRY_POLICY), utc_now()
        )

    run_and_log(first)
    warehouse.landing.land(failed)
    run_log.add(None, utc_now())
    for delivery in [*rest, None]:
        run_and_log(delivery)
    return run_log.table.read().drop("logged_at")


def describe_warehouse(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """List a built warehouse's published columns with descriptions, lineage and row counts."""
    return document_warehouse(build_scratch_warehouse(spark, data_dir, run_at))


def _split_raw_by_build(
    spark: SparkSession, data_dir: str, built_at: datetime, run_at: datetime
) -> list[tuple[DataFrame, datetime]]:
    """Split the raw rows into initial and incremental batches, each paired with its build time."""
    observations = export.observations(spark, data_dir)
    incremental_rows = observations.filter(col("ingested_at") >= built_at)
    return [(raw_as_of(observations, built_at), built_at), (incremental_rows, run_at)]


def _after_last_ingestion(observations: DataFrame, run_at: datetime) -> datetime:
    """Advance `run_at` past the last ingestion if needed; change tracking needs increasing times."""
    max_epoch = observations.agg(unix_seconds(F.max("ingested_at"))).first()[0]
    return (
        run_at
        if max_epoch is None
        else max(run_at, datetime.fromtimestamp(max_epoch + 1, timezone.utc))
    )
