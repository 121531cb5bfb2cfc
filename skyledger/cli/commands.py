"""CLI commands. Secrets are read from the environment to keep them out of process listings."""

import inspect
import os
from argparse import Namespace
from contextlib import suppress
from datetime import timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import WarehouseBusyError
from skyledger.functions.clock import utc_now
from skyledger.models.latest import latest_days
from skyledger.models.layers import DAILY_GRAIN, OBSERVED_AT
from skyledger.plans import backfill as backfill_job
from skyledger.plans import build as build_job
from skyledger.plans import compaction, relational
from skyledger.plans import ingest as ingest_job
from skyledger.plans import load as load_job
from skyledger.plans.documentation import document_warehouse
from skyledger.plans.run_log import RunLog
from skyledger.plans.scheduled import Retries, run_once
from skyledger.plans.warehouse import Warehouse
from skyledger.quality import data_tests
from skyledger.quality.marks import layer_counts
from skyledger.schema import LOCATION_SCHEMA
from skyledger.sources.database import Database
from skyledger.sources.handoff import read_handoff, stream_handoff
from skyledger.sources.service import WeatherService, poll
from skyledger.streaming.observations import (
    CurrentConditions,
    LiveDailyCity,
    RecurringIngest,
)
from skyledger.streaming.polls import Outages, PollErrorWindows

API_KEY_VARIABLE = "SKYLEDGER_API_KEY"
DATABASE_VARIABLES = {"user": "SKYLEDGER_DB_USER", "password": "SKYLEDGER_DB_PASSWORD"}

_STREAMS = (
    RecurringIngest,
    CurrentConditions,
    LiveDailyCity,
    PollErrorWindows,
    Outages,
)
STREAM_NAMES = {job.name: job for job in _STREAMS}

_QUERY_PACKAGES = (
    "payloads",
    "models",
    "plans",
    "quality",
    "analytics",
    "learning",
    "streaming",
)
QUERIES = {
    name: function
    for module in (
        import_module(f"skyledger.{package}.queries") for package in _QUERY_PACKAGES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline (extract, load pending handoffs, build), retrying failed steps."""
    warehouse = _build_warehouse(spark, args)
    responses_df = _load_responses(spark, args)
    retry_policy = Retries(args.retries, timedelta(seconds=args.retry_delay))
    run_log = RunLog(warehouse)
    try:
        load_result = run_once(
            warehouse,
            responses_df,
            retries=retry_policy,
            follow_changes=args.follow_changes,
        )
    except Exception:
        with suppress(WarehouseBusyError):
            run_log.add(None, utc_now())
        raise
    retry_policy.run(lambda: run_log.add(load_result, utc_now()))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Land responses and upsert them into the raw table without building marts."""
    ingest_job.ingest(
        _build_warehouse(spark, args), _load_responses(spark, args), utc_now()
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Land responses and print the name of the delivery."""
    print(_build_warehouse(spark, args).landing.land(_load_responses(spark, args)))


def transform(spark: SparkSession, args: Namespace) -> None:
    """Normalise a delivery or a folder of JSON files into a handoff dataset."""
    warehouse = _build_warehouse(spark, args)
    if args.documents:
        ingest_job.transform_documents(warehouse, args.documents, args.strict)
    else:
        ingest_job.transform(warehouse, args.delivery, args.strict)


def load(spark: SparkSession, args: Namespace) -> None:
    """Upsert pending handoffs, or a given one, into the warehouse or JDBC raw table."""
    warehouse = _build_warehouse(spark, args)

    def upsert(handoff_df: DataFrame) -> None:
        if args.url:
            database = _build_database(spark, args)
            quarantine = warehouse.quarantine
            relational.load_into_database(
                database,
                handoff_df,
                quarantine,
                utc_now(),
                args.table,
                args.source_name,
            )
        else:
            load_job.load(warehouse, handoff_df, utc_now(), args.source_name)

    if args.handoff:
        upsert(read_handoff(spark, args.handoff))
        return
    with warehouse.writing():
        for name in warehouse.handoffs.waiting():
            upsert(warehouse.handoffs.read(name))
            warehouse.handoffs.mark_loaded(name)


def build(spark: SparkSession, args: Namespace) -> None:
    """Refresh the models and views from the warehouse or JDBC raw table."""
    warehouse = _build_warehouse(spark, args)
    if args.url:
        relational.mirror_raw_table(warehouse, _build_database(spark, args), args.table)
    build_job.build(
        warehouse,
        utc_now(),
        select=args.select,
        full_refresh=args.full_refresh,
        fallback=not args.no_fallback,
        follow_changes=args.follow_changes,
    )


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the declared data tests. The exit status is 1 if any fails."""
    warehouse = _attach_warehouse(spark, args)
    relations = {
        "staging": spark.table(warehouse.staging_view),
        "intermediate": warehouse.intermediate.read(),
        "readings": warehouse.readings.read(),
    }
    results = data_tests.run_declared_tests(**relations).collect()
    for model, column, test_type, failures, passed in results:
        print(
            f"{'PASS' if passed else 'FAIL'} {model}.{column} {test_type}: {failures} failures"
        )
    if args.store_failures:
        data_tests.store_failures(relations, results, warehouse.quarantine)
    return int(not all(result.passed for result in results))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the landing folder, or on a feed of normalised rows."""
    warehouse = _build_warehouse(spark, args)
    job_cls = STREAM_NAMES[args.job]
    if job_cls is not LiveDailyCity:
        stream_df = warehouse.landing.stream(args.files_per_batch)
    elif args.feed:
        stream_df = stream_handoff(
            spark, args.feed, files_per_batch=args.files_per_batch
        )
    else:
        raise SystemExit(f"{job_cls.name} needs --feed")
    job = (
        job_cls(warehouse, args.follow_changes)
        if job_cls is RecurringIngest
        else job_cls(warehouse)
    )
    trigger_interval = None if args.until_drained else timedelta(seconds=args.every)
    job.start(stream_df, trigger_interval).awaitTermination()


def import_raw(spark: SparkSession, args: Namespace) -> None:
    """Populate an empty raw table from an existing one, preserving its audit columns."""
    warehouse = _attach_warehouse(spark, args)
    if warehouse.raw.partitions():
        raise SystemExit(f"{warehouse.raw.name} has rows already; use load")
    if args.url:
        relational.mirror_raw_table(warehouse, _build_database(spark, args), args.table)
    elif args.path:
        load_job.import_raw_table(warehouse, spark.read.parquet(args.path))
    else:
        raise SystemExit("Importing needs a path or --database")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Refresh the models, then load archived payloads and rebuild the affected days."""
    warehouse = _build_warehouse(spark, args)
    archive_df = spark.read.parquet(args.path)
    build_job.build(warehouse, utc_now(), follow_changes=args.follow_changes)
    backfill_job.backfill(warehouse, archive_df, utc_now(), args.source_name)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Restore the raw table from the landing folder."""
    ingest_job.replay(_build_warehouse(spark, args), utc_now())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into the raw table and compact small files in the raw and model tables."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.writing():
        compaction.compact_raw(warehouse)
        for table in (warehouse.intermediate, warehouse.readings):
            if table.exists():
                compaction.compact(table, ["id_cidade", OBSERVED_AT])


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a relation over JDBC, by high-water mark for stored models and by key otherwise."""
    warehouse = _attach_warehouse(spark, args)
    database = _build_database(spark, args)
    relation_name = warehouse.prefix + args.relation
    target_table = args.table or relation_name.rpartition(".")[2]
    models = {
        model.name: model for model in (warehouse.intermediate, warehouse.readings)
    }
    if key_columns := args.key or (
        DAILY_GRAIN if relation_name == warehouse.daily_view else None
    ):
        database.publish(spark.table(relation_name), target_table, key_columns)
    elif relation_name in models:
        relational.publish_new_rows(models[relation_name], database, target_table)
    else:
        raise SystemExit(f"Publishing {args.relation} needs --key")


def describe(spark: SparkSession, args: Namespace) -> None:
    """List the relations and their columns, and write the list to warehouse.md."""
    _write_or_show(document_warehouse(_attach_warehouse(spark, args)), args)


def status(spark: SparkSession, args: Namespace) -> None:
    """Print each layer's row count and high-water mark, and the latest daily aggregates."""
    warehouse = _attach_warehouse(spark, args)
    tables = (warehouse.raw, warehouse.intermediate, warehouse.readings)
    layer_counts(*(table.read() for table in tables), warehouse.zone).show(
        truncate=False
    )
    latest_days(spark.table(warehouse.daily_view)).show(truncate=False)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the raw, intermediate and mart layers."""
    _attach_warehouse(spark, args)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, a data quality check or a job dry run on exported tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.zone, args.prefix)


def _attach_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = _build_warehouse(spark, args)
    warehouse.attach()
    return warehouse


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    credentials = {
        name: os.environ[var]
        for name, var in DATABASE_VARIABLES.items()
        if var in os.environ
    }
    return Database(spark, args.url, credentials, args.connections)


def _load_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.responses:
        return spark.read.parquet(args.responses)
    if not args.endpoint or API_KEY_VARIABLE not in os.environ:
        raise SystemExit(f"Polling needs --endpoint and ${API_KEY_VARIABLE}")
    if args.locations:
        locations_df = spark.read.parquet(args.locations)
    else:
        rows = [
            (index, place, None, None, True)
            for index, place in enumerate(args.place, 1)
        ]
        locations_df = spark.createDataFrame(rows, LOCATION_SCHEMA)
    return poll(
        locations_df, WeatherService(args.endpoint, os.environ[API_KEY_VARIABLE])
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
