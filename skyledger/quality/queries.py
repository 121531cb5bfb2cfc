"""Data quality queries over an export. Quarantined rows are written to a new scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import layers
from skyledger.operators.assertions import profile_columns
from skyledger.operators.merge import replace_by_key
from skyledger.quality import coverage, data_tests, loads, marks, polls, sensors
from skyledger.rehearsal import EARLY_BUILD, RUN_TIME, raw_as_of
from skyledger.schema import OBSERVATION_KEY, RAW_SCHEMA
from skyledger.sources import export
from skyledger.sources.quarantine import Quarantine


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null and unique tests against fully built models."""
    staging = layers.staging(export.observations(spark, data_dir))
    intermediate = layers.intermediate(staging, RUN_TIME)
    return data_tests.run_declared_tests(
        staging, intermediate, layers.readings(intermediate)
    )


def duplicate_grain_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that fail the unique test, with the colliding timestamps."""
    return data_tests.find_duplicate_grain_keys(export.observations(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, data type, non-null count and null count of each raw table column."""
    return profile_columns(export.observations(spark, data_dir))


def validate_handoff_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending batch against the raw table's constraints."""
    return loads.validate_batches(
        export.handoff(spark, data_dir), Quarantine.scratch(spark)
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a load would insert each pending key, update it or leave it unchanged."""
    raw = export.observations(spark, data_dir)
    return loads.build_change_report(raw, export.handoff(spark, data_dir))


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the API redelivered or revised an observation, which the upsert hides."""
    return loads.observation_revisions(export.handoff(spark, data_dir))


def layer_row_counts(
    spark: SparkSession, data_dir: str, built_at: datetime = EARLY_BUILD
) -> DataFrame:
    """Return layer row counts and high-water marks after a build at `built_at` and one refresh."""
    raw = export.observations(spark, data_dir)
    return marks.layer_counts(
        raw, *marks.preview_refresh(raw_as_of(raw, built_at), raw)
    )


def reconcile_raw_with_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that a load and an incremental build would leave missing or stale in the mart."""
    raw_before = export.observations(spark, data_dir)
    incoming = loads.deduplicate_handoff(export.handoff(spark, data_dir)).selectExpr(
        *RAW_SCHEMA.names
    )
    raw_after = replace_by_key(raw_before, incoming, OBSERVATION_KEY)
    _, readings = marks.preview_refresh(raw_before, raw_after)
    return marks.reconcile(raw_after, readings)


def rows_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving rows skipped by five-minute builds that use a global high-water mark."""
    return marks.find_late_arriving_rows(export.observations(spark, data_dir))


def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll success rate and failure counts by type for each location and UTC day."""
    return polls.daily_health(
        export.responses(spark, data_dir), export.locations(spark, data_dir)
    )


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each location's five-minute polling schedule."""
    return polls.find_missed_polls(export.responses(spark, data_dir))


def last_good_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed poll with the location's previous successful response."""
    return polls.last_good_response(export.responses(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each active location's data as fresh, stale or never loaded."""
    locations = export.locations(spark, data_dir)
    return coverage.source_freshness(locations, export.observations(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading coverage per city and local day, including days with no readings."""
    return coverage.daily_coverage(export.observations(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all range test violations and return the quarantined rows."""
    quarantine = Quarantine.scratch(spark)
    quarantine.add(
        "readings",
        sensors.find_implausible_readings(export.observations(spark, data_dir)),
    )
    return quarantine.read("readings")


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of constant temperature that span at least six readings and three hours."""
    return sensors.find_stuck_sensor_runs(export.observations(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean temperature with the median for cities within 25 km."""
    return sensors.neighbour_temperatures(export.observations(spark, data_dir))
