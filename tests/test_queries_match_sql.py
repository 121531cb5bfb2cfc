"""Compare every deterministic query with independently written DuckDB reference SQL."""

import pytest

from skyledger.analytics import duckdb_sql as analytics_sql
from skyledger.analytics import queries as analytics
from skyledger.models import duckdb_sql as models_sql
from skyledger.models import queries as models
from skyledger.payloads import duckdb_sql as payloads_sql
from skyledger.payloads import queries as payloads
from skyledger.plans import duckdb_sql as plans_sql
from skyledger.quality import duckdb_sql as quality_sql
from skyledger.quality import queries as quality
from skyledger.streaming import queries as streaming
from tests.comparing import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    payloads.gate_responses: payloads_sql.RESPONSE_VALIDATION,
    payloads.transform_responses: payloads_sql.RESPONSE_OBSERVATIONS,
    payloads.transform_saved_files: payloads_sql.SAVED_FILE_OBSERVATIONS,
    payloads.normalize_archive: payloads_sql.ARCHIVE_OBSERVATIONS,
    payloads.flatten_payloads: payloads_sql.FLAT_PAYLOADS,
    payloads.preview_payloads: payloads_sql.FIRST_FLAT_PAYLOADS,
    payloads.strict_payload_check: payloads_sql.MISSING_FIELDS,
    payloads.profile_payload_fields: payloads_sql.FIELD_PROFILE,
    payloads.payload_schema_drift: payloads_sql.SCHEMA_DRIFT,
    models.staging_observations: models_sql.STAGING,
    models.intermediate_observations: models_sql.INTERMEDIATE,
    models.readings_mart: models_sql.READINGS,
    models.daily_city_mart: models_sql.DAILY_CITY,
    models.latest_observations: models_sql.LATEST_OBSERVATIONS,
    models.latest_readings: models_sql.LATEST_READINGS,
    models.latest_days: models_sql.LATEST_DAYS,
    quality.run_data_tests: quality_sql.DATA_TEST_RESULTS,
    quality.duplicate_grain_keys: quality_sql.DUPLICATE_GRAIN_KEYS,
    quality.profile_raw_columns: quality_sql.RAW_COLUMN_PROFILE,
    quality.validate_handoff_batches: quality_sql.BATCH_VALIDATION,
    quality.upsert_change_report: quality_sql.UPSERT_CHANGES,
    quality.observation_revisions: quality_sql.OBSERVATION_REVISIONS,
    quality.layer_row_counts: quality_sql.LAYER_ROW_COUNTS,
    quality.reconcile_raw_with_mart: quality_sql.RAW_MART_RECONCILIATION,
    quality.rows_missed_by_mark: quality_sql.LATE_ARRIVING_ROWS,
    quality.poll_health_daily: quality_sql.DAILY_POLL_HEALTH,
    quality.missed_polls: quality_sql.MISSED_POLLS,
    quality.last_good_response: quality_sql.LAST_GOOD_RESPONSES,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.daily_coverage: quality_sql.DAILY_COVERAGE,
    quality.implausible_readings: quality_sql.IMPLAUSIBLE_READINGS,
    quality.stuck_sensor_runs: quality_sql.STUCK_SENSOR_RUNS,
    quality.neighbour_temperature_check: quality_sql.NEIGHBOUR_TEMPERATURES,
    analytics.hourly_city_mart: analytics_sql.HOURLY_CITY,
    analytics.hour_of_day_profile: analytics_sql.HOUR_OF_DAY_PROFILE,
    analytics.day_night_temperature: analytics_sql.DAY_NIGHT_TEMPERATURE,
    analytics.monthly_drilldown: analytics_sql.MONTHLY_DRILLDOWN,
    analytics.wind_rose: analytics_sql.WIND_ROSE,
    analytics.daily_in_city_zone: analytics_sql.DAILY_IN_CITY_ZONE,
    analytics.current_conditions: analytics_sql.CURRENT_CONDITIONS,
    analytics.hottest_cities_per_day: analytics_sql.HOTTEST_CITIES,
    analytics.sample_readings_per_city: analytics_sql.SAMPLE_PER_CITY,
    analytics.rolling_day_temperature: analytics_sql.ROLLING_DAY_TEMPERATURE,
    analytics.daily_temperature_anomaly: analytics_sql.DAILY_TEMPERATURE_ANOMALY,
    analytics.condition_episodes: analytics_sql.CONDITION_EPISODES,
    analytics.hourly_grid_fill: analytics_sql.HOURLY_TEMPERATURE_GRID,
    analytics.city_name_history: analytics_sql.CITY_NAME_HISTORY,
    analytics.daily_rainfall: analytics_sql.DAILY_RAINFALL,
    analytics.daily_condition_mix: analytics_sql.DAILY_CONDITION_MIX,
    analytics.station_sharing_groups: analytics_sql.STATION_SHARING_GROUPS,
    analytics.rain_systems: analytics_sql.RAIN_SYSTEMS,
}


def test_streaming_ingest_matches_batch_ingest_except_for_ingested_at(spark, odd_dir):
    raw_df = streaming.stream_recurring_ingest(spark, odd_dir)
    expected_sql = f"SELECT * EXCLUDE (ingested_at) FROM ({plans_sql.RAW_AFTER_INGEST})"
    assert_matches_sql(raw_df.drop("ingested_at"), expected_sql, odd_dir)
    assert raw_df.filter("ingested_at IS NULL").isEmpty()
