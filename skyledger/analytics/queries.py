"""Report queries over an export. Materialized tables are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    archive,
    networks,
    rollups,
    selections,
    series,
    sketches,
    zones,
)
from skyledger.sources import export
from skyledger.sources.quarantine import Quarantine
from skyledger.workspace import scratch_path, materialize


def hourly_city_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings per city and local hour, including the most frequent condition."""
    return rollups.hourly_city(export.observations(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's typical temperature and humidity by hour of day."""
    return rollups.hour_of_day_profile(export.observations(spark, data_dir))


def day_night_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daytime and nighttime temperatures per city and day."""
    return rollups.day_night_temperature(export.observations(spark, data_dir))


def monthly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings by month, country and city, with subtotals and a grand total."""
    return rollups.monthly_drilldown(export.observations(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per city and direction."""
    return rollups.wind_rose(export.observations(spark, data_dir))


def daily_in_city_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart using each city's time zone for day boundaries."""
    raw = export.observations(spark, data_dir)
    return zones.daily_in_city_zone(raw, export.locations(spark, data_dir))


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest observation, with the previous timestamp and temperature."""
    return selections.current_conditions(export.observations(spark, data_dir))


def hottest_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest cities per country and day."""
    return selections.hottest_cities(export.observations(spark, data_dir))


def sample_readings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 100 readings per city, with sampling weights."""
    return selections.sample_per_city(export.observations(spark, data_dir))


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour temperature statistics for each reading."""
    return series.rolling_day_temperature(export.observations(spark, data_dir))


def daily_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean temperature with its average over the previous seven days."""
    return series.daily_temperature_anomaly(export.observations(spark, data_dir))


def condition_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings into episodes of the same condition, such as continuous rain."""
    return series.condition_episodes(export.observations(spark, data_dir))


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures hourly, interpolating gaps of up to six hours."""
    return series.temperature_grid(export.observations(spark, data_dir))


def city_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the SCD Type 2 city dimension."""
    dimension = series.city_name_history(export.observations(spark, data_dir))
    return materialize(dimension, scratch_path(spark, "city-dimension"))


def daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall per city from archived payloads, deduplicated by hour."""
    return archive.daily_rainfall(_read_validated_archive(spark, data_dir))


def daily_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conditions per city and day, including secondary ones that the transform drops."""
    return archive.daily_condition_mix(_read_validated_archive(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and month."""
    return sketches.temperature_quantiles(export.observations(spark, data_dir))


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting cities per day and trailing week from stored daily sketches."""
    daily_sketches = sketches.daily_city_sketches(export.observations(spark, data_dir))
    return sketches.estimate_reporting_cities(
        materialize(daily_sketches, scratch_path(spark, "city-sketches"))
    )


def station_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities that share stations and whose readings are therefore not independent."""
    return networks.station_sharing_groups(export.observations(spark, data_dir))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain across cities and hours as connected components of wet grid cells."""
    return networks.rain_systems(export.observations(spark, data_dir))


def _read_validated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads = export.archive(spark, data_dir)
    archive.quarantine_invalid_timestamps(payloads, Quarantine.scratch(spark))
    return payloads
