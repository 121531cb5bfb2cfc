"""Queries that compute the models directly from an export, without materializing them."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import latest, layers
from skyledger.rehearsal import RUN_TIME
from skyledger.sources import export


def staging_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw columns under their warehouse names, read through a temporary view."""
    raw_view = f"weather_observations_{uuid.uuid4().hex}"
    export.observations(spark, data_dir).createTempView(raw_view)
    spark.sql(
        f"CREATE TEMPORARY VIEW stg_{raw_view} AS {layers.staging_view_sql(raw_view)}"
    )
    return spark.table(f"stg_{raw_view}")


def intermediate_observations(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Return all observations with local time, hour and day grains, surrogate key and load time."""
    return layers.intermediate(
        layers.staging(export.observations(spark, data_dir)), run_at
    )


def readings_mart(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Return the readings fact table: one row per observation, formatted for display."""
    return layers.readings(intermediate_observations(spark, data_dir, run_at))


def daily_city_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, humidity, wind and reading counts per city and local day."""
    return layers.daily_city_from_raw(export.observations(spark, data_dir))


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 rows of the intermediate model."""
    return latest.latest_observations(export.observations(spark, data_dir))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 rows of the readings mart."""
    return latest.latest_readings(export.observations(spark, data_dir))


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 rows of the daily mart."""
    return latest.latest_days(daily_city_mart(spark, data_dir))
