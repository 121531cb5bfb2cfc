"""Readers for an export: a folder that contains each input table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schema
from skyledger.sources.handoff import read_handoff


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table written by previous loads, with one row per city and timestamp."""
    return spark.read.schema(schema.RAW_SCHEMA).parquet(
        f"{data_dir}/weather_observations.parquet"
    )


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API responses that have not been loaded yet."""
    return spark.read.schema(schema.RESPONSE_SCHEMA).parquet(
        f"{data_dir}/api_responses.parquet"
    )


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of locations to poll."""
    return spark.read.schema(schema.LOCATION_SCHEMA).parquet(
        f"{data_dir}/locations.parquet"
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of saved response files, one response per file."""
    return spark.read.schema(schema.DOCUMENT_SCHEMA).parquet(
        f"{data_dir}/saved_documents.parquet"
    )


def handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the normalised batches staged between the transform and load steps."""
    return read_handoff(spark, f"{data_dir}/handoff_rows.parquet")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed, nested payloads that were never loaded, without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/payload_archive.parquet")
