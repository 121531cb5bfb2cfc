"""Data tests for the warehouse models, and diagnostics for uniqueness failures."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds, when

from skyledger.functions.clock import DEFAULT_ZONE, to_local_timestamp
from skyledger.functions.keys import grain_key
from skyledger.models.layers import GRAIN_KEY, OBSERVED_AT
from skyledger.operators.assertions import NOT_NULL, UNIQUE, DataTest, run_tests
from skyledger.sources.quarantine import Quarantine

DECLARED_TESTS = (
    DataTest("staging", "id_cidade", NOT_NULL),
    DataTest("staging", OBSERVED_AT, NOT_NULL),
    DataTest("intermediate", GRAIN_KEY, NOT_NULL),
    DataTest("intermediate", GRAIN_KEY, UNIQUE),
    DataTest("intermediate", "id_cidade", NOT_NULL),
    DataTest("intermediate", OBSERVED_AT, NOT_NULL),
    DataTest("readings", GRAIN_KEY, NOT_NULL),
    DataTest("readings", GRAIN_KEY, UNIQUE),
)


def run_declared_tests(
    staging: DataFrame, intermediate: DataFrame, readings: DataFrame
) -> DataFrame:
    """Run every declared test, even if some fail, and return one result row per test."""
    relations = {"staging": staging, "intermediate": intermediate, "readings": readings}
    return run_tests(relations, DECLARED_TESTS)


def store_failures(
    relations: Mapping[str, DataFrame], results: Iterable[Row], quarantine: Quarantine
) -> None:
    """Quarantine the failing rows of each failed test under `<model>_<column>_<test>`."""
    for result in results:
        if not result.passed:
            test = DataTest(result.model, result.column_name, result.test)
            test_name = f"{test.model}_{test.column}_{test.kind}"
            quarantine.add(test_name, test.failures(relations[test.model]))


def find_duplicate_grain_keys(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return surrogate keys shared by multiple raw rows, with their first and last timestamps.

    `cause` is `same_second` if the timestamps differ only in fractional seconds, and
    `clock_change` otherwise.
    """
    return (
        raw.select("city_id", to_local_timestamp("datetime", zone), "datetime")
        .toDF("id_cidade", OBSERVED_AT, "datetime")
        .groupBy("id_cidade", OBSERVED_AT)
        .agg(
            count("*").alias("row_count"),
            F.min("datetime").alias("first_instant"),
            F.max("datetime").alias("last_instant"),
        )
        .filter("row_count > 1")
        .select(
            grain_key(col("id_cidade"), col(OBSERVED_AT)).alias(GRAIN_KEY),
            "*",
            when(
                unix_seconds("first_instant") == unix_seconds("last_instant"),
                "same_second",
            )
            .otherwise("clock_change")
            .alias("cause"),
        )
    )
