"""Sensor fault detection: out-of-range values, stuck values and deviations from nearby stations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, max_by

from skyledger.functions.clock import DEFAULT_ZONE, local_date, to_micros
from skyledger.measures import RANGE_TESTS, fails_range_test
from skyledger.operators.proximity import neighbourhood_median
from skyledger.operators.sequences import collapse_runs, time_slice
from skyledger.workspace import checkpoint


def find_implausible_readings(raw: DataFrame) -> DataFrame:
    """Return one row per observation and failed range test. Null values never fail a test."""
    violation_exprs = (
        f"IF({is_out_of_range}, double({column}), NULL) AS {rule}"
        for rule, (is_out_of_range, column) in RANGE_TESTS.items()
    )
    invalid = raw.filter(fails_range_test()).selectExpr(
        "city_id", "datetime", *violation_exprs
    )
    unpivoted = invalid.unpivot(
        ["city_id", "datetime"], list(RANGE_TESTS), "rule", "observed"
    )
    return unpivoted.filter("observed IS NOT NULL")


def find_stuck_sensor_runs(
    raw: DataFrame, min_readings: int = 6, min_duration: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Return constant-temperature runs per city that reach `min_readings` and `min_duration`."""
    readings = raw.filter("temperature IS NOT NULL")
    runs = collapse_runs(
        readings, ["city_id"], "datetime", time_slice("datetime"), ["temperature"]
    )
    return runs.filter(
        f"run_rows >= {min_readings} "
        f"AND unix_micros(run_end) - unix_micros(run_start) >= {to_micros(min_duration)}"
    ).selectExpr(
        "city_id", "run_start", "run_end", "temperature", "run_rows AS readings"
    )


def neighbour_temperatures(
    raw: DataFrame, radius_km: float = 25.0, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each city's daily mean temperature and the exact median for cities within `radius_km`.

    A city's position is taken from its latest reading with valid coordinates.
    """
    positions = (
        raw.filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .groupBy(col("city_id").alias("id"))
        .agg(
            *(
                max_by(name, "datetime").alias(name)
                for name in ("latitude", "longitude")
            )
        )
    )
    daily_means = (
        raw.filter("temperature IS NOT NULL")
        .groupBy(
            col("city_id").alias("id"), local_date("datetime", zone).alias("period")
        )
        .agg(avg("temperature").alias("value"))
    )
    return neighbourhood_median(
        positions, checkpoint(daily_means), radius_km
    ).selectExpr(
        "id AS city_id",
        "period AS local_day",
        "value AS mean_temperature",
        "neighbours",
        "median AS neighbour_median",
    )
