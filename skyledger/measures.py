"""Valid physical ranges for weather measures, and the conditions classified as rain."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Inclusive (min, max) bounds, in the raw table's metric units.
LIMITS = {
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "wind_speed": (0, 120),
    "wind_deg": (0, 360),
    "clouds": (0, 100),
}

# Test name -> (SQL predicate that is true for a failing reading, offending column).
RANGE_TESTS = {
    **{
        name: (f"{name} NOT BETWEEN {lo} AND {hi}", name)
        for name, (lo, hi) in LIMITS.items()
    },
    "min_above_max": ("temp_min > temp_max", "temp_min"),
}

WET_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")


def is_plausible(*measures: str) -> Column:
    """Check that all given measures are non-null and within their limits."""
    return expr(
        " AND ".join("{} BETWEEN {} AND {}".format(m, *LIMITS[m]) for m in measures)
    )


def fails_range_test() -> Column:
    """Check whether a reading fails any range test. Nulls do not count as failures."""
    return expr(
        f"({' OR '.join(predicate for predicate, _ in RANGE_TESTS.values())}) IS TRUE"
    )


def is_wet() -> Column:
    """Check whether a reading reports any kind of rain; null if its condition is null."""
    return col("weather_main").isin(*WET_CONDITIONS)
