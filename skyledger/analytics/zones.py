"""Daily mart that uses each city's time zone for day boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, min_by

from skyledger.functions.clock import DEFAULT_ZONE, local_date
from skyledger.functions.sql_text import string_literal
from skyledger.operators.skew import lookup_join

# IANA names missing from Java's available zone ids, mapped to their canonical zones.
_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def city_zones(locations: DataFrame) -> DataFrame:
    """Return the `zone_name` of each city's lowest `location_id`, if it is an exact IANA name."""
    valid_zones = ", ".join(
        map(string_literal, _get_available_zone_names(locations.sparkSession))
    )
    return (
        locations.filter("city_id IS NOT NULL")
        .groupBy("city_id")
        .agg(min_by("zone_name", "location_id").alias("zone_name"))
        .filter(f"zone_name IN ({valid_zones})")
    )


def daily_in_city_zone(
    raw: DataFrame, locations: DataFrame, default_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Aggregate readings per city and day in its time zone, falling back to `default_zone`."""
    readings_with_zone = lookup_join(
        raw, city_zones(locations), ["city_id"], spread_by="datetime", how="left"
    )
    when_clauses = " ".join(
        f"WHEN '{alias}' THEN '{name}'" for alias, name in _ALIASES.items()
    )
    java_zone = expr(f"CASE zone_name {when_clauses} ELSE zone_name END")
    return (
        readings_with_zone.fillna(default_zone, ["zone_name"])
        .groupBy(
            "city_id", local_date("datetime", java_zone).alias("local_day"), "zone_name"
        )
        .agg(
            avg("temperature").alias("mean_temperature"),
            F.min("temp_min").alias("min_temperature"),
            F.max("temp_max").alias("max_temperature"),
            avg("humidity").alias("mean_humidity"),
            avg("wind_speed").alias("mean_wind_speed"),
            count("*").alias("readings"),
        )
    )


def _get_available_zone_names(spark: SparkSession) -> list[str]:
    """Return supported time zone names, querying the JVM because it performs the conversions."""
    jvm = spark._jvm
    names = jvm.String.join(" ", jvm.java.time.ZoneId.getAvailableZoneIds()).split()
    return sorted(
        {*_ALIASES, *(name for name in names if not name.startswith("SystemV/"))}
    )
