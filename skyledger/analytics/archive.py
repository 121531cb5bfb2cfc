"""Reports on fields found only in the nested payloads: rainfall and secondary conditions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, timestamp_seconds

from skyledger.functions import clock
from skyledger.functions.clock import DEFAULT_ZONE, HOUR
from skyledger.operators.ranking import latest_per_key
from skyledger.sources.quarantine import Quarantine

# Timestamps are 64-bit microseconds. Leave a one-day margin at each end for time zone conversion.
_MAX_VALID_EPOCH_SECOND = 2**63 // 10**6 - clock.seconds(clock.DAY)
_HAS_VALID_TIMESTAMP = (
    f"dt BETWEEN {-_MAX_VALID_EPOCH_SECOND} AND {_MAX_VALID_EPOCH_SECOND}"
)


def daily_rainfall(archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Aggregate rainfall per city and local day.

    Each payload covers the preceding hour, so only the latest one per clock hour is used. Hours
    without a payload are not imputed.
    """
    payloads = _get_dated_payloads(archive, zone).withColumns(
        {
            "hour": clock.time_bucket_index("datetime", HOUR),
            "mm": expr("greatest(nanvl(rain.`1h`, 0D), 0D)"),
        }
    )
    return (
        latest_per_key(payloads, ["city_id", "hour"], ["dt", "seq"])
        .groupBy("city_id", "local_day")
        .agg(
            expr("count(*) AS hours_reported"),
            expr("count_if(mm > 0) AS wet_hours"),
            expr("sum(mm) AS rain_mm"),
            expr("max(mm) AS peak_mm"),
        )
    )


def daily_condition_mix(archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count observations listing each condition, and listing it first, per city and local day."""
    payloads = _get_dated_payloads(archive, zone).withColumn(
        "conditions", col("weather.main")
    )
    # Add a null condition to every observation so its count gives the daily total without a join.
    conditions_with_null = (
        "array_union(coalesce(conditions, array()), array(string(NULL)))"
    )
    counts = (
        latest_per_key(payloads, ["city_id", "dt"], ["seq"])
        .withColumn("weather_main", explode(expr(conditions_with_null)))
        .groupBy("city_id", "local_day", "weather_main")
        .agg(
            expr("count(*) AS observations"),
            expr("count_if(weather_main = get(conditions, 0)) AS as_first"),
        )
    )
    daily_total = F.max("observations").over(Window.partitionBy("city_id", "local_day"))
    shares = counts.withColumn("share", col("observations") / daily_total)
    return shares.filter("weather_main IS NOT NULL")


def quarantine_invalid_timestamps(archive: DataFrame, quarantine: Quarantine) -> None:
    """Quarantine payloads with out-of-range timestamps under `undatable_payloads`."""
    out_of_range = archive.filter(
        f"id IS NOT NULL AND NOT ({_HAS_VALID_TIMESTAMP})"
    ).select("seq", "id", "dt")
    reason = lit("dt is more than 290,000 years from 1970")
    quarantine.add("undatable_payloads", out_of_range.withColumn("reason", reason))


def _get_dated_payloads(archive: DataFrame, zone: str) -> DataFrame:
    """Return payloads with a city id and a timestamp in Spark's range, adding the local date."""
    event_time = timestamp_seconds("dt")
    return archive.filter(f"id IS NOT NULL AND {_HAS_VALID_TIMESTAMP}").withColumns(
        {
            "city_id": col("id"),
            "datetime": event_time,
            "local_day": clock.local_date(event_time, zone),
        }
    )
