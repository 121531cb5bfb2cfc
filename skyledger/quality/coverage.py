"""Freshness and completeness checks for each city's data."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    hour,
    lead,
    lit,
    unix_seconds,
    when,
)

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    HOUR,
    local_date,
    seconds,
    to_local_timestamp,
)


def source_freshness(
    locations: DataFrame, raw: DataFrame, stale_after: timedelta = HOUR
) -> DataFrame:
    """Classify each active location's city as `fresh`, `stale` or `never` loaded.

    Lag is measured against the latest observation across all cities, so the result does not
    depend on when the check runs.
    """
    latest_per_city = raw.groupBy("city_id").agg(
        F.max("datetime").alias("last_observed"),
        F.max("ingested_at").alias("last_ingested"),
    )
    max_observed = raw.agg(F.max("datetime")).scalar()
    lag_seconds = col("seconds_behind")
    state = (
        when(lag_seconds.isNull(), "never")
        .when(lag_seconds > seconds(stale_after), "stale")
        .otherwise("fresh")
    )
    return (
        locations.filter("active")
        .join(latest_per_city, "city_id", "left")
        .select("location_id", "city_id", "last_observed", "last_ingested")
        .withColumn(
            "seconds_behind", unix_seconds(max_observed) - unix_seconds("last_observed")
        )
        .withColumn("state", state)
    )


def daily_coverage(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count readings and hours covered per city and local day, zero-filling gaps between days."""
    hour_bit = call_function(
        "shiftleft", lit(1), hour(to_local_timestamp("datetime", zone))
    )
    daily_counts = raw.groupBy(
        "city_id", local_date("datetime", zone).alias("observed_day")
    ).agg(
        count("*").alias("readings"),
        count("temperature").alias("with_temperature"),
        bit_count(bit_or(hour_bit)).alias("hours_covered"),
    )
    # Explode each observed day to cover the missing days after it, avoiding a date spine join.
    next_day = lead("observed_day").over(
        Window.partitionBy("city_id").orderBy("observed_day")
    )
    date_range_expr = (
        "sequence(observed_day, coalesce(date_sub(next_day, 1), observed_day))"
    )
    count_exprs = (
        f"IF(local_day = observed_day, {name}, 0) AS {name}"
        for name in daily_counts.columns[2:]
    )
    return (
        daily_counts.withColumn("next_day", next_day)
        .withColumn("local_day", explode(expr(date_range_expr)))
        .selectExpr("city_id", "local_day", *count_exprs)
    )
