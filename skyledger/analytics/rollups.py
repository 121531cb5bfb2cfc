"""Aggregations of readings by hour, day, month and wind direction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, hour, lit, mode, when

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    truncate_to_hour,
    local_date,
    local_month,
    to_local_timestamp,
)
from skyledger.operators.ranking import with_median

WIND_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def hourly_city(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute means, maximum gust and most frequent condition per city and local hour."""
    local_hour = truncate_to_hour(to_local_timestamp("datetime", zone))
    return raw.groupBy("city_id", local_hour.alias("local_hour")).agg(
        count("*").alias("readings"),
        avg("temperature").alias("mean_temperature"),
        avg("humidity").alias("mean_humidity"),
        F.max("wind_gust").alias("max_wind_gust"),
        mode("weather_main", deterministic=True).alias("main_condition"),
    )


def hour_of_day_profile(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Aggregate temperature and humidity per city and local hour of day, across all days."""
    grain = ["city_id", "hour_of_day"]
    histogram = (
        raw.withColumn("hour_of_day", hour(to_local_timestamp("datetime", zone)))
        .groupBy(*grain, "temperature")
        .agg(
            count("*").alias("times"),
            F.sum("humidity").alias("humidity_sum"),
            count("humidity").alias("humidities"),
        )
    )
    temperature_count = "sum(times) FILTER (WHERE temperature IS NOT NULL)"
    return (
        with_median(histogram, grain, "temperature", "times")
        .groupBy(*grain)
        .agg(
            expr("sum(times) AS readings"),
            expr(f"sum(temperature * times) / {temperature_count} AS mean_temperature"),
            expr("max(median) AS median_temperature"),
            expr("try_divide(sum(humidity_sum), sum(humidities)) AS mean_humidity"),
        )
    )


def day_night_temperature(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute daytime and nighttime reading counts and mean temperatures per city and local day.

    Each reading is classified using its own sunrise and sunset times.
    """
    is_daylight = when(
        expr("sunrise IS NOT NULL AND sunset IS NOT NULL"),
        expr("datetime >= sunrise AND datetime < sunset"),
    )
    return (
        raw.withColumn("is_daylight", is_daylight)
        .groupBy("city_id", local_date("datetime", zone).alias("local_day"))
        .agg(
            expr("count_if(is_daylight) AS daylight_readings"),
            expr("count_if(NOT is_daylight) AS night_readings"),
            expr("count_if(is_daylight IS NULL) AS unknown_readings"),
            expr("avg(temperature) FILTER (WHERE is_daylight) AS daylight_temperature"),
            expr(
                "avg(temperature) FILTER (WHERE NOT is_daylight) AS night_temperature"
            ),
        )
    )


def monthly_drilldown(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Roll up readings to each `level`: city, country, month and total.

    Pre-aggregates to one row per city and month so grouping sets do not expand every reading.
    """
    month, country, city = grain = ["local_month", "country", "city_id"]
    city_months = (
        raw.withColumn(month, local_month("datetime", zone))
        .groupBy(*grain)
        .agg(
            count("*").alias("readings"),
            F.sum("temperature").alias("temperature_sum"),
            count("temperature").alias("temperatures"),
            F.min("temp_min").alias("temp_min"),
            F.max("temp_max").alias("temp_max"),
        )
    )
    agg_exprs = [
        expr("coalesce(sum(readings), 0) AS readings"),
        expr("count(DISTINCT city_id) AS cities"),
        expr("try_divide(sum(temperature_sum), sum(temperatures)) AS mean_temperature"),
        expr("min(temp_min) AS min_temperature"),
        expr("max(temp_max) AS max_temperature"),
    ]
    level = "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'month' END AS level"
    monthly = city_months.groupingSets(
        [grain, [month, country], [month]], month, country, city
    )
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    grand_total = city_months.agg(lit("total").alias("level"), *agg_exprs)
    return (
        monthly.agg(expr(level), *agg_exprs)
        .unionByName(grand_total, allowMissingColumns=True)
        .select("level", *grain, *grand_total.columns[1:])
    )


def wind_rose(raw: DataFrame) -> DataFrame:
    """Compute each city's wind frequency and speed in eight sectors, excluding calm readings."""
    sector_width = 360 / len(WIND_SECTORS)
    when_clauses = " ".join(
        f"WHEN wind_deg < {(index + 0.5) * sector_width} THEN '{name}'"
        for index, name in enumerate(WIND_SECTORS)
    )
    sectors = (
        raw.filter("wind_speed > 0 AND wind_deg BETWEEN 0 AND 360")
        .groupBy(
            "city_id",
            expr(f"CASE {when_clauses} ELSE '{WIND_SECTORS[0]}' END AS sector"),
        )
        .agg(
            count("*").alias("readings"),
            avg("wind_speed").alias("mean_speed"),
            F.max("wind_gust").alias("max_gust"),
        )
    )
    share = col("readings") / F.sum("readings").over(Window.partitionBy("city_id"))
    return sectors.select(
        "city_id", "sector", "readings", share.alias("share"), "mean_speed", "max_gust"
    )
