"""Approximate quantiles and distinct counts using fixed-size sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sequence,
)

from skyledger.functions.clock import DEFAULT_ZONE, local_date, local_month


def temperature_quantiles(
    raw: DataFrame, accuracy: int = 1000, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and local month.

    Each result is an observed temperature with a relative rank error of at most `1 / accuracy`.
    """
    quantiles = percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    return (
        raw.filter("temperature IS NOT NULL")
        .groupBy("country", local_month("datetime", zone).alias("local_month"))
        .agg(
            count("*").alias("readings"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p05", "p50", "p95"])
            ),
        )
    )


def daily_city_sketches(
    raw: DataFrame, precision: int = 14, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute the reading count and a HyperLogLog `sketch` of reporting cities per local day.

    At the default precision, a sketch uses at most 16 KB and its error is typically within 1%.
    """
    return raw.groupBy(local_date("datetime", zone).alias("local_day")).agg(
        count("*").alias("readings"),
        hll_sketch_agg("city_id", precision).alias("sketch"),
    )


def estimate_distinct_cities(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct city count for an inclusive date range by merging daily sketches."""
    in_range = sketches.filter(col("local_day").between(start_date, end_date))
    return in_range.agg(hll_sketch_estimate(hll_union_agg("sketch", True))).first()[0]


def estimate_reporting_cities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct city counts for each day and the seven-day window ending on that day."""
    week_end = explode(sequence("local_day", date_add("local_day", 6)))
    current_day_filter = "FILTER (WHERE local_day = week_end)"
    return (
        sketches.withColumn("week_end", week_end)
        .groupBy("week_end")
        .agg(
            expr(f"max(readings) {current_day_filter} AS readings"),
            expr(
                f"max(hll_sketch_estimate(sketch)) {current_day_filter} AS cities_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS cities_week"),
        )
        .filter("readings IS NOT NULL")
        .withColumnRenamed("week_end", "local_day")
    )
