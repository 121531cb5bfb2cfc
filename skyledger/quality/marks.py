"""Audits of the rows that incremental builds load or skip based on the high-water mark.

All cities share one high-water mark, so late-arriving rows, corrections and rows from lagging
cities reach the raw table but not the marts. These audits measure the drift to help decide when a
full refresh is needed.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from skyledger.functions import clock
from skyledger.functions.clock import DEFAULT_ZONE
from skyledger.functions.numbers import round_to_two_decimals
from skyledger.models.layers import (
    OBSERVED_AT,
    staging,
    with_display_values,
    with_local_time,
)
from skyledger.operators.merge import (
    high_water_mark,
    high_water_mark_expr,
    replace_by_key,
)
from skyledger.operators.sequences import (
    PartialAggregate,
    time_slice,
    with_running_aggregates,
)
from skyledger.operators.skew import lookup_join

_GRAIN = ["id_cidade", OBSERVED_AT]


def preview_refresh(
    initial_raw: DataFrame, raw: DataFrame, zone: str = DEFAULT_ZONE
) -> tuple[DataFrame, DataFrame]:
    """Compute the intermediate table and the readings mart without writing them.

    Simulates a full build from `initial_raw` followed by one incremental refresh from `raw`.
    """
    existing = with_local_time(staging(initial_raw), zone)
    watermark = high_water_mark(existing, OBSERVED_AT)
    incremental_raw = raw.filter(
        clock.is_after_local_time(col("datetime"), watermark, zone)
    )
    delta = with_local_time(staging(incremental_raw), zone)
    mart = existing.unionByName(
        delta.filter(col(OBSERVED_AT) > clock.timestamp_ntz_literal(watermark))
    )
    return replace_by_key(existing, delta, _GRAIN), with_display_values(mart)


def layer_counts(
    raw: DataFrame,
    intermediate: DataFrame,
    readings: DataFrame,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return the row count and high-water mark of the raw, intermediate and mart layers."""
    layers = {
        "raw": with_local_time(staging(raw), zone),
        "intermediate": intermediate,
        "mart": readings,
    }
    agg_exprs = [
        count("*").alias("row_count"),
        high_water_mark_expr(OBSERVED_AT).alias("high_water_mark"),
    ]
    reports = (
        df.agg(lit(name).alias("layer"), *agg_exprs) for name, df in layers.items()
    )
    return reduce(DataFrame.union, reports)


def reconcile(
    raw: DataFrame, readings: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return keys that are `missing` from the readings mart or have a `stale` temperature there."""
    columns = [*_GRAIN, "celsius", "is_raw"]
    local_time = clock.to_local_timestamp("datetime", zone)
    celsius = round_to_two_decimals(col("temperature"))
    combined = (
        raw.select("city_id", local_time, celsius, lit(True))
        .union(readings.select(*_GRAIN, "temperatura_celsius", lit(False)))
        .toDF(*columns)
    )
    comparison = combined.groupBy(*_GRAIN).agg(
        expr("count_if(is_raw) AS raw_rows"),
        expr("count_if(NOT is_raw) AS mart_rows"),
        expr("sum(celsius) FILTER (WHERE is_raw) AS raw_temperature"),
        expr("sum(celsius) FILTER (WHERE NOT is_raw) AS mart_temperature"),
    )
    finding_sql = """CASE WHEN mart_rows < raw_rows THEN 'missing'
                      WHEN raw_temperature IS DISTINCT FROM mart_temperature THEN 'stale' END"""
    measure_columns = comparison.columns[len(_GRAIN) :]
    findings = comparison.selectExpr(
        *_GRAIN, f"{finding_sql} AS finding", *measure_columns
    )
    return findings.filter("finding IS NOT NULL")


def find_late_arriving_rows(
    raw: DataFrame, interval: timedelta = timedelta(minutes=5), zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return raw rows that were at or below the high-water mark at the first build after ingestion.

    Assumes one build every `interval`, aligned to UTC. High-water marks are computed from one
    aggregate row per build, which avoids a global sort of the history.
    """
    arrivals = raw.select(
        "city_id",
        "datetime",
        clock.time_bucket_start(
            clock.time_bucket_index("ingested_at", interval) + 1, interval
        ).alias("build_at"),
        clock.to_local_timestamp("datetime", zone).alias("local_time"),
    )
    builds = arrivals.groupBy("build_at").agg(F.max("local_time").alias("newest"))
    day_slice = time_slice("build_at", clock.DAY)
    watermarks = with_running_aggregates(
        builds,
        [],
        "build_at",
        day_slice,
        before={"mark": PartialAggregate("max", "newest")},
    )
    lag_seconds = clock.local_seconds_between(col("local_time"), col("mark"))
    return (
        lookup_join(
            arrivals,
            watermarks.select("build_at", "mark"),
            ["build_at"],
            spread_by="datetime",
        )
        .filter("local_time <= mark")
        .select(*arrivals.columns, "mark", lag_seconds.alias("seconds_behind"))
    )
