"""Per-city time series reports: rolling statistics, episodes, resampling and name history."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, explode, expr, lit, struct, unix_date

from skyledger.functions.clock import DAY, DEFAULT_ZONE, HOUR, local_date, to_micros
from skyledger.measures import is_plausible
from skyledger.operators.sequences import (
    PartialAggregate,
    collapse_runs,
    time_slice,
    with_running_aggregates,
    with_rolling_aggregates,
)
from skyledger.workspace import checkpoint

# Cities report at least this often, so a longer gap is treated as an outage and is not filled.
MAX_GAP = timedelta(hours=6)

_CITY_KEY = ["city_id"]


def rolling_day_temperature(raw: DataFrame) -> DataFrame:
    """Compute the city's trailing 24-hour temperature count, mean, min and max at each reading."""
    aggregates = {
        "readings_24h": PartialAggregate("sum", expr("int(temperature IS NOT NULL)")),
        "sum_24h": PartialAggregate("sum", "temperature"),
        "min_24h": PartialAggregate("min", "temperature"),
        "max_24h": PartialAggregate("max", "temperature"),
    }
    readings = raw.select("city_id", "datetime", "temperature")
    return with_rolling_aggregates(
        readings, _CITY_KEY, "datetime", DAY, aggregates
    ).selectExpr(
        *readings.columns,
        "readings_24h",
        "try_divide(sum_24h, readings_24h) AS mean_24h",
        "min_24h",
        "max_24h",
    )


def daily_mean_temperature(raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute the mean temperature per city and local day, excluding implausible values."""
    return (
        raw.filter(is_plausible("temperature"))
        .groupBy("city_id", local_date("datetime", zone).alias("local_day"))
        .agg(avg("temperature").alias("mean_temperature"))
    )


def daily_temperature_anomaly(
    raw: DataFrame, lookback_days: int = 7, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compare each daily mean with the city's average daily mean over the prior `lookback_days`."""
    baseline_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("local_day"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_mean_temperature(raw, zone)
        .select(
            "*",
            count("*").over(baseline_window).cast("int").alias("baseline_days"),
            avg("mean_temperature").over(baseline_window).alias("baseline"),
        )
        .selectExpr("*", "mean_temperature - baseline AS anomaly")
    )


def condition_episodes(raw: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Sessionize each city's readings, splitting on a condition change or a gap over `max_gap`."""
    episodes = collapse_runs(
        raw.filter("weather_main IS NOT NULL"),
        _CITY_KEY,
        "datetime",
        time_slice("datetime"),
        same=["weather_main"],
        max_gap=max_gap,
        folds={
            "temperature_sum": PartialAggregate("sum", "temperature"),
            "temperatures": PartialAggregate(
                "sum", expr("int(temperature IS NOT NULL)")
            ),
        },
    )
    return episodes.selectExpr(
        "city_id",
        "run_start AS episode_start",
        "run_end AS episode_end",
        "weather_main",
        "run_rows AS readings",
        "try_divide(temperature_sum, temperatures) AS mean_temperature",
    )


def temperature_grid(
    raw: DataFrame, step: timedelta = HOUR, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Resample temperatures at UTC multiples of `step`, interpolating gaps of up to `max_gap`.

    Each reading generates the grid points in the interval (previous timestamp, current timestamp].
    """
    readings = raw.filter("temperature IS NOT NULL").selectExpr(
        "city_id", "datetime", "unix_micros(datetime) AS at", "temperature"
    )
    previous_reading = {
        "previous": PartialAggregate("max", struct("at", "temperature"))
    }
    step_micros = to_micros(step)
    lower_bound = f"IF(at - previous.at <= {to_micros(max_gap)}, previous.at, at - 1)"
    fraction = "(grid - previous.at) / (at - previous.at)"
    interpolated = (
        f"previous.temperature + (temperature - previous.temperature) * ({fraction})"
    )
    return (
        with_running_aggregates(
            readings, _CITY_KEY, "at", time_slice("datetime"), before=previous_reading
        )
        .withColumn(
            "first_grid",
            expr(f"{lower_bound} - pmod({lower_bound}, {step_micros}) + {step_micros}"),
        )
        .filter("first_grid <= at")
        .withColumn("grid", explode(expr(f"sequence(first_grid, at, {step_micros})")))
        .selectExpr(
            "city_id",
            "timestamp_micros(grid) AS grid_time",
            f"IF(grid = at, temperature, {interpolated}) AS temperature",
            "grid != at AS interpolated",
        )
    )


def city_name_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 city dimension with a new version for each name or country change.

    A version is valid from its first reading until the next version starts; the latest is current.
    """
    versions = collapse_runs(
        raw,
        _CITY_KEY,
        "datetime",
        time_slice("datetime"),
        same=["city_name", "country"],
    )
    versions_with_validity = with_running_aggregates(
        checkpoint(versions),
        _CITY_KEY,
        "run_start",
        time_slice("run_start"),
        before={"earlier_versions": PartialAggregate("sum", lit(1))},
        after={"valid_to": PartialAggregate("min", "run_start")},
    )
    return versions_with_validity.selectExpr(
        "city_id",
        "int(coalesce(earlier_versions, 0) + 1) AS version",
        "city_name",
        "country",
        "run_start AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "run_rows AS readings",
    )
