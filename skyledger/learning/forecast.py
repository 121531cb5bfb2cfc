"""Forecast each city's next-day mean temperature from its daily history.

A single model covers all cities. It predicts the change from today's mean using lagged and rolling
mean differences, along with evening and night temperature anomalies.
"""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, hour, isnotnull

from skyledger.functions.clock import DEFAULT_ZONE, local_date, to_local_timestamp
from skyledger.learning.linear import LinearModel, fit
from skyledger.measures import is_plausible


def _mean_over(column: str, first: int, last: int) -> str:
    """Build SQL for a per-city window average over days `first` to `last` from the current day."""
    frame = f"RANGE BETWEEN {first} FOLLOWING AND {last} FOLLOWING"
    return f"avg({column}) OVER (PARTITION BY city_id ORDER BY unix_date(day) {frame})"


_FEATURES = {
    "to_yesterday": f"{_mean_over('today', -1, -1)} - today",
    "to_two_days_ago": f"{_mean_over('today', -2, -2)} - today",
    "to_week": f"{_mean_over('today', -6, 0)} - today",
    "to_four_weeks": f"{_mean_over('today', -27, 0)} - today",
    "evening_anomaly": f"evening - {_mean_over('evening', -27, 0)}",
    "night_anomaly": f"night - {_mean_over('night', -27, 0)}",
}


def build_daily_features(raw_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Build one feature row per city and `local_day` that follows an observed day.

    The features and `previous` use only earlier days. `actual` is the mean temperature on
    `local_day`, or null if that day has no observations.
    """
    daily_df = (
        raw_df.filter(is_plausible("temperature"))
        .withColumn("hour", hour(to_local_timestamp("datetime", zone)))
        .groupBy("city_id", local_date("datetime", zone).alias("day"))
        .agg(
            expr("avg(temperature) AS today"),
            expr("avg(temperature) FILTER (WHERE hour >= 18) AS evening"),
            expr("avg(temperature) FILTER (WHERE hour < 6) AS night"),
        )
    )
    return daily_df.selectExpr(
        "city_id",
        "date_add(day, 1) AS local_day",
        f"{_mean_over('today', 1, 1)} AS actual",
        "today AS previous",
        *(f"{formula} AS {name}" for name, formula in _FEATURES.items()),
    )


def train(features_df: DataFrame, cutoff: date) -> LinearModel:
    """Fit the model on labelled rows from `build_daily_features` dated before `cutoff`."""
    train_df = features_df.filter(isnotnull("actual") & (col("local_day") < cutoff))
    return fit(train_df, list(_FEATURES), expr("actual - previous"))


def predict(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return a `forecast` for each row from `build_daily_features`."""
    forecast = (col("previous") + model.score()).alias("forecast")
    return features_df.select("city_id", "local_day", "actual", "previous", forecast)


def evaluate_forecasts(forecasts_df: DataFrame) -> Row:
    """Return the mean absolute error of the `model` and of a previous-day `baseline`."""
    return forecasts_df.selectExpr(
        "count(actual) AS examples",
        "avg(abs(forecast - actual)) AS model",
        "avg(abs(previous - actual)) AS baseline",
    ).first()
