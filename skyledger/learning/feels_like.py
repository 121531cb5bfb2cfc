"""Impute missing feels-like temperatures from temperature, humidity and wind speed."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit

from skyledger.learning.linear import LinearModel, fit
from skyledger.measures import is_plausible

# Humidity affects the feels-like temperature through vapour pressure (hPa, Magnus formula), and
# wind chill is stronger at lower temperatures.
_DERIVED_FEATURES = {
    "vapour_pressure": "humidity / 100 * 6.105 * exp(17.27 * temperature / (237.7 + temperature))",
    "wind_by_temperature": "wind_speed * temperature / 10",
}
_INPUT_COLUMNS = ("temperature", "humidity", "wind_speed")


def train(
    raw_df: DataFrame,
    cutoff: datetime,
    huber_delta: float = 3.0,
    num_iterations: int = 2,
) -> LinearModel:
    """Fit the difference between feels-like and measured temperature on readings before `cutoff`.

    Uses Huber loss to limit the influence of sensor faults: each iteration downweights readings
    whose previous residual exceeds `huber_delta` degrees, in inverse proportion to that residual.
    """
    train_df = _prepare_features(raw_df).filter(
        isnotnull("feels_like") & (col("datetime") < cutoff)
    )
    label = col("feels_like") - col("temperature")
    model = LinearModel()
    for _ in range(num_iterations):
        clamped_residual = greatest(F.abs(label - model.score()), lit(huber_delta))
        model = fit(
            train_df,
            [*_INPUT_COLUMNS, *_DERIVED_FEATURES],
            label,
            weight=huber_delta / clamped_residual,
        )
    return model


def impute(raw_df: DataFrame, model: LinearModel, holdout_start: datetime) -> DataFrame:
    """Return `predicted` and `filled` feels-like values for readings with plausible inputs."""
    return (
        _prepare_features(raw_df)
        .select(
            "city_id",
            "datetime",
            (col("datetime") >= holdout_start).alias("held_out"),
            "temperature",
            "feels_like",
            (col("temperature") + model.score()).alias("predicted"),
        )
        .withColumn("filled", coalesce("feels_like", "predicted"))
    )


def evaluate_holdout(imputed_df: DataFrame) -> Row:
    """Return the holdout MAE of the `model` and of a measured-temperature `baseline`."""
    return (
        imputed_df.filter("held_out")
        .selectExpr(
            "count(feels_like) AS examples",
            "avg(abs(predicted - feels_like)) AS model",
            "avg(abs(temperature - feels_like)) AS baseline",
        )
        .first()
    )


def _prepare_features(raw_df: DataFrame) -> DataFrame:
    feature_exprs = (
        f"{formula} AS {name}" for name, formula in _DERIVED_FEATURES.items()
    )
    return raw_df.filter(is_plausible(*_INPUT_COLUMNS)).selectExpr("*", *feature_exprs)
