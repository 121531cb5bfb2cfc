"""Run the ML models on exported tables, saving them to scratch folders and logging metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from skyledger.learning import climate, feels_like, forecast, rain, unusual
from skyledger.learning.linear import LinearModel
from skyledger.rehearsal import HOLD_OUT_FROM
from skyledger.sources import export
from skyledger.workspace import checkpoint, scratch_path, materialize

logger = logging.getLogger(__name__)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's climate averages and assign it to one of five clusters."""
    clustered_df = climate.cluster_cities(
        climate.city_climates(export.observations(spark, data_dir))
    )
    climate.cluster_centres(clustered_df).write.parquet(
        scratch_path(spark, "climate-centres")
    )
    return clustered_df


def impute_feels_like(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the feels-like temperature for each valid reading and impute missing values."""
    raw_df = export.observations(spark, data_dir)
    model = _save_and_reload(
        spark, feels_like.train(raw_df, holdout_start), "feels-like-model"
    )
    imputed_df = feels_like.impute(raw_df, model, holdout_start)
    logger.info(
        "Held-out error of the felt temperature: %s",
        feels_like.evaluate_holdout(imputed_df),
    )
    return imputed_df.drop("temperature")


def forecast_next_day_temperature(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return forecast and actual daily mean temperatures for the holdout period."""
    cutoff = holdout_start.date()
    features_df = checkpoint(
        forecast.build_daily_features(export.observations(spark, data_dir))
    )
    model = _save_and_reload(
        spark, forecast.train(features_df, cutoff), "forecast-model"
    )
    holdout_df = features_df.filter(isnotnull("actual") & (col("local_day") >= cutoff))
    forecasts_df = forecast.predict(holdout_df, model)
    logger.info(
        "Held-out error of the forecast: %s", forecast.evaluate_forecasts(forecasts_df)
    )
    return forecasts_df


def predict_rain_soon(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return each holdout reading's probability of rain within three hours and actual outcome."""
    examples_df = checkpoint(rain.build_examples(export.observations(spark, data_dir)))
    model = _save_and_reload(
        spark, rain.train(examples_df, holdout_start), "rain-model"
    )
    holdout_df = examples_df.filter(
        isnotnull("rained") & (col("datetime") >= holdout_start)
    )
    predictions_df = rain.predict(holdout_df, model)
    logger.info(
        "Held-out area under the ROC curve: %.4f", rain.area_under_roc(predictions_df)
    )
    return predictions_df


def score_unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores against per-city baselines for readings that pass the range tests."""
    raw_df = export.observations(spark, data_dir)
    baselines_df = materialize(
        unusual.fit_baselines(raw_df), scratch_path(spark, "city-normals")
    )
    return unusual.score_readings(raw_df, baselines_df)


def _save_and_reload(
    spark: SparkSession, model: LinearModel, model_name: str
) -> LinearModel:
    """Save and reload the model, so that evaluation uses the same artifact that gets deployed."""
    path = scratch_path(spark, model_name)
    model.save(spark, path)
    logger.info("Stored the model at %s", path)
    return LinearModel.load(spark, path)
