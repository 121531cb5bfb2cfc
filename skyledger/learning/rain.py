"""Predict the probability of rain within three hours from a city's current and past readings."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros, when

from skyledger.functions.clock import to_micros
from skyledger.learning.linear import LinearModel, fit
from skyledger.measures import is_plausible, is_wet
from skyledger.operators.sequences import (
    PartialAggregate,
    time_slice,
    with_running_aggregates,
)

HORIZON = timedelta(hours=3)

# Features are centred and scaled so that imputing missing values as 0 is neutral.
_FEATURES = {
    "wet_now": "wet",
    "clear_now": "weather_main = 'Clear'",
    "snowing_now": "weather_main = 'Snow'",
    "freezing": "temperature < 1",
    "dampness": "(humidity - 60) / 40",
    "cloudiness": "(clouds - 50) / 50",
    "pressure_level": "(pressure - 1013) / 10",
    "pressure_for_city": "(pressure - try_divide(pressure_sum, pressures)) / 10",
    "wet_lately": f"exp((last_rain - at) / {to_micros(HORIZON)})",
}


def build_examples(raw_df: DataFrame) -> DataFrame:
    """Build backward-looking features and the forward-looking label `rained` for each reading.

    `rained` is null if the city reports no weather condition within the horizon.
    """
    readings = raw_df.select(
        "city_id",
        "datetime",
        unix_micros("datetime").alias("at"),
        "weather_main",
        "temperature",
        is_wet().alias("wet"),
        *(
            when(is_plausible(name), col(name)).alias(name)
            for name in ("humidity", "clouds", "pressure")
        ),
    )
    time_if_wet = F.expr("IF(wet, at, NULL)")
    with_aggregates = with_running_aggregates(
        readings,
        ["city_id"],
        "at",
        time_slice("datetime"),
        before={
            "last_rain": PartialAggregate("max", time_if_wet),
            "pressure_sum": PartialAggregate("sum", "pressure"),
            "pressures": PartialAggregate("sum", F.expr("int(pressure IS NOT NULL)")),
        },
        after={
            "next_rain": PartialAggregate("min", time_if_wet),
            "next_report": PartialAggregate("min", F.expr("IF(wet IS NULL, NULL, at)")),
        },
    )
    horizon_end = f"at + {to_micros(HORIZON)}"
    return with_aggregates.selectExpr(
        "city_id",
        "datetime",
        f"IF(next_report <= {horizon_end}, (next_rain <= {horizon_end}) IS TRUE, NULL) AS rained",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )


def train(examples: DataFrame, cutoff: datetime) -> LinearModel:
    """Fit a logistic regression on the labelled examples whose horizon ends before `cutoff`."""
    train_df = examples.filter(
        isnotnull("rained") & (col("datetime") < cutoff - HORIZON)
    )
    return fit(train_df, list(_FEATURES), col("rained"), logistic=True)


def predict(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the `probability` of rain for each example."""
    probability = model.probability().alias("probability")
    return examples.select("city_id", "datetime", "rained", probability)


def area_under_roc(predictions: DataFrame, num_bins: int = 2000) -> float:
    """Compute the area under the ROC curve: 0.5 is random, 1 is perfect.

    Returns NaN unless both classes are present. Probabilities are binned to avoid a global sort.
    """
    bin_counts = predictions.groupBy(F.expr(f"floor(probability * {num_bins})")).agg(
        F.expr("count_if(rained)"), F.expr("count_if(NOT rained)")
    )
    concordant_pairs = total_pos = total_neg = 0
    for _, positives, negatives in sorted(bin_counts.collect()):
        concordant_pairs += positives * (total_neg + negatives / 2)
        total_pos = total_pos + positives
        total_neg = total_neg + negatives
    return (
        concordant_pairs / (total_pos * total_neg)
        if total_pos and total_neg
        else math.nan
    )
