"""Anomaly scoring for readings that pass the range tests.

Each measure is compared with the city's baseline for that season and time of day. The resulting
z-scores are combined using their covariance, so a high temperature with low humidity scores lower
than the same temperature with high humidity.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import DEFAULT_ZONE, to_local_timestamp
from skyledger.measures import fails_range_test
from skyledger.operators.skew import lookup_join

# Standard deviation floor for each scored measure. Without it, the first small change at a station
# with constant readings would get a huge z-score.
_MIN_STDDEV = {
    "temperature": 1.0,
    "feels_like": 1.0,
    "humidity": 4.0,
    "pressure": 1.5,
    "wind_speed": 0.5,
}
_MEASURES = tuple(_MIN_STDDEV)
_CELL_KEY = ["city_id", "season", "part_of_day"]
# Pseudo-count used to shrink a cell's mean towards the mean of its parent group.
_PRIOR_READINGS = 3
# About one in ten thousand normally distributed readings would score higher.
ANOMALY_THRESHOLD = 2.25


def fit_baselines(raw_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Estimate each measure's mean and standard deviation per city, season and three-hour period.

    Sparse cells shrink towards the season mean, and sparse seasons towards the city mean. The
    standard deviation is pooled per city. A city has at most 32 cells, so window partitions stay
    small.
    """
    cells = _assign_cells(raw_df, zone).groupBy(*_CELL_KEY)
    moments = cells.agg(
        *(
            F.expr(
                f"struct(count({name}) AS n, coalesce(sum({name}), 0D) AS total, "
                f"var_pop({name}) * count({name}) AS scatter) AS {name}"
            )
            for name in _MEASURES
        )
    )
    return moments.selectExpr(
        *_CELL_KEY, *(expr for name in _MEASURES for expr in _baseline_exprs(name))
    )


def score_readings(
    raw_df: DataFrame, baselines: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute an anomaly `score` for each reading that fails no range test and has a baseline.

    The score is the Mahalanobis distance normalised for the number of measures, so a typical
    reading scores about 1. `measure` names the measure with the largest absolute z-score, and
    `observed` and `expected` hold its values. A missing measure is treated as having a z-score of 0.
    """
    z_scores = lookup_join(
        _assign_cells(raw_df, zone), baselines, _CELL_KEY, spread_by="datetime"
    ).selectExpr(
        "*",
        *(
            f"({name} - {name}_expected) / {name}_spread AS z_{name}"
            for name in _MEASURES
        ),
    )
    precision = np.linalg.inv(_regularised_covariance(z_scores))
    squared_distance = " + ".join(
        f"{weight}D * coalesce(z_{first} * z_{second}, 0D)"
        for (first, second), weight in zip(product(_MEASURES, repeat=2), precision.flat)
    )
    deviation_structs = ", ".join(
        f"IF(z_{name} IS NULL, NULL, struct(abs(z_{name}) AS size, '{name}' AS measure, "
        f"double({name}) AS observed, {name}_expected AS expected))"
        for name in _MEASURES
    )
    scored = z_scores.selectExpr(
        "city_id",
        "datetime",
        f"sqrt(greatest({squared_distance}, 0D) / {len(_MEASURES)}) AS score",
        f"greatest({deviation_structs}) AS furthest",
    )
    return scored.selectExpr(
        "city_id",
        "datetime",
        "score",
        f"score > {ANOMALY_THRESHOLD} AS is_unusual",
        "furthest.measure",
        "furthest.observed",
        "furthest.expected",
    )


def _assign_cells(raw_df: DataFrame, zone: str) -> DataFrame:
    """Drop out-of-range readings and add the cell key. Seasons are quarters starting in December."""
    valid_df = raw_df.filter(~fails_range_test()).withColumn(
        "local_time", to_local_timestamp("datetime", zone)
    )
    return valid_df.selectExpr(
        "city_id",
        "datetime",
        "quarter(add_months(date(local_time), 1)) AS season",
        "hour(local_time) DIV 3 AS part_of_day",
        *_MEASURES,
    )


def _baseline_exprs(measure: str) -> list[str]:
    def sum_over(expr: str, *partition_cols: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY {', '.join(partition_cols)})"

    def shrink_mean(total: str, count: str, prior_mean: str) -> str:
        prior_count = _PRIOR_READINGS
        return f"({total} + {prior_count} * {prior_mean}) / ({count} + {prior_count})"

    total, count = f"{measure}.total", f"{measure}.n"
    city_mean = (
        f"try_divide({sum_over(total, 'city_id')}, {sum_over(count, 'city_id')})"
    )
    season_mean = shrink_mean(
        sum_over(total, "city_id", "season"),
        sum_over(count, "city_id", "season"),
        city_mean,
    )
    degrees_of_freedom = sum_over(f"greatest({count} - 1, 0)", "city_id")
    stddev = f"sqrt(try_divide({sum_over(f'{measure}.scatter', 'city_id')}, {degrees_of_freedom}))"
    return [
        f"{shrink_mean(total, count, season_mean)} AS {measure}_expected",
        f"greatest({stddev}, {_MIN_STDDEV[measure]}D) AS {measure}_spread",
    ]


def _regularised_covariance(z_scores: DataFrame) -> np.ndarray:
    """Estimate the z-score covariance matrix, shrunk towards the identity to keep it invertible."""
    complete_rows = z_scores.dropna(subset=[f"z_{name}" for name in _MEASURES])
    moment_exprs = (
        f"coalesce(avg(z_{a} * z_{b}), 0D)" for a, b in product(_MEASURES, repeat=2)
    )
    moments = np.reshape(
        complete_rows.selectExpr(*moment_exprs).first(), (len(_MEASURES), -1)
    )
    return 0.9 * moments + 0.1 * np.eye(len(_MEASURES))
