"""Tests that validate sketches against exact results and ML models against holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from skyledger.analytics import queries as analytics
from skyledger.analytics import sketches
from skyledger.learning import climate, queries, rain, unusual
from skyledger.learning.linear import LinearModel, fit
from skyledger.models.duckdb_sql import LOCAL_DAY, LOCAL_TIME
from skyledger.rehearsal import HOLD_OUT_FROM
from skyledger.sources import export
from tests.comparing import assert_matches_sql, assert_same_table, run_sql
from tests.rows import create_df, utc, values

VALID_READING_FILTER = """temperature BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
    AND wind_speed BETWEEN 0 AND 120"""
HOLDOUT_FILTER = "datetime >= TIMESTAMPTZ '2019-03-05 00:00:00+00'"


def create_modified_export(spark, sample_dir, output_dir, cutoff, **overrides):
    """Write a copy of the sample readings, overriding the given columns at or after `cutoff`."""
    should_override = col("datetime") >= cutoff
    replacements = {
        name: when(should_override, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    raw_df = export.observations(spark, sample_dir).withColumns(replacements)
    raw_df.write.parquet(str(output_dir / "weather_observations.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("data_dir", ["sample", "odd", "empty"], indirect=True)
def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT country, date_trunc('month', {LOCAL_TIME})::DATE AS month,
            list_sort(list(temperature)) AS temperatures
        FROM weather_observations WHERE temperature IS NOT NULL GROUP BY ALL"""
    rows = run_sql(sql, data_dir).to_pylist()
    groups = {(row["country"], row["month"]): row["temperatures"] for row in rows}
    actual = values(analytics.approx_temperature_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for country, month, size, *estimates in actual:
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates):
            sorted_temps = groups[country, month]
            ranks = range(
                bisect_left(sorted_temps, estimate) + 1,
                bisect_right(sorted_temps, estimate) + 1,
            )
            assert any(abs(rank - quantile * size) <= 0.01 * size + 1 for rank in ranks)


@pytest.mark.parametrize("data_dir", ["sample", "odd", "empty"], indirect=True)
def test_approx_reporting_cities_are_close_to_exact_counts(spark, data_dir):
    sql = f"SELECT {LOCAL_DAY} AS day, list(city_id) AS ids FROM weather_observations GROUP BY ALL"
    ids_by_day = {row["day"]: row["ids"] for row in run_sql(sql, data_dir).to_pylist()}
    actual = values(analytics.approx_reporting_cities(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        day: len(ids) for day, ids in ids_by_day.items()
    }
    for day, _, daily_estimate, weekly_estimate in actual:
        weekly_ids = {
            city_id
            for lag in range(7)
            for city_id in ids_by_day.get(day - timedelta(lag), [])
        }
        assert daily_estimate == pytest.approx(
            len(set(ids_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_ids), rel=0.05, abs=2)


def test_daily_sketches_merge_over_any_date_range(spark):
    raw_df = spark.range(300_000).selectExpr(
        "id - 50000 * (id DIV 100000) AS city_id",
        "timestamp_seconds(43200 + 86400 * (id DIV 100000)) AS datetime",
    )
    sketches_df = sketches.daily_city_sketches(raw_df)
    estimate = sketches.estimate_distinct_cities(
        sketches_df, date(1970, 1, 2), date(1970, 1, 3)
    )
    assert estimate == pytest.approx(150_000, rel=0.05)
    assert (
        sketches.estimate_distinct_cities(
            sketches_df, date(1980, 1, 1), date(1980, 1, 2)
        )
        == 0
    )


def test_fitted_linear_model_round_trips_through_save_and_load(spark, tmp_path):
    training_df = spark.range(2000).selectExpr("id / 100 AS x", "1.0 AS constant")
    model = fit(training_df, ["x", "constant"], expr("3 * x + 2"))
    assert (model.intercept, model.weights["x"]) == pytest.approx((2, 3), abs=0.01)
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model


def test_climate_clusters_are_compact_and_deterministic(spark, sample_dir):
    clustered_df = queries.climate_clusters(spark, sample_dir)
    expected_sql = f"""
        SELECT city_id, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity,
            avg(wind_speed) AS mean_wind_speed
        FROM weather_observations WHERE {VALID_READING_FILTER} GROUP BY ALL"""
    assert_matches_sql(clustered_df.drop("cluster"), expected_sql, sample_dir)

    rows = np.array(values(clustered_df))
    features = rows[:, 1:4]
    labels = rows[:, 4].astype(int)
    points = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_labels == labels).mean() >= 0.95

    repartitioned_df = export.observations(spark, sample_dir).repartition(5)
    rerun_df = climate.cluster_cities(
        climate.city_climates(repartitioned_df).repartition(3)
    )
    assert values(rerun_df, "city_id", "cluster") == values(
        clustered_df, "city_id", "cluster"
    )


def test_identical_climates_share_cluster_in_small_dataset(spark):
    schema = "city_id INT, mean_temperature DOUBLE, mean_humidity DOUBLE, mean_wind_speed DOUBLE"
    rows = [(1, 5.0, 50.0, 0.1), (2, 5.0, 50.0, 0.1), (3, 9.0, 50.0, 0.1)]
    climates_df = create_df(spark, rows, schema)
    cluster_by_city = dict(
        values(climate.cluster_cities(climates_df), "city_id", "cluster")
    )
    assert cluster_by_city[1] == cluster_by_city[2] != cluster_by_city[3]


def test_feels_like_imputation_beats_temperature_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    imputed_df = queries.impute_feels_like(spark, sample_dir)
    base_sql = f"SELECT city_id, datetime, {HOLDOUT_FILTER} AS held_out, feels_like FROM weather_observations"
    assert_matches_sql(
        imputed_df.drop("predicted", "filled"),
        f"{base_sql} WHERE {VALID_READING_FILTER}",
        sample_dir,
    )
    assert imputed_df.filter(
        "filled IS DISTINCT FROM coalesce(feels_like, predicted)"
    ).isEmpty()

    measured_df = export.observations(spark, sample_dir).select(
        "city_id", "datetime", "temperature"
    )
    holdout_df = imputed_df.filter("held_out").join(
        measured_df, ["city_id", "datetime"]
    )
    mae_exprs = [
        "avg(abs(predicted - feels_like))",
        "avg(abs(temperature - feels_like))",
    ]
    model_mae, baseline_mae = holdout_df.selectExpr(*mae_exprs).first()
    assert model_mae <= 0.7 * baseline_mae

    modified_dir = create_modified_export(
        spark, sample_dir, tmp_path, HOLD_OUT_FROM, feels_like=0.0
    )
    prediction_dfs = [imputed_df, queries.impute_feels_like(spark, modified_dir)]
    assert_same_table(
        *(df.drop("feels_like", "filled").toArrow() for df in prediction_dfs)
    )


def test_forecast_beats_persistence_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    forecasts_df = queries.forecast_next_day_temperature(spark, sample_dir)
    expected_sql = f"""
        WITH means AS (
            SELECT city_id, {LOCAL_DAY} AS local_day, avg(temperature) AS mean
            FROM weather_observations WHERE temperature BETWEEN -90 AND 60 GROUP BY ALL
        )
        SELECT b.city_id, b.local_day, b.mean AS actual, a.mean AS previous
        FROM means AS a JOIN means AS b ON a.city_id = b.city_id AND a.local_day + 1 = b.local_day
        WHERE b.local_day >= '2019-03-05'"""
    assert_matches_sql(forecasts_df.drop("forecast"), expected_sql, sample_dir)
    mae_exprs = ["avg(abs(forecast - actual))", "avg(abs(previous - actual))"]
    model_mae, baseline_mae = forecasts_df.selectExpr(*mae_exprs).first()
    assert model_mae < baseline_mae

    modified_dir = create_modified_export(
        spark, sample_dir, tmp_path, utc("2019-03-05 03:00"), temperature=0.0
    )
    prediction_dfs = [
        forecasts_df,
        queries.forecast_next_day_temperature(spark, modified_dir),
    ]
    first_day_dfs = (
        df.filter("local_day = '2019-03-05'").drop("actual") for df in prediction_dfs
    )
    assert_same_table(*(df.toArrow() for df in first_day_dfs))


def test_rain_prediction_meets_auc_threshold_without_data_leakage(
    spark, sample_dir, tmp_path
):
    predictions_df = queries.predict_rain_soon(spark, sample_dir)
    expected_sql = f"""
        SELECT city_id, datetime,
            bool_or(weather_main IN ('Rain', 'Drizzle', 'Thunderstorm')) OVER (
                PARTITION BY city_id ORDER BY epoch_us(datetime)
                RANGE BETWEEN 1 FOLLOWING AND 10800000000 FOLLOWING
            ) AS rained
        FROM weather_observations QUALIFY rained IS NOT NULL AND {HOLDOUT_FILTER}"""
    assert_matches_sql(predictions_df.drop("probability"), expected_sql, sample_dir)

    rained, probability = np.array(values(predictions_df, "rained", "probability")).T
    auc = (probability[rained == 1][:, None] > probability[rained == 0]).mean()
    assert auc >= 0.85 and 0 <= probability.min() and probability.max() <= 1
    assert rain.area_under_roc(predictions_df) == pytest.approx(auc, abs=0.01)

    cutoff = utc("2019-03-05 06:00")
    modified_dir = create_modified_export(
        spark, sample_dir, tmp_path, cutoff, weather_main="Rain", pressure=900
    )
    rerun_df = queries.predict_rain_soon(spark, modified_dir).withColumnRenamed(
        "probability", "again"
    )
    before_cutoff_df = predictions_df.filter(col("datetime") < cutoff).join(
        rerun_df, ["city_id", "datetime"]
    )
    assert (
        before_cutoff_df.selectExpr("max(abs(probability - again))").first()[0] < 1e-9
    )


def test_injected_anomalies_within_valid_range_are_flagged(spark, sample_dir):
    # Inject synthetic anomalies: lower about one reading in 200 by 15 degrees.
    raw_df = export.observations(spark, sample_dir).selectExpr(
        "*", "pmod(hash(city_id, datetime), 200) = 0 AND temperature < 60 AS planted"
    )
    perturbed_df = raw_df.withColumn(
        "temperature", expr("temperature - IF(planted, 15, 0)")
    )
    scores_df = unusual.score_readings(
        perturbed_df, unusual.fit_baselines(perturbed_df)
    )
    rates_df = scores_df.join(raw_df, ["city_id", "datetime"]).selectExpr(
        "avg(int(is_unusual AND measure = 'temperature')) FILTER (WHERE planted)",
        "avg(int(is_unusual)) FILTER (WHERE NOT planted)",
    )
    recall, false_positive_rate = rates_df.first()
    assert recall > 0.8 and false_positive_rate < 0.02


@pytest.mark.parametrize("data_dir", ["odd", "empty"], indirect=True)
@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (queries.climate_clusters, "cluster"),
        (queries.impute_feels_like, "predicted"),
        (queries.forecast_next_day_temperature, "forecast"),
        (queries.predict_rain_soon, "probability"),
        (queries.score_unusual_readings, "score"),
    ],
)
def test_estimates_are_finite_on_any_input(spark, data_dir, empty_dir, query, estimate):
    estimates = np.array(values(query(spark, data_dir), estimate), dtype=float)
    assert np.isfinite(estimates).all()
    assert (len(estimates) == 0) == (data_dir == empty_dir)
