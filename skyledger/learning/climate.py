"""Cluster cities by climate using k-means on their standardised mean measurements."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from skyledger.measures import is_plausible
from skyledger.workspace import checkpoint

_MEASURES = ("temperature", "humidity", "wind_speed")
_MEANS = tuple(f"mean_{name}" for name in _MEASURES)
_CITIES_PER_TASK = 100_000
# K-means occasionally produces an empty cluster, in which case it is retried with another seed.
_ATTEMPTS = 5


def city_climates(raw_df: DataFrame) -> DataFrame:
    """Average temperature, humidity and wind speed per city, where all three are plausible."""
    valid_df = raw_df.filter(is_plausible(*_MEASURES))
    return valid_df.groupBy("city_id").avg(*_MEASURES).toDF("city_id", *_MEANS)


def cluster_cities(
    climates_df: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each city a zero-based `cluster`. The result is deterministic for a given input."""
    climates_df = checkpoint(climates_df)
    stats = climates_df.selectExpr(
        "count(*) AS cities",
        *(f"array(avg({name}), stddev_pop({name})) AS {name}" for name in _MEANS),
    ).first()
    if stats["cities"] == 0:
        return climates_df.withColumn("cluster", lit(0))

    # K-means initialisation samples rows by position, so partition and sort deterministically.
    num_partitions = stats["cities"] // _CITIES_PER_TASK + 2
    z_scores = ", ".join(_z_score_sql(name, *stats[name]) for name in _MEANS)
    features_df = checkpoint(
        climates_df.selectExpr("*", f"array({z_scores}) AS features")
        .repartition(num_partitions, "city_id")
        .sortWithinPartitions("city_id")
    )
    for attempt in range(_ATTEMPTS):
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters, seed=seed + attempt, maxIter=50, tol=1e-3, solver="row"
        )
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model.transform(features_df).drop("features")


def cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's city count and centroid, in the original units."""
    return clustered_df.groupBy("cluster").agg(
        count("*").alias("cities"), *(avg(name).alias(name) for name in _MEANS)
    )


def _z_score_sql(column: str, mean: float, stddev: float) -> str:
    """Build z-score SQL, rounded to remove summation-order noise. Constant columns score 0."""
    if stddev < 1e-9:
        return "0D"
    return f"coalesce(round(({column} - {mean}D) / {stddev}D, 8), 0D)"
