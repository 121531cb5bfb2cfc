"""Connected-component reports: station-sharing groups and rain systems."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    monotonically_increasing_id,
    struct,
)

from skyledger.functions.clock import HOUR, time_bucket_index, time_bucket_start
from skyledger.measures import is_wet
from skyledger.operators.components import connected_components
from skyledger.operators.skew import lookup_join
from skyledger.workspace import checkpoint

CELLS_PER_DEGREE = 4

_CELL_KEY = ["hour", "lat_cell", "lon_cell"]
# Block size in cells per axis. Each block's cells are first merged locally in a single task.
_BLOCK_STEPS = 64


def station_sharing_groups(raw: DataFrame) -> DataFrame:
    """Assign each city to a group of cities connected by shared stations.

    Membership is transitive. The group id is the lowest city id in the group.
    """
    city_stations = checkpoint(raw.select("city_id", "sys_id").distinct())
    # Link each station's cities to its lowest city id to avoid generating all pairs.
    with_station = city_stations.filter("sys_id IS NOT NULL")
    stations = with_station.groupBy("sys_id").agg(F.min("city_id").alias("dst"))
    edges = lookup_join(
        with_station, stations, ["sys_id"], "city_id"
    ).withColumnRenamed("city_id", "src")
    components = connected_components(edges.filter("src != dst"), locality="dst")

    # Attribute each station to its lowest city id so it is counted only once.
    cities = (
        city_stations.selectExpr("city_id AS node", "0 AS stations")
        .union(stations.selectExpr("dst", "1"))
        .groupBy("node")
        .agg(F.sum("stations").alias("stations"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS city_id", "stations", "coalesce(component, node) AS component"
        )
    )
    groups = cities.groupBy("component").agg(
        F.min("city_id").alias("group_id"),
        count("*").alias("group_cities"),
        F.sum("stations").alias("group_stations"),
    )
    return lookup_join(cities, groups, ["component"], "city_id").drop(
        "component", "stations"
    )


def rain_systems(raw: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Return one row per connected component of wet cells adjacent in space and time.

    A cell is one grid square for one UTC hour; the grid does not wrap at the antimeridian. Each
    system is identified by its minimum `(hour, lat_cell, lon_cell)`.
    """
    cell_city_counts = checkpoint(
        raw.filter(is_wet() & expr("latitude IS NOT NULL AND longitude IS NOT NULL"))
        .groupBy(
            time_bucket_index("datetime", HOUR).alias("hour"),
            expr(f"floor(latitude * {cells_per_degree}) AS lat_cell"),
            expr(f"floor(longitude * {cells_per_degree}) AS lon_cell"),
            "city_id",
        )
        .count()
    )
    # Checkpoint the nondeterministic ids so they cannot change when a lost task is recomputed.
    cells = checkpoint(
        cell_city_counts.select(_CELL_KEY)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(_build_adjacency_edges(cells), locality="block")
    systems = (
        cell_city_counts.join(cells.join(components, "node", "left"), _CELL_KEY)
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct(_CELL_KEY)).alias("least"),
            F.max("hour").alias("last"),
            count_distinct("node").alias("cells"),
            count_distinct("city_id").alias("cities"),
            F.sum("count").alias("readings"),
        )
    )
    return systems.select(
        time_bucket_start(col("least.hour"), HOUR).alias("first_hour"),
        "least.lat_cell",
        "least.lon_cell",
        time_bucket_start(col("last"), HOUR).alias("last_hour"),
        "cells",
        "cities",
        "readings",
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges connecting cells that share a corner. At most eight cells share each corner."""
    corners = ", ".join(
        "struct({})".format(
            ", ".join(
                f"try_add({axis}, {offset})" for axis, offset in zip(_CELL_KEY, offsets)
            )
        )
        for offsets in product((0, 1), repeat=len(_CELL_KEY))
    )
    block_coords = ", ".join(f"{axis} DIV {_BLOCK_STEPS}" for axis in _CELL_KEY)
    return (
        cells.selectExpr(
            "node AS src",
            f"hash({block_coords}) AS block",
            f"explode(array({corners})) AS corner",
        )
        .withColumn("dst", F.min("src").over(Window.partitionBy("corner")))
        .filter("src != dst")
    )
