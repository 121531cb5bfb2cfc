"""Exact median of the values within a given distance of each geographic location.

Joining every location to its neighbours is quadratic in dense areas. Instead, locations are
bucketed into small grid cells (`patch`), each with one sorted list of candidate values. Most
candidates are guaranteed neighbours of every location in the cell (`is_sure`). The few boundary
candidates (`on_rim`) can shift a location's median by at most one rank each, so a location only
needs those and the middle of its cell's list. A cell with many locations and many boundary
candidates is halved along each axis, and its child cells inherit only that trimmed list. This
repeats until every cell has few boundary candidates or few locations.

Locations are points on the unit sphere and grid cells are 3D cubes, so the poles and the
antimeridian need no special handling.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import avg, col, count, count_if, expr, row_number, when

from skyledger.operators.skew import salted_join
from skyledger.session import get_shuffle_partitions
from skyledger.workspace import checkpoint

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
_CELLS_PER_DISTANCE = 8
# Safety margin for floating-point error on the unit sphere; about six millimetres on Earth.
_EPSILON = 1e-9
# With fewer locations or boundary candidates than this, splitting a cell costs more than it saves.
_CROWDED_HOMES = 8
_CROWDED_RIM = 16


def neighbourhood_median(
    locations_df: DataFrame,
    values_df: DataFrame,
    kilometres: float,
    rows_per_task: int = 1000,
) -> DataFrame:
    """Add the number of `neighbours` and their `median` to rows of `id`, `period` and `value`.

    `locations_df` has one row of `id`, `latitude` and `longitude` per id. A row's neighbours are
    the rows with the same period and a different id at most `kilometres` away. An id without a
    location has no neighbours and is never counted as one. Values must not be null.
    """
    chord = 2 * math.sin(min(kilometres / EARTH_RADIUS_KM, math.pi) / 2)
    cell_size = max(chord / _CELLS_PER_DISTANCE, _EPSILON)
    points_df = checkpoint(_to_cartesian_points(locations_df, cell_size))
    cell_candidates_df = _find_cell_candidates(
        points_df, chord, cell_size, rows_per_task
    )

    # The join fans out, so fix the partition count to stop AQE from coalescing its small input.
    repartitioned_df = values_df.repartition(
        get_shuffle_partitions(values_df.sparkSession), "id"
    )
    joined_df = repartitioned_df.join(cell_candidates_df, "id").selectExpr(
        "*", "0 AS side", "0L AS trimmed"
    )
    level_dfs = [checkpoint(_trim_median_candidates(joined_df))]
    while not (dense_df := level_dfs[-1].filter("is_crowded")).isEmpty():
        cell_size /= 2
        level_dfs.append(
            checkpoint(
                _trim_median_candidates(_split_dense_cells(dense_df, chord, cell_size))
            )
        )
    # Cell indices grow as the cells shrink, so they never collide across levels.
    candidates_df = reduce(DataFrame.unionByName, level_dfs).filter("NOT is_crowded")
    medians_df = _median_per_place(candidates_df, chord, rows_per_task)
    return values_df.join(medians_df, ["id", "period"], "left").fillna(
        0, ["neighbours"]
    )


def _to_cartesian_points(locations_df: DataFrame, cell_size: float) -> DataFrame:
    point_sql = """struct(
        cos(radians(latitude)) * cos(radians(longitude)) AS x,
        cos(radians(latitude)) * sin(radians(longitude)) AS y,
        sin(radians(latitude)) AS z
    )"""
    points_df = locations_df.selectExpr("id", f"{point_sql} AS point")
    return points_df.selectExpr("*", f"{_grid_cell_sql('point', cell_size)} AS home")


def _find_cell_candidates(
    points: DataFrame, chord: float, cell_size: float, rows_per_task: int
) -> DataFrame:
    """Pair each cell (`patch`) with the candidate neighbours of the points it contains."""
    cells_df = _compute_bounding_spheres(points.groupBy(col("home").alias("patch")))
    # Join buckets are cubes twice as wide as any cell's search radius, so each cell probes eight.
    bucket_size = 2 * (chord + 2 * cell_size)
    buckets_sql = ", ".join(
        _grid_cell_sql("centre", bucket_size, offsets)
        for offsets in product((-0.5, 0.5), repeat=3)
    )
    pairs_df = salted_join(
        points.selectExpr("*", f"{_grid_cell_sql('point', bucket_size)} AS cube"),
        cells_df.selectExpr("*", f"explode(array({buckets_sql})) AS cube"),
        ["cube"],
        spread_by="id",
        rows_per_salt=rows_per_task,
    )
    return _filter_candidates_by_distance(pairs_df, chord).withColumn(
        "is_home", expr("home = patch")
    )


def _compute_bounding_spheres(points_by_cell: GroupedData) -> DataFrame:
    """Compute the `centre` and `radius` of a bounding sphere for each cell's points."""
    midpoints = ", ".join(
        f"(min(point.{a}) + max(point.{a})) / 2 AS {a}" for a in _AXES
    )
    diagonal_sq = " + ".join(f"pow(max(point.{a}) - min(point.{a}), 2)" for a in _AXES)
    return points_by_cell.agg(
        expr(f"struct({midpoints}) AS centre"),
        expr(f"sqrt({diagonal_sq}) / 2 + {_EPSILON}D AS radius"),
    )


def _filter_candidates_by_distance(pairs_df: DataFrame, chord: float) -> DataFrame:
    distance = _distance_sql("point", "centre")
    in_range_df = pairs_df.filter(f"{distance} - radius <= {chord}D")
    return in_range_df.withColumn("is_sure", expr(f"{distance} + radius <= {chord}D"))


def _trim_median_candidates(candidates_df: DataFrame) -> DataFrame:
    """Trim guaranteed neighbours that cannot be a median from both ends of each sorted list.

    `trimmed` is the running count removed from each end. A cell's own locations are always kept;
    `side` marks their value as trimmed from the low end (-1), the high end (1) or not trimmed (0).
    """
    ordered_window = Window.partitionBy("patch", "period").orderBy("value", "id")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_trimmable = expr("is_sure AND side = 0")
    ranked_df = candidates_df.withColumns(
        {
            "rank": count_if(is_trimmable).over(ordered_window),
            "sure": count_if(is_trimmable).over(full_window),
            "homes": count_if("is_home").over(full_window),
            "on_rim": expr("count_if(NOT is_sure)").over(full_window),
        }
    )
    # This many values at each end cannot be the median, whichever boundary candidates are in range.
    trim_count = expr("greatest((sure - on_rim) DIV 2 - 2, 0)")
    trim_side = (
        when(is_trimmable & (col("rank") <= trim_count), -1)
        .when(is_trimmable & (col("rank") > col("sure") - trim_count), 1)
        .otherwise(col("side"))
    )
    is_dense = f"homes > {_CROWDED_HOMES} AND on_rim > {_CROWDED_RIM} AND radius > {2 * _EPSILON}D"
    return ranked_df.select(
        *"patch period id point value is_home homes".split(),
        trim_side.alias("side"),
        (col("trimmed") + trim_count).alias("trimmed"),
        expr(is_dense).alias("is_crowded"),
    ).filter("homes > 0 AND (is_home OR side = 0)")


def _split_dense_cells(
    dense_df: DataFrame, chord: float, cell_size: float
) -> DataFrame:
    """Split each dense cell into at most eight child cells and return their candidates."""
    candidates_df = dense_df.withColumn(
        "home", expr(_grid_cell_sql("point", cell_size))
    )
    child_cells_df = _compute_bounding_spheres(
        candidates_df.filter("is_home").groupBy(
            "patch", "period", col("home").alias("part")
        )
    )
    pairs_df = candidates_df.join(child_cells_df, ["patch", "period"]).withColumns(
        {"patch": col("part"), "is_home": expr("is_home AND home = part")}
    )
    return _filter_candidates_by_distance(pairs_df.filter("is_home OR side = 0"), chord)


def _median_per_place(
    candidates_df: DataFrame, chord: float, rows_per_task: int
) -> DataFrame:
    num_salts = f"ceil(homes / {rows_per_task})"
    salted_locations_df = candidates_df.filter("is_home").selectExpr(
        "patch",
        "period",
        f"pmod(xxhash64(id), {num_salts}) AS salt",
        "id",
        "point",
        "2 * trimmed - abs(side) AS others_trimmed",
        "trimmed - int(side < 0) AS others_below",
    )
    salted_candidates_df = candidates_df.filter("side = 0").selectExpr(
        "patch",
        "period",
        f"explode(sequence(0, {num_salts} - 1)) AS salt",
        "struct(id, point, value) AS other",
    )
    pairs_df = salted_locations_df.join(
        salted_candidates_df, ["patch", "period", "salt"]
    )
    neighbours_df = pairs_df.filter(
        f"other.id != id AND {_distance_sql('point', 'other.point')} <= {chord}D"
    )

    ordered_window = Window.partitionBy("id", "period").orderBy("other.value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median_row = "rank IN ((neighbours + 1) DIV 2, neighbours DIV 2 + 1)"
    return (
        neighbours_df.withColumns(
            {
                "neighbours": col("others_trimmed") + count("*").over(full_window),
                "rank": col("others_below") + row_number().over(ordered_window),
            }
        )
        .filter(is_median_row)
        .groupBy("id", "period", "neighbours")
        .agg(avg("other.value").alias("median"))
    )


def _grid_cell_sql(
    point_col: str, cell_size: float, offsets: tuple[float, ...] = (0, 0, 0)
) -> str:
    indices = (
        f"floor({point_col}.{a} / {cell_size}D + {offset}D) AS {a}"
        for a, offset in zip(_AXES, offsets)
    )
    return f"struct({', '.join(indices)})"


def _distance_sql(first: str, second: str) -> str:
    return "sqrt({})".format(
        " + ".join(f"pow({first}.{a} - {second}.{a}, 2)" for a in _AXES)
    )
