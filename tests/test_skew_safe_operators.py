"""Check that the skew-safe operators exactly match brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from skyledger.operators import proximity
from skyledger.operators.components import connected_components
from skyledger.operators.proximity import EARTH_RADIUS_KM, neighbourhood_median
from skyledger.operators.ranking import top_per_group, with_median
from skyledger.operators.sequences import (
    PartialAggregate,
    collapse_runs,
    quantile_slice,
    time_slice,
    with_running_aggregates,
    with_rolling_aggregates,
)
from skyledger.operators.skew import lookup_join, salted_join
from skyledger.session import scoped_settings
from tests.rows import create_df, utc, values

MINUTE = timedelta(minutes=1)
MANY_SMALL_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Time series as a mapping of (key, minutes from the Unix epoch) to a nullable value.
series = st.dictionaries(
    st.tuples(st.integers(0, 1), st.integers(-40, 40)),
    st.none() | st.integers(0, 1),
    min_size=40,
)


def at(minute):
    return utc("1970-01-01") + minute * MINUTE


def create_series_df(spark, points):
    rows = [(key, at(minute), value) for (key, minute), value in points.items()]
    return create_df(spark, rows, "k INT, at TIMESTAMP, v INT")


def values_between(points, key, first, last):
    window_values = (points.get((key, minute)) for minute in range(first, last + 1))
    return [value for value in window_values if value is not None]


@given(points=series, width=st.sampled_from([7, 1, 1000]))
def test_running_aggregates_match_reference(spark, points, width):
    result_df = with_running_aggregates(
        create_series_df(spark, points),
        ["k"],
        "at",
        time_slice("at", width * MINUTE),
        before={"total": PartialAggregate("sum", "v")},
        after={"least": PartialAggregate("min", "v")},
    )
    expected = []
    for key, minute in sorted(points):
        preceding = values_between(points, key, -99, minute - 1)
        following_min = min(values_between(points, key, minute + 1, 99), default=None)
        expected.append(
            (key, at(minute), sum(preceding) if preceding else None, following_min)
        )
    assert values(result_df, "k", "at", "total", "least") == expected


@given(points=series, width=st.sampled_from([7, 1, 1000]))
def test_collapse_runs_matches_reference(spark, points, width):
    slice_col = time_slice("at", width * MINUTE)
    result_df = collapse_runs(
        create_series_df(spark, points), ["k"], "at", slice_col, ["v"], 4 * MINUTE
    )
    runs = []
    for (key, minute), value in sorted(points.items()):
        if (
            runs
            and (runs[-1][0], runs[-1][3]) == (key, value)
            and at(minute - 4) <= runs[-1][2]
        ):
            runs[-1] = (key, runs[-1][1], at(minute), value, runs[-1][4] + 1)
        else:
            runs.append((key, at(minute), at(minute), value, 1))
    assert values(result_df, "k", "run_start", "run_end", "v", "run_rows") == runs


@given(points=series, slices=st.sampled_from([4, 1, 12]))
def test_rolling_aggregates_match_reference(spark, points, slices):
    aggs = {
        "total": PartialAggregate("sum", "v"),
        "greatest": PartialAggregate("max", "v"),
    }
    result_df = with_rolling_aggregates(
        create_series_df(spark, points), ["k"], "at", 12 * MINUTE, aggs, slices
    )
    expected = []
    for key, minute in sorted(points):
        window_values = values_between(points, key, minute - 11, minute)
        total = sum(window_values) if window_values else None
        expected.append((key, at(minute), total, max(window_values, default=None)))
    assert values(result_df, "k", "at", "total", "greatest") == expected


def test_quantile_slices_are_ordered_and_balanced_despite_outliers(spark):
    numbers = [-(2**63), 2**63 - 1, *(number**3 for number in range(998))]
    df = create_df(spark, [(number,) for number in numbers], "n BIGINT")
    slice_ids = [
        slice_id
        for _, slice_id in values(df.withColumn("s", quantile_slice(df, "n", 10)))
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) <= 150


@given(
    rows=st.lists(
        st.tuples(st.integers(0, 5), st.none() | st.integers(0, 4)), min_size=20
    )
)
def test_histogram_median_matches_reference(spark, rows):
    histogram_df = create_df(spark, rows, "k INT, v INT").groupBy("k", "v").count()
    for key, median in values(
        with_median(histogram_df, ["k"], "v", "count"), "k", "median"
    ):
        non_null_values = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        assert median == (
            statistics.median(non_null_values) if non_null_values else None
        )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_below_and_above_limit_pushdown_threshold(spark, count):
    df = spark.range(4000).selectExpr("id", "id < 2 AS k")
    top_df = top_per_group(df, ["k"], [desc("id")], count, rank="place")
    assert values(top_df, "id") == [0, 1, *range(4000 - count, 4000)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, how
):
    left_df = spark.range(900).selectExpr("id", "IF(id < 600, 0, nullif(id, 700)) AS k")
    right_df = create_df(
        spark, [(0, "a"), (0, "b"), (650, "c"), (None, "d")], "k BIGINT, v STRING"
    )
    with scoped_settings(spark, MANY_SMALL_TASKS_CONF):
        joined_df = salted_join(left_df, right_df, ["k"], "id", how, rows_per_salt=20)
        assert values(joined_df, "id", "v") == values(
            left_df.join(right_df, "k", how), "id", "v"
        )
        partition_ids = values(
            joined_df.withColumn("task", spark_partition_id()).filter("k = 0"), "task"
        )
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 3


@pytest.mark.parametrize("max_broadcast_rows", [2, 1])
def test_lookup_join_uses_salting_above_broadcast_threshold(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "skyledger.operators.skew.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    lookup_df = create_df(spark, [(0, "a"), (2, "c")], "id BIGINT, v STRING")
    joined_df = lookup_join(spark.range(3), lookup_df, ["id"], "id", "left")
    assert values(joined_df) == [(0, "a"), (1, None), (2, "c")]
    is_salted = "_salt" in joined_df._jdf.queryExecution().analyzed().toString()
    assert is_salted == (max_broadcast_rows < 2)


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = set()
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.add(frozenset(component))
    return components


def test_connected_components_handles_chains_hubs_and_self_loops_across_partitions(
    spark,
):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 2000), 300)
    edges = [
        *((node, node + 1) for node in range(300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**63 - 1, -node) for node in range(1, 200)),
        *((rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(140)),
        *[(9000, 9000), (9001, 9002), (9001, 9002)],
    ]
    with scoped_settings(spark, MANY_SMALL_TASKS_CONF):
        edges_df = create_df(spark, edges, "src BIGINT, dst BIGINT")
        labels = values(connected_components(edges_df, edges_per_block=50))
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len({node for edge in edges for node in edge})
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("crowded_from", [1, 1000])
def test_neighbourhood_median_in_dense_regions_near_pole_and_across_antimeridian(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(proximity, "_CROWDED_HOMES", crowded_from)
    monkeypatch.setattr(proximity, "_CROWDED_RIM", crowded_from)
    rng = random.Random(5)
    points = [
        *((rng.uniform(-0.5, 0.5), rng.uniform(-0.5, 0.5)) for _ in range(60)),
        *((rng.uniform(89.6, 90), rng.uniform(-180, 180)) for _ in range(60)),
        *(
            (rng.uniform(-17, -16), sign * rng.uniform(179.6, 180))
            for sign in [-1, 1] * 30
        ),
        *((rng.uniform(0, 0.03), rng.uniform(0, 0.03)) for _ in range(90)),
        *((rng.uniform(0.22, 0.25), rng.uniform(0, 0.03)) for _ in range(20)),
        *[(0.01, 0.01)] * 9,
        (45.0, 45.0),
    ]
    rows = [
        (point_id, period, float(rng.randrange(cardinality)))
        for point_id in range(len(points) + 1)
        for period, cardinality in enumerate([4, 1000, 1000])
        if rng.random() < 0.9
    ]
    neighbour_pairs = {
        (a, b)
        for a, b in permutations(range(len(points)), 2)
        if haversine_km(points[a], points[b]) <= 25
    }
    expected = []
    for point_id, period, value in rows:
        neighbour_values = [
            row[2]
            for row in rows
            if row[1] == period and (point_id, row[0]) in neighbour_pairs
        ]
        median = statistics.median(neighbour_values) if neighbour_values else None
        expected.append((point_id, period, value, len(neighbour_values), median))

    point_rows = [(point_id, *point) for point_id, point in enumerate(points)]
    result_df = neighbourhood_median(
        create_df(spark, point_rows, "id INT, latitude DOUBLE, longitude DOUBLE"),
        create_df(spark, rows, "id INT, period INT, value DOUBLE"),
        kilometres=25,
        rows_per_task=5,
    )
    assert values(result_df) == expected


def test_neighbour_join_scales_subquadratically_in_dense_regions(spark, monkeypatch):
    pair_counts = []
    original_median_per_place = proximity._median_per_place

    def count_pairs(lists_df, *args):
        pair_count = expr("count_if(is_home) * count_if(side = 0) AS pairs")
        pair_counts.append(
            lists_df.groupBy("patch").agg(pair_count).agg(F.sum("pairs")).first()[0]
        )
        return original_median_per_place(lists_df, *args)

    monkeypatch.setattr(proximity, "_median_per_place", count_pairs)
    for num_cities in (2000, 8000):
        ids_df = spark.range(num_cities, numPartitions=2)
        points_df = ids_df.selectExpr(
            "id", "rand(1) * 0.54 AS latitude", "rand(9) * 0.54 AS longitude"
        )
        neighbourhood_median(
            points_df, ids_df.selectExpr("id", "0 AS period", "rand(5) AS value"), 25
        )
    assert pair_counts[1] < 3**2 * pair_counts[0]
