"""Tests for the physical plan properties that jobs need to scale to large tables."""

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from skyledger.analytics import queries as analytics
from skyledger.models import queries as models
from skyledger.payloads import gate
from skyledger.payloads import queries as payloads
from skyledger.payloads.normalize import extract_observations
from skyledger.quality import queries as quality
from skyledger.session import scoped_settings
from skyledger.sources import export
from skyledger.workspace import checkpoint, shared_folder
from tests.rows import values


def get_query_plan(df, mode="formatted"):
    with scoped_settings(
        df.sparkSession, {"spark.sql.debug.maxToStringFields": "1000"}
    ):
        with redirect_stdout(io.StringIO()) as output:
            df.explain(mode)
    return output.getvalue()


def test_transform_runs_in_one_jvm_stage_and_parses_json_once(spark, odd_dir):
    validated_df = gate.validate_responses(export.responses(spark, odd_dir))
    plan = get_query_plan(extract_observations(gate.accepted(validated_df), ["seq"]))
    assert "Exchange" not in plan and "Python" not in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


def test_transform_query_does_not_shuffle_body_column(spark, odd_dir, monkeypatch):
    plans, original_write = [], payloads.write_handoff
    spy = lambda df, folder: plans.append(get_query_plan(df)) or original_write(
        df, folder
    )
    monkeypatch.setattr(payloads, "write_handoff", spy)
    payloads.transform_responses(spark, odd_dir)
    assert "seq" in get_shuffled_columns(
        plans[0]
    ) and "body" not in get_shuffled_columns(plans[0])
    assert "EqualTo(status,200)" in plans[0] and "Python" not in plans[0]


@pytest.mark.parametrize(
    "query", [payloads.profile_payload_fields, payloads.payload_schema_drift]
)
def test_profiling_sends_shapes_not_bodies_to_shuffles_and_udfs(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr("skyledger.payloads.explore.checkpoint", lambda df: df)
    plan = get_query_plan(query(spark, odd_dir))
    assert "shape" in get_shuffled_columns(plan) and "body" not in get_shuffled_columns(
        plan
    )
    udf_inputs = re.findall(r"ArrowEvalPython\nInput \[\d+\]: (.*)", plan)
    assert udf_inputs and all(
        "documents#" in cols and "body#" not in cols for cols in udf_inputs
    )


def test_daily_mart_reads_nine_columns_and_shuffles_partial_aggregates_once(
    spark, odd_dir
):
    plan = get_query_plan(models.daily_city_mart(spark, odd_dir))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 9
    assert plan.count("hashpartitioning") == 1 and "partial_avg" in plan


@pytest.mark.parametrize("query", [models.latest_readings, models.latest_days])
def test_latest_row_queries_avoid_global_sort(spark, odd_dir, query):
    plan = get_query_plan(query(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.current_conditions,
        analytics.hottest_cities_per_day,
        analytics.sample_readings_per_city,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.rolling_day_temperature,
        analytics.condition_episodes,
        analytics.hourly_grid_fill,
        quality.stuck_sensor_runs,
        quality.last_good_response,
        quality.rows_missed_by_mark,
    ],
)
def test_only_slice_aggregates_are_shuffled_by_series_key(spark, odd_dir, query):
    plan = get_query_plan(query(spark, odd_dir), "simple")
    children = re.findall(
        r"hashpartitioning\((?:city_id|location_id)#\d+L, \d+\).*\n(.*)", plan
    )
    assert all(
        re.search(r"Aggregate\(keys?=\[\w+#\d+L, _slice#\w+\]", node)
        for node in children
    )
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_checkpointed_dataframe_can_be_joined_to_its_source(spark):
    counts_df = spark.range(4).groupBy(expr("id DIV 2 AS pair")).count()
    pairs_df = checkpoint(counts_df.select("pair"))
    assert values(counts_df.join(pairs_df, "pair")) == [(0, 2), (1, 2)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scoped_settings_restores_session_config_on_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    with pytest.raises(ZeroDivisionError), scoped_settings(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
