"""Tests for the reshape, schema conformance, merge and data quality operators."""

import math
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from skyledger.errors import MissingColumnsError
from skyledger.operators.assertions import DataTest, profile_columns, run_tests
from skyledger.operators.conform import SchemaDiff, conform_to_schema, diff_schemas
from skyledger.operators.merge import high_water_mark, replace_by_key, upsert
from skyledger.operators.ranking import latest_per_key
from skyledger.operators.reshape import (
    drop_columns,
    first_element,
    flatten,
    rename_columns,
)
from tests.rows import create_df, utc, values


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    schema = "a STRUCT<b: STRUCT<`c.d`: INT, `e``f`: ARRAY<INT>>>, z INT"
    flat_df = flatten(
        create_df(spark, [({"b": {"c.d": 1, "e`f": [2]}}, 3), (None, 4)], schema), "/"
    )
    assert flat_df.columns == ["a/b/c.d", "a/b/e`f", "z"]
    assert [tuple(row) for row in flat_df.orderBy("z").collect()] == [
        (1, [2], 3),
        (None, None, 4),
    ]


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(create_df(spark, [], "a STRUCT<b: INT>, a_b INT"), "_")


def test_first_element_of_null_or_empty_array_is_null(spark):
    df = create_df(spark, [([5, 6],), ([],), (None,)], "items ARRAY<INT>")
    assert values(first_element(df, "items")) == [None, None, 5]


def test_renames_do_not_chain(spark):
    df = create_df(spark, [], "a INT, b INT")
    assert rename_columns(df, {"a": "b", "b": "c", "absent": "d"}).columns == ["b", "c"]


def test_dropping_missing_column_raises_only_in_strict_mode(spark):
    df = create_df(spark, [], "`sys.type` INT, b INT")
    assert drop_columns(df, ["sys.type", "absent"]).columns == ["b"]
    with pytest.raises(MissingColumnsError, match="absent"):
        drop_columns(df, ["absent"], strict=True)


@pytest.mark.parametrize(
    ("have", "want", "cases"),
    [
        (
            "DOUBLE",
            "INT",
            [(0.5, 1), (-2.5, -3), (0.49999999999999994, 0), (2**31 - 0.5, None)],
        ),
        ("DOUBLE", "INT", [(math.nan, None), (math.inf, None), (None, None)]),
        ("DOUBLE", "DOUBLE", [(math.nan, None), (1.5, 1.5)]),
        ("BIGINT", "TIMESTAMP", [(-1, utc("1969-12-31 23:59:59")), (2**62, None)]),
        ("STRING", "BIGINT", [("12", 12), ("n/a", None)]),
    ],
)
def test_conform_to_schema_casts_values_or_returns_null(spark, have, want, cases):
    rows = [(index, value, 0) for index, (value, _) in enumerate(cases)]
    df = create_df(spark, rows, f"n INT, x {have}, extra INT")
    conformed_df = conform_to_schema(
        df, StructType.fromDDL(f"x {want}, absent STRING"), keep=["n"]
    )
    assert values(conformed_df) == [
        (index, expected, None) for index, (_, expected) in enumerate(cases)
    ]


@pytest.mark.usefixtures("spark")
def test_diff_schemas_ignores_column_order_and_nullability():
    old_schema = StructType.fromDDL("a INT, b INT, c INT")
    assert not diff_schemas(
        old_schema, StructType.fromDDL("c INT, b INT NOT NULL, a INT")
    )
    diff = diff_schemas(old_schema, StructType.fromDDL("a INT, b DOUBLE, d INT"))
    assert diff == SchemaDiff(added=("d",), removed=("c",), retyped=("b",))


def test_replace_by_key_keeps_all_source_rows_per_key(spark):
    target_df = create_df(
        spark, [(1, "old"), (1, "older"), (2, "kept")], "k INT, v STRING"
    )
    source_df = create_df(spark, [(1, "a"), (1, "b")], "k INT, v STRING")
    assert values(replace_by_key(target_df, source_df, ["k"])) == [
        (1, "a"),
        (1, "b"),
        (2, "kept"),
    ]


@given(
    writes=st.lists(
        st.tuples(st.integers(0, 6), st.none() | st.integers(0, 9)), min_size=8
    )
)
def test_upsert_matches_sequential_writes_and_is_idempotent(spark, writes):
    expected = {key: (key, -1, "first") for key in range(3)}
    target_df = create_df(spark, list(expected.values()), "k INT, v INT, source STRING")
    for key, value in writes:
        expected[key] = (key, value, expected[key][2] if key in expected else "second")

    batch_rows = [(*write, "second", seq) for seq, write in enumerate(writes)]
    batch_df = create_df(
        spark, batch_rows, "k INT, v INT, source STRING, seq INT"
    ).repartition(3)
    latest_df = latest_per_key(batch_df, ["k"], ["seq"]).drop("seq")
    merged_df = upsert(target_df, latest_df, ["k"], keep=["source"])
    assert values(merged_df) == sorted(expected.values())
    assert values(upsert(merged_df, latest_df, ["k"], keep=["source"])) == sorted(
        expected.values()
    )


def test_upsert_ignores_older_or_equal_versions(spark):
    schema = "k INT, version INT, v STRING"
    target_df = create_df(
        spark, [(1, 5, "old"), (2, 5, "old"), (3, 5, "old"), (4, None, "old")], schema
    )
    source_df = create_df(
        spark, [(1, 4, "new"), (2, 5, "new"), (3, 6, "new"), (4, 0, "new")], schema
    )
    merged_df = upsert(target_df, source_df, ["k"], version="version")
    assert values(merged_df, "k", "v") == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (4, "new"),
    ]


def test_high_water_mark_defaults_to_1900_for_empty_table(spark):
    assert high_water_mark(create_df(spark, [], "at TIMESTAMP_NTZ"), "at") == datetime(
        1900, 1, 1
    )


def test_data_tests_count_null_rows_and_duplicated_values(spark):
    df = create_df(
        spark, [(None, 1), (None, 2), (1, 3), (1, 4), (1, 5), (2, 6)], "a INT, b INT"
    )
    tests = [
        DataTest("m", column, kind)
        for column in "ab"
        for kind in ("not_null", "unique")
    ]
    assert values(
        run_tests({"m": df}, tests), "column_name", "test", "failures", "passed"
    ) == [
        ("a", "not_null", 2, False),
        ("a", "unique", 1, False),
        ("b", "not_null", 0, True),
        ("b", "unique", 0, True),
    ]


def test_profile_counts_empty_string_and_zero_as_non_null(spark):
    df = create_df(spark, [("", 0), (None, 1)], "`it's.text` STRING, n INT")
    assert values(profile_columns(df)) == [
        ("it's.text", 0, "string", 1, 1),
        ("n", 1, "int", 2, 0),
    ]
