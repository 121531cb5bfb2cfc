"""Tests for time zone handling, hash keys, decimal rounding and strict JSON parsing."""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions import clock
from skyledger.functions.json_objects import is_empty_document, parse_objects
from skyledger.functions.keys import fingerprint, grain_key
from skyledger.functions.numbers import round_to_two_decimals
from skyledger.schema import BIGINT, DOUBLE, INT, STRING, struct_of
from skyledger.session import scoped_settings
from tests.rows import create_df, utc, values

# Timestamps every ten minutes across a DST gap and overlap in the warehouse time zone, a DST gap
# in New York, and the Unix epoch.
INSTANTS = [
    utc(start) + timedelta(minutes=10 * step, microseconds=step % 2)
    for start in (
        "2018-11-04 01:00",
        "2019-02-17 00:00",
        "2019-03-10 04:00",
        "1969-12-31 22:00",
    )
    for step in range(24)
]


def to_local_time(timestamp):
    return timestamp.astimezone(ZoneInfo(clock.DEFAULT_ZONE)).replace(tzinfo=None)


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "America/Sao_Paulo"]
)
def test_time_grains_are_independent_of_session_time_zone(spark, session_zone):
    local_ts = clock.to_local_timestamp("at")
    grains = [
        clock.truncate_to_hour(local_ts),
        clock.truncate_to_day(local_ts),
        clock.format_local_timestamp(local_ts),
    ]
    with scoped_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        timestamps_df = create_df(spark, [(ts,) for ts in INSTANTS], "at TIMESTAMP")
        result_df = timestamps_df.select(
            "at", local_ts, *grains, clock.local_date("at"), clock.utc_date("at")
        )
        rows = values(result_df.toDF(*"abcdefg"))
    for ts, *actual in rows:
        local = to_local_time(ts).replace(microsecond=0)
        hour = local.replace(minute=0, second=0)
        assert actual == [
            local,
            hour,
            hour.replace(hour=0),
            str(local),
            local.date(),
            ts.date(),
        ]


@pytest.mark.parametrize("mark", ["2018-11-04 00:30", "2019-02-16 23:30", "1900-01-01"])
def test_is_after_local_time_handles_dst_transitions(spark, mark):
    mark = datetime.fromisoformat(mark)
    timestamps_df = create_df(spark, [(ts,) for ts in INSTANTS], "at TIMESTAMP")
    filtered_df = timestamps_df.filter(clock.is_after_local_time(col("at"), mark))
    assert values(filtered_df) == sorted(
        ts for ts in INSTANTS if to_local_time(ts) > mark
    )


def test_utc_dates_covering_stays_within_valid_date_range():
    assert clock.utc_dates_covering([date.min]) == {date.min, date(1, 1, 2)}


def test_grain_key_hashes_city_and_local_second(spark):
    df = create_df(
        spark,
        [
            (0, 1001, 1771156800),
            (1, 1001, 1550367000),
            (2, 1001, 1550370600),
            (3, None, 0),
        ],
        "n INT, city BIGINT, dt BIGINT",
    )
    key = grain_key(col("city"), clock.to_local_timestamp(timestamp_seconds("dt")))
    assert values(df.withColumn("key", key), "n", "key") == [
        (0, "2f261a5c4c26263482b39e6ea840b2cb"),
        (1, "07b7ea969136075051dcce9cc35ff856"),
        (2, "07b7ea969136075051dcce9cc35ff856"),
        (3, None),
    ]


def test_fingerprint_distinguishes_nulls_case_and_whitespace(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("a ", None), ("A", None), ("", "a")]
    df = create_df(spark, pairs, "x STRING, y STRING")
    assert len(set(values(df.select(fingerprint("x", "y").alias("hash"))))) == len(
        pairs
    )


def test_round_to_two_decimals_rounds_half_away_from_zero(spark):
    expected = {
        1.005: "1.01",
        -1.005: "-1.01",
        2.675: "2.68",
        0.125: "0.13",
        1e30: None,
    }
    df = create_df(spark, [(value,) for value in expected], "x DOUBLE")
    actual = dict(values(df.withColumn("y", round_to_two_decimals(col("x")))))
    assert actual == {value: text and Decimal(text) for value, text in expected.items()}


ITEM_SCHEMA = struct_of(
    id=BIGINT,
    name=STRING,
    main=struct_of(temp=DOUBLE),
    weather=ArrayType(struct_of(id=INT, main=STRING)),
)

# Synthetic inputs, some deliberately malformed.
JSON_EDGE_CASES = [
    *('{"id":1,"id":2}', '{"id":1,"id":"x"}', '{"name":5,"name":"a"}'),
    *('{"main":{"temp":1,"temp":2}}', '{"main":{"temp":1},"main":{}}'),
    *(
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '[{"id":1}],[{"id":2}]',
        '{"id":1}}',
    ),
    *(
        '{"id":1,}',
        '[{"id":1},]',
        "{'id':1}",
        '{"id":01}',
        '{"main":{"temp":NaN}}',
        '{"x":"a\tb"}',
    ),
    *(
        '{"name":"a\\q,"id":1}',
        '{"main":{"temp":1e999}}',
        '{"id":99999999999999999999}',
    ),
    *(
        '{"name":"S\\u00e3o \\ud83c\\udf27"}',
        '{"name":"true"}',
        '{"name":true}',
        '{"name":"[1"}',
    ),
    *('{"weather":[{"id":3},5]}', '{"weather":[{"id":4294967296}]}'),
    *('\n [ {"id":1} ]\n', "\ufeff{}"),
    *(
        '{"id":1}]],"closed":true} <html>',
        '{"id":1}]],"x":[[',
        '[{"id":1}],[{}]],"x":[[]',
    ),
    '{"main":{"temp":5},"main":"n/a"}',
    '{"id":"n/a","weather":[{"id":1,"main":"Clear","main":"Rain"}]}',
    '{"id":"7","name":"{","main":"{\\"temp\\":1}","weather":"[{}]"}',
    *('{"name":1e999}', '{"id":5.0,"name":""}', '{"id":1e2}'),
    '{"weather":[{"id":1}],"weather":{}}',
]

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text('a1 "é', max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(
        st.sampled_from(["id", "name", "main", "temp", "weather"]), children
    ),
)


def coerce_to_type(value, data_type):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [coerce_to_type(element, data_type.elementType) for element in value]
    if data_type == DOUBLE and type(value) in (int, float) and math.isfinite(value):
        return float(value)
    if data_type in (INT, BIGINT) and type(value) is int:
        limit = 2**31 if data_type == INT else 2**63
        return value if -limit <= value < limit else None
    return value if data_type == STRING and isinstance(value, str) else None


def parse_with_python(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    items = value if isinstance(value, list) else [value]
    return (
        coerce_to_type(items, ArrayType(ITEM_SCHEMA))
        if all(type(item) is dict for item in items)
        else None
    )


def assert_parsed_like_python(spark, texts):
    df = create_df(spark, [(text,) for text in texts], "text STRING")
    for row in (
        df.withColumn("items", parse_objects("text", ITEM_SCHEMA)).toArrow().to_pylist()
    ):
        assert row["items"] == parse_with_python(row["text"]), row["text"]


def test_json_parsing_matches_python_on_edge_cases(spark):
    assert_parsed_like_python(spark, JSON_EDGE_CASES)


@given(documents=st.lists(json_values, min_size=40))
def test_json_parsing_matches_python_on_every_prefix(spark, documents):
    texts = [json.dumps(document) for document in documents]
    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    assert_parsed_like_python(spark, prefixes)


json_fragments = st.sampled_from(
    [*"[]{},: ", "]]", "[[", '"x":', '"closed":true', '{"id":2}', "<html>"]
)


@given(tails=st.lists(st.lists(json_fragments, max_size=7).map("".join), min_size=100))
def test_json_parsing_matches_python_with_trailing_fragments(spark, tails):
    bodies = ['{"id":1}', '[{"id":1}]', '[{"id":"x"}']
    assert_parsed_like_python(spark, [body + tail for body in bodies for tail in tails])


def test_detects_empty_documents(spark):
    empty_documents = [None, "", " \t\r\n", " null ", "{ }", "[\n]"]
    df = create_df(
        spark,
        [(text,) for text in [*empty_documents, "[{}]", "0", "\f", "{} x"]],
        "text STRING",
    )
    assert set(values(df.filter(is_empty_document("text")))) == set(empty_documents)
