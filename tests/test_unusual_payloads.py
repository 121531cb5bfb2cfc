"""Test queries on synthetic edge-case payloads against hand-computed expected results."""

import pytest

from skyledger.analytics import archive
from skyledger.analytics import queries as analytics
from skyledger.payloads import queries
from skyledger.sources import export
from skyledger.sources.quarantine import Quarantine
from tests import odd_export
from tests.rows import response, values

REQUIRED_FIELDS_JSON = '"id":1,"name":"a","dt":1552400000'
NESTING_DEPTH = 20_000
EDGE_CASE_BODIES = [
    f'{{{REQUIRED_FIELDS_JSON}}}]],"closed":true}} <html>',
    f'{{{REQUIRED_FIELDS_JSON}}}]],"x":[[',
    f'{{{REQUIRED_FIELDS_JSON},"main":{{"temp":5}},"main":"n/a"}}',
    f'{{{REQUIRED_FIELDS_JSON},"visibility":"n/a","weather":[{{"id":1,"main":"Clear","main":"Rain"}}]}}',
    '{"id":1,"name":"a","dt":1552400000000}',
    f'{{"id":{"9" * 50},"name":"a","dt":1552400000}}',
    f'{{{REQUIRED_FIELDS_JSON},"base":5,'
    + '"x":{' * NESTING_DEPTH
    + '"1h":-1e3'
    + "}" * (NESTING_DEPTH + 1),
]


@pytest.fixture(scope="module")
def unusual_dir(tmp_path_factory):
    rain_fields = {"id": 1, "rain": {"1h": 2.0}, "weather": [{"main": "Rain"}]}
    tables = {
        "api_responses": [
            response(seq, body) for seq, body in enumerate(EDGE_CASE_BODIES)
        ]
        * 2,
        "payload_archive": [
            {"seq": 1, "dt": 1552400000000, **rain_fields},
            {"seq": 2, "dt": 2**62, **rain_fields},
        ],
    }
    return odd_export.write(tmp_path_factory.mktemp("unusual"), tables)


def test_responses_are_classified_by_json_validity_and_type(spark, unusual_dir):
    verdicts = values(queries.gate_responses(spark, unusual_dir), "seq", "verdict")
    assert verdicts == list(enumerate(["malformed"] * 2 + ["accepted"] * 5))


def test_duplicate_json_keys_use_last_value_despite_type_mismatches(spark, unusual_dir):
    df = queries.transform_responses(spark, unusual_dir)
    assert values(
        df, "seq", "city_id", "temperature", "weather_id", "weather_main"
    ) == [
        (2, 1, None, None, None),
        (3, 1, None, 1, "Rain"),
        (4, 1, None, None, None),
        (5, None, None, None, None),
        (6, 1, None, None, None),
    ]


def test_profile_includes_deeply_nested_fields(spark, unusual_dir):
    assert values(queries.profile_payload_fields(spark, unusual_dir)) == [
        ("base", "number", 1, 1, 5),
        ("dt", "number", 5, 5, 5),
        ("id", "number", 5, 5, 5),
        ("main", "string", 1, 1, 5),
        ("name", "string", 5, 5, 5),
        ("visibility", "string", 1, 1, 5),
        ("weather", "array", 1, 1, 5),
        ("x." * NESTING_DEPTH + "1h", "number", 1, 1, 5),
    ]


@pytest.mark.parametrize(
    "query", [analytics.daily_rainfall, analytics.daily_condition_mix]
)
def test_timestamp_after_year_9999_maps_to_correct_local_day(spark, unusual_dir, query):
    days_df = query(spark, unusual_dir).selectExpr("unix_date(local_day) AS day")
    assert values(days_df) == [(1552400000000 - 3 * 3600) // 86400]


def test_out_of_range_timestamp_is_quarantined(spark, unusual_dir):
    quarantine = Quarantine.scratch(spark)
    archive.quarantine_invalid_timestamps(
        export.archive(spark, unusual_dir), quarantine
    )
    assert values(quarantine.read("undatable_payloads"), "seq") == [2]
