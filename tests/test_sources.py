"""Tests for the weather API client, landing folder, saved files, handoff and database."""

import io
import json
import urllib.error
import urllib.request
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

import pandas as pd
import pytest

from skyledger.payloads.saved_files import normalize_folder
from skyledger.plans.load import load
from skyledger.schema import LOCATION_SCHEMA, RESPONSE_SCHEMA
from skyledger.sources.documents import read_documents, save_documents
from skyledger.sources.handoff import read_handoff, write_handoff
from skyledger.sources.landing import LandingFolder
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.service import WeatherService, poll
from tests.rows import create_df, payload, response, create_response_df, utc, values

ENDPOINT = "https://weather.invalid/current"
# Dummy key for tests; not a real credential.
API_KEY = "made up/key-91f3"
LOCATION = {"location_id": 1, "search_text": "São José & 'Co',BR "}


def make_mock_transport(*outcomes):
    """Create a transport that records requests and returns or raises one outcome per attempt."""

    def transport(request):
        transport.requests.append(request)
        outcome = outcomes[request.attempt - 1]
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    transport.requests = []
    return transport


def test_request_includes_search_text_metric_units_api_key_and_timeout():
    transport = make_mock_transport((200, "{}"))
    WeatherService(ENDPOINT, API_KEY, transport, timeout=3).ask(LOCATION)
    [request] = transport.requests
    query_params = dict(parse_qsl(urlsplit(request.url).query))
    assert query_params == {
        "q": LOCATION["search_text"],
        "units": "metric",
        "appid": API_KEY,
    }
    assert request.timeout == 3


@pytest.mark.parametrize(
    ("answers", "status", "attempts"),
    [
        ([(503, ""), (200, "{}")], 200, 2),
        ([(503, "")] * 5, 503, 3),
        ([(429, ""), (200, "{}")], 429, 1),
        ([TimeoutError()], None, 1),
    ],
)
def test_retries_only_on_service_unavailable_and_at_most_twice(
    answers, status, attempts
):
    result = WeatherService(
        ENDPOINT, API_KEY, make_mock_transport(*answers), retry_wait=0
    ).ask(LOCATION)
    assert (result["status"], result["attempts"]) == (status, attempts)


def test_api_key_is_redacted_from_body_errors_and_repr():
    service = WeatherService(
        ENDPOINT, API_KEY, lambda request: (401, f"{request.url} {request!r}")
    )
    assert "91f3" not in service.ask(LOCATION)["body"] + repr(service)
    with pytest.raises(RuntimeError, match="redacted") as exc_info:
        WeatherService(
            ENDPOINT, API_KEY, make_mock_transport(ValueError(f"bad key {API_KEY}"))
        ).ask(LOCATION)
    assert "91f3" not in str(exc_info.value) and exc_info.value.__suppress_context__


def test_default_transport_returns_http_errors_as_responses(monkeypatch):
    def raise_not_found(url, timeout):
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO("não".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    result = WeatherService(ENDPOINT, API_KEY).ask(LOCATION)
    assert (result["status"], result["body"]) == (404, "não")


def test_landed_polls_request_each_location_once_and_have_increasing_seq(
    spark, tmp_path
):
    log_path = str(tmp_path / "requests.log")

    def transport(request):
        with open(log_path, "a") as file:
            file.write("x")
        return 200, "{}"

    rows = [(location_id, "same text", None, None, True) for location_id in range(20)]
    for location_id, search_text, active in [
        (20, None, True),
        (21, "a", False),
        (22, "a", None),
    ]:
        rows.append((location_id, search_text, None, None, active))
    locations_df = create_df(spark, rows, LOCATION_SCHEMA)
    service = WeatherService(ENDPOINT, API_KEY, transport)
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    first_df, second_df = (
        landing.read(landing.land(poll(locations_df, service, 3))) for _ in range(2)
    )

    assert values(first_df, "location_id") == list(range(20))
    assert max(values(first_df, "seq")) < min(values(second_df, "seq"))
    assert len(set(values(landing.read(), "seq"))) == 40
    assert (tmp_path / "requests.log").read_text() == "x" * 40


def test_landing_preserves_bodies_and_microsecond_precision(spark, tmp_path):
    bodies = [None, "", " ", 'a\r\n"b"\\\x00\u2028🌧', "x" * 200_000]
    timestamp = "1500-03-01 00:00:00.000001"
    rows = [response(seq, body, None, timestamp) for seq, body in enumerate(bodies)]
    responses_df = create_response_df(spark, *rows)
    landing = LandingFolder(spark, str(tmp_path))
    landing.land(responses_df)
    assert values(landing.read(), *RESPONSE_SCHEMA.names) == values(responses_df)


def test_saved_files_round_trip_and_empty_or_malformed_files_are_quarantined(
    spark, tmp_path
):
    valid_json = json.dumps(
        [payload(1, name="Água\r\n"), payload(2)], indent=4, ensure_ascii=False
    )
    documents = [(1, valid_json), (2, ""), (3, valid_json[:-30]), (4, "{}")]
    folder = tmp_path / "saved files"
    assert (
        save_documents(
            create_df(spark, documents, "file_id LONG, content STRING"), str(folder)
        )
        == 4
    )
    assert (folder / "1.json").read_bytes() == valid_json.encode()
    assert values(read_documents(spark, str(folder)), "file_id", "content") == documents

    quarantine = Quarantine.scratch(spark)
    observations_df = normalize_folder(spark, str(folder), quarantine)
    assert values(observations_df, "file_id", "position", "city_id") == [
        (1, 0, 1),
        (1, 1, 2),
    ]
    assert values(quarantine.read("documents")) == [
        ("2.json", "empty"),
        ("3.json", "malformed"),
        ("4.json", "empty"),
    ]


def test_read_documents_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_documents(spark, str(tmp_path / "absent"))


def test_write_handoff_overwrites_previous_handoff_and_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    write_handoff(spark.range(5), str(tmp_path))
    path = write_handoff(spark.range(7, 9, numPartitions=1), str(tmp_path))
    assert values(read_handoff(spark, path), "seq", "id") == [(0, 7), (1, 8)]
    assert (tmp_path / "notes.txt").exists()


def test_pandas_handoff_is_ordered_by_file_name_and_truncated_to_microseconds(
    spark, warehouse, tmp_path
):
    timestamp = pd.Timestamp("2026-02-15 12:00:00.000001999Z")
    for name, cities in {"b": ["last"], "a": ["first", "second"]}.items():
        pdf = pd.DataFrame(
            {"city_id": 1, "city_name": cities, "datetime": timestamp, "sunrise": 60}
        )
        pdf.to_parquet(tmp_path / f"{name}.parquet")
    load(warehouse, read_handoff(spark, str(tmp_path)), utc("2026-02-16"))
    assert values(warehouse.raw.read(), "city_name", "datetime", "sunrise") == [
        ("last", utc("2026-02-15 12:00:00.000001"), utc("1970-01-01 00:01"))
    ]


PUBLISHED_SCHEMA = "name STRING, day TIMESTAMP_NTZ, mean DOUBLE"
DST_GAP_MIDNIGHT = datetime(2018, 11, 4)
