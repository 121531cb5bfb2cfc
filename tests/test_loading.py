"""Tests for loading API responses and handoffs into the raw table."""

import gzip
import json
from itertools import starmap
from pathlib import Path

import pytest

from skyledger.errors import ConstraintError, MissingColumnsError
from skyledger.payloads.normalize import normalize
from skyledger.plans.compaction import compact_raw
from skyledger.plans.ingest import ingest, load_waiting, replay, transform
from skyledger.plans.load import DEFAULT_SOURCE, import_raw_table, load
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.handoff import read_handoff
from tests.rows import (
    list_files_by_partition,
    create_df,
    create_handoff_df,
    make_observation,
    payload,
    create_raw_df,
    response,
    create_response_df,
    utc,
    values,
)

NOON, RUN = "2026-02-15 12:00", utc("2026-02-16")


def test_upsert_overwrites_with_null_and_preserves_source_name(spark, warehouse):
    existing_rows = [
        make_observation(city_id, NOON, wind_gust=4.5) for city_id in (1, 2)
    ]
    import_raw_table(warehouse, create_raw_df(spark, *existing_rows))
    result = load(
        warehouse,
        create_handoff_df(spark, make_observation(1, NOON), make_observation(3, NOON)),
        RUN,
    )

    assert result.raw_rows == 3
    assert values(
        warehouse.raw.read(), "city_id", "wind_gust", "ingested_at", "source_name"
    ) == [
        (1, None, RUN, "earlier_feed"),
        (2, 4.5, utc(NOON), "earlier_feed"),
        (3, None, RUN, DEFAULT_SOURCE),
    ]


def test_incomplete_row_quarantines_entire_batch(spark, warehouse):
    handoff_df = create_handoff_df(
        spark,
        make_observation(1, NOON, batch_id=7),
        make_observation(2, NOON, batch_id=7, city_name=None),
        make_observation(3, NOON, batch_id=8, city_name=""),
    )
    load(warehouse, handoff_df, RUN)
    assert values(warehouse.raw.read(), "city_id") == [3]
    assert values(warehouse.quarantine.read("batches"), "city_id") == [1, 2]


def test_rejected_and_empty_handoffs_write_nothing(spark, warehouse):
    handoff_df = create_handoff_df(
        spark, make_observation(1, NOON), make_observation(2, NOON, datetime=None)
    )
    with pytest.raises(MissingColumnsError, match="city_id"):
        load(warehouse, handoff_df.drop("city_id"), RUN)
    with pytest.raises(ConstraintError):
        load(warehouse, handoff_df.drop("batch_id"), RUN)
    assert load(warehouse, create_handoff_df(spark), RUN).raw_rows == 0
    assert not list_files_by_partition(warehouse.raw)


def test_ingest_quarantines_rejected_responses_and_is_idempotent(spark, warehouse):
    responses_df = create_response_df(
        spark,
        response(1, payload(9), status=401),
        response(2, "[]"),
        response(3, "{bad"),
        response(4, [payload(9), payload(name=None)]),
        response(6, [payload(1, temp=2), payload(1, temp=3)]),
        response(5, payload(1, temp=1)),
    )
    ingest(warehouse, responses_df, RUN)
    original_files = list_files_by_partition(warehouse.raw)
    assert ingest(warehouse, responses_df, utc("2026-02-17")).written.isEmpty()

    assert list_files_by_partition(warehouse.raw) == original_files
    assert values(warehouse.raw.read(), "city_id", "temperature", "response_seq") == [
        (1, 3.0, 6)
    ]
    assert values(warehouse.quarantine.read("responses"), "seq", "verdict") == [
        (1, "http_error"),
        (2, "empty"),
        (3, "malformed"),
        (4, "incomplete"),
    ]


def test_replay_handles_duplicate_and_out_of_order_deliveries(spark, warehouse):
    newer = response(2, payload(temp=2))
    older = response(1, [payload(temp=1), payload(5)])
    for delivery in ([newer], [older, newer], [older]):
        warehouse.landing.land(create_response_df(spark, *delivery))
    replay(warehouse, RUN)
    assert values(warehouse.raw.read(), "city_id", "response_seq") == [
        (5, 1),
        (1001, 2),
    ]


@pytest.mark.parametrize("job", [load_waiting, replay])
def test_corrupt_landing_record_is_quarantined_without_blocking_load(
    spark, warehouse, job
):
    first_delivery = warehouse.landing.land(
        create_response_df(spark, response(1, payload(1)))
    )
    warehouse.landing.land(create_response_df(spark, response(2, payload(2))))
    # Simulate a line truncated during a file copy.
    line = '{"seq":3,"location_id":1,"status":200,"body":"{'
    Path(
        warehouse.landing.path.removeprefix("file:"), first_delivery, "copied.json"
    ).write_text(line)
    job(warehouse, RUN)
    assert (
        values(warehouse.raw.read(), "city_id") == [1, 2]
        and not warehouse.waiting_deliveries()
    )
    assert values(warehouse.quarantine.read("responses"), "verdict", "body") == [
        ("damaged", line)
    ]


def test_small_load_writes_only_deltas_until_compaction(spark, warehouse):
    import_raw_table(
        warehouse,
        create_raw_df(
            spark, *(make_observation(city_id, NOON) for city_id in range(500))
        ),
    )
    warehouse.expose_views()
    original_files = list_files_by_partition(warehouse.raw)["2026-02-15"]
    for seq in (1, 2, 3):
        body = [payload(city_id, temp=seq) for city_id in (0, 500)]
        ingest(warehouse, create_response_df(spark, response(seq, body)), RUN)
    assert original_files < list_files_by_partition(warehouse.raw)["2026-02-15"]
    assert (warehouse.raw.count(), warehouse.raw.corrections.count()) == (501, 5)

    current_rows = values(warehouse.raw.read())
    assert values(warehouse.raw.read().filter("temperature > 0"), "temperature") == [
        3,
        3,
    ]
    assert values(spark.table(warehouse.raw_view).drop("utc_day")) == current_rows
    warehouse.raw.fold_corrections(min_share=0.02)
    assert warehouse.raw.corrections.count() == 5
    compact_raw(warehouse)
    assert (
        values(warehouse.raw.uncorrected.read()) == current_rows
        and len(current_rows) == 501
    )
    assert not list_files_by_partition(warehouse.raw.corrections)


def test_replay_preserves_corrections_and_stale_rows_are_quarantined(spark, warehouse):
    ingest(warehouse, create_response_df(spark, response(5, payload(1, temp=1))), RUN)
    load(
        warehouse,
        create_handoff_df(spark, make_observation(1, NOON, temperature=2.0)),
        RUN,
    )
    replay(warehouse, RUN)
    ingest(warehouse, create_response_df(spark, response(4, payload(1, temp=3))), RUN)
    assert values(warehouse.raw.read(), "temperature") == [2]
    assert values(
        warehouse.quarantine.read("stale"), "response_seq", "temperature"
    ) == [(4, 3)]


def test_out_of_range_integers_have_distinct_rejection_reason(spark, warehouse):
    bodies = [payload(dt=1552400000000), payload(10**30), payload(id="1")]
    result = ingest(
        warehouse, create_response_df(spark, *starmap(response, enumerate(bodies))), RUN
    )
    rejected = values(warehouse.quarantine.read("responses"), "seq", "verdict")
    assert result.raw_rows == 0 and rejected == [
        (0, "unfit"),
        (1, "unfit"),
        (2, "incomplete"),
    ]


def test_missing_optional_fields_are_null_unless_transform_is_strict(spark, warehouse):
    responses_df = create_response_df(spark, response(1, payload(weather=[], sys={})))
    delivery = warehouse.landing.land(responses_df)
    handoff_df = read_handoff(spark, transform(warehouse, delivery))
    assert values(handoff_df, "city_id", "weather_main", "sunrise") == [
        (1001, None, None)
    ]
    with pytest.raises(ConstraintError, match="sys.sunrise.*weather"):
        transform(warehouse, delivery, strict=True)


def test_unknown_field_does_not_shadow_normalized_column(spark):
    payloads_df = create_df(
        spark, [({"temp": 1.5}, 9.0)], "main STRUCT<temp: DOUBLE>, temperature DOUBLE"
    )
    assert values(normalize(payloads_df), "temperature", "city_id") == [(1.5, None)]


def test_two_warehouses_cannot_share_database_names(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), prefix=warehouse.prefix).create_layers()


def test_corrected_partition_is_reaggregated_only_when_modified(spark, warehouse):
    def ingest_and_get_totals(seq, *payloads):
        ingest(warehouse, create_response_df(spark, response(seq, list(payloads))), RUN)
        return {
            day.day: total
            for day, total in warehouse.raw.summary("sum(temperature)").items()
        }

    previous_noon = "2026-02-14 12:00"
    import_raw_table(
        warehouse,
        create_raw_df(
            spark, make_observation(1, previous_noon), make_observation(1, NOON)
        ),
    )
    assert ingest_and_get_totals(
        1, payload(1, previous_noon, temp=1), payload(1, temp=2)
    ) == {14: 1, 15: 2}
    for file in Path(warehouse.raw.path.removeprefix("file:")).glob(
        "*=2026-02-14/*.parquet"
    ):
        file.write_text("Made unreadable for the test.")
    assert ingest_and_get_totals(2, payload(1, temp=5)) == {14: 1, 15: 5}
    assert ingest_and_get_totals(3, payload(2, temp=4)) == {14: 1, 15: 9}


def test_landing_stores_responses_losslessly_as_compressed_json_lines(spark, warehouse):
    responses = [response(seq, payload(seq, temp=seq / 7)) for seq in range(2000)]
    bodies = sorted(row["body"] for row in responses)
    delivery = warehouse.landing.land(create_response_df(spark, *responses).coalesce(2))
    files = list(
        Path(warehouse.landing.path.removeprefix("file:"), delivery).glob("part-*")
    )
    assert sum(file.stat().st_size for file in files) < sum(map(len, bodies)) / 4
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["body"] for line in lines) == bodies
    assert values(warehouse.landing.read(delivery), "body") == bodies
