"""A small synthetic export covering many edge cases, including malformed JSON."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from skyledger import schema
from skyledger.schema import BIGINT, DOUBLE, INT, STRING, struct_of
from tests.rows import make_observation, payload, response, utc

_ARCHIVE_SCHEMA = struct_of(
    seq=BIGINT,
    coord=struct_of(lon=DOUBLE, lat=DOUBLE),
    weather=ArrayType(struct_of(id=INT, main=STRING, description=STRING, icon=STRING)),
    base=STRING,
    main=struct_of(
        **dict.fromkeys(["temp", "feels_like", "temp_min", "temp_max"], DOUBLE),
        **dict.fromkeys(["pressure", "humidity", "sea_level", "grnd_level"], INT),
    ),
    visibility=INT,
    wind=struct_of(speed=DOUBLE, deg=DOUBLE, gust=DOUBLE),
    rain=struct_of(**{"1h": DOUBLE}),
    clouds=struct_of(all=INT),
    dt=BIGINT,
    sys=schema.PAYLOAD_SCHEMA["sys"].dataType,
    timezone=INT,
    id=BIGINT,
    name=STRING,
    cod=INT,
)
_HANDOFF_SCHEMA = struct_of(
    **{
        field.name: field.dataType
        for field in schema.HANDOFF_SCHEMA
        if field.name != "grnd_level"
    },
    rain_1h=DOUBLE,
)
_SCHEMAS = {
    "weather_observations": schema.RAW_SCHEMA,
    "api_responses": schema.RESPONSE_SCHEMA,
    "handoff_rows": _HANDOFF_SCHEMA,
    "payload_archive": _ARCHIVE_SCHEMA,
    "saved_documents": schema.DOCUMENT_SCHEMA,
    "locations": schema.LOCATION_SCHEMA,
}

# Three co-located cities and two nearby, a pair across the antimeridian, a pair across the pole,
# one with null coordinates and one with out-of-range coordinates.
_COORDINATES = {
    1: (-5.09, -42.8),
    2: (-5.09, -42.8),
    3: (-5.09, -42.8),
    4: (-5.2, -42.9),
    5: (-5.4, -42.95),
    6: (-16.5, 179.95),
    -7: (-16.5, -179.95),
    8: (89.95, 10.0),
    9: (89.95, -170.0),
    10: (None, None),
    10_000_000_011: (123.0, 999.0),
}
_STATIONS = {
    1: [1],
    2: [1, 2],
    3: [2, 3, None],
    4: [3],
    6: [4, 5],
    -7: [5],
    8: [9],
    9: [None],
}
_NAMES = [
    "São José",
    "São José",
    "SÃO JOSÉ",
    "São José ",
    'O\'Água, "x"',
    "",
    "n" * 700,
]
# The Unix epoch, a DST gap at midnight, a DST overlap, and the hours around the fixed timestamps
# in skyledger.rehearsal.
_PERIODS = [
    "1969-12-31 20:00",
    "2018-11-03 23:00",
    "2019-02-16 23:00",
    "2019-03-04 20:00",
    "2019-03-07 20:00",
    "2019-03-10 02:00",
]
_MALFORMED_BODIES = [
    *(
        None,
        "",
        " \n",
        "null",
        "{}",
        " { }\n",
        "[\n]",
        "[1,2]",
        '"later"',
        "7",
        "[null]",
        "[{}]",
    ),
    *(
        "<html>busy</html>",
        "{bad",
        '{"id":1,"name":"a","dt":5} x',
        '[{"id":1,"name":"a","dt":5},',
    ),
    *('[{"id":1,"name":"a","dt":5},3]', '{"ID":1,"name":"a","dt":5}', "{'id':1}"),
    '{"a.b":1,"a":{"b":"x","c":{"d":{"e":[1],"f":null,"g":{}}}}}',
]


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write an export as one Parquet file per table. Tables not in `rows_by_table` are empty."""
    for name, table_schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    whole_second_rows = [
        row for row in observations if row["datetime"].microsecond == 0
    ]
    keys = [
        (row["city_id"], row["datetime"]) for row in rng.sample(whole_second_rows, 25)
    ]
    keys += [
        (1, utc("2019-02-17 02:30")),
        (99, max(row["datetime"] for row in whole_second_rows)),
    ]
    keys += [
        (
            rng.choice([1, 1, 2, 99]),
            utc("2019-03-12 01:00") + timedelta(minutes=20 * step),
        )
        for step in range(25)
    ]
    responses = _generate_responses(rng, keys)
    bodies = [row["body"] for row in responses[:45] if row["body"] is not None]
    return {
        "weather_observations": observations,
        "api_responses": responses,
        "handoff_rows": _generate_handoff_rows(rng, keys, whole_second_rows),
        "payload_archive": _generate_archive_rows(rng, keys),
        "saved_documents": [
            {"file_id": index - 2, "saved_at": utc("2019-03-12"), "content": body}
            for index, body in enumerate(bodies)
        ],
        "locations": _generate_locations(),
    }


def _generate_measurements(rng: random.Random) -> dict:
    return {
        "temperature": rng.choice(
            [None, 1.005, -1.005, 2.675, 60.0, 301.2, *[20.5] * 3, 0.125]
        ),
        "feels_like": rng.choice([None, 1e30, round(rng.uniform(-5, 35), 3)]),
        "temp_min": rng.choice([None, 18.0, 25.0]),
        "temp_max": rng.choice([None, 22.0, 30.0, 302.0]),
        "weather_main": rng.choice([None, "Rain", "Rain", "rain", "Drizzle", "Clear"]),
        "humidity": rng.choice([None, 0, 55, 100, 255]),
        "pressure": rng.choice([None, 0, 850, 1013]),
        "clouds": rng.choice([None, -1, 40]),
        "wind_speed": rng.choice([None, -1.0, 0.0, 0.005, 3.5]),
        "wind_deg": rng.choice([None, 0.0, 22.5, 180.0, 337.5, 360.0, 999.0]),
        "wind_gust": rng.choice([None, 7.5]),
    }


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = {}

    def add_row(city_id: int, observed_at: datetime, **overrides) -> None:
        ingestion_delay = timedelta(minutes=rng.choice([0, 7, 5 * 60, 30 * 24 * 60]))
        rows[city_id, observed_at] = {
            **make_observation(
                city_id,
                observed_at.replace(tzinfo=None).isoformat(),
                **_generate_measurements(rng),
            ),
            "city_name": (
                rng.choice(_NAMES) if city_id in (1, 2) else f"Cidade {city_id}"
            ),
            "country": rng.choice(["BR", "NA", None]) if city_id in (1, 3) else "BR",
            "sunrise": rng.choice(
                [None, observed_at, observed_at + timedelta(hours=1)]
            ),
            "sunset": rng.choice([None, observed_at, observed_at + timedelta(hours=9)]),
            "latitude": _COORDINATES[city_id][0],
            "longitude": _COORDINATES[city_id][1],
            "sys_id": rng.choice(_STATIONS.get(city_id, [None])),
            "ingested_at": observed_at + ingestion_delay,
            **overrides,
        }

    for start in map(utc, _PERIODS):
        for city_id in _COORDINATES if start.year > 2000 else [10]:
            for step in rng.sample(range(48), 30 if city_id == 1 else 4):
                add_row(
                    city_id,
                    start
                    + timedelta(minutes=10 * step, seconds=rng.choice([0, 0, 0.25])),
                )
    for observed_at in (
        "2019-02-17 01:30",
        "2019-02-17 02:30",
        "2019-03-10 05:30",
        "2019-03-10 05:30:00.5",
    ):
        add_row(1, utc(observed_at))
    # Rows at the earlier build's watermark and a fraction of a second after it; likewise for the
    # latest timestamp.
    add_row(4, utc("2019-03-07 23:59:00.2"), ingested_at=utc("2019-03-07 23:59:30"))
    add_row(4, utc("2019-03-07 23:59:00"), ingested_at=utc("2019-03-07 23:59:30"))
    add_row(5, utc("2019-03-07 23:59:00"), ingested_at=utc("2019-03-08"))
    add_row(6, utc("2019-03-07 23:59:00.7"), ingested_at=utc("2019-03-08"))
    add_row(4, utc("2019-03-11 10:00:00"))
    add_row(4, utc("2019-03-11 10:00:00.5"))
    # A stuck sensor spanning exactly one day, with gaps of exactly and just over six hours.
    for hours in (0, 1, 2, 3, 9, 15.001, 24):
        add_row(
            8,
            utc("2019-03-06") + timedelta(hours=hours),
            temperature=4.5,
            weather_main="Snow",
        )
    return list(rows.values())


def _generate_payload(rng: random.Random, keys: list) -> dict:
    city_id, observed_at = rng.choice(keys)
    record = payload(city_id, dt=int(observed_at.timestamp()), name=rng.choice(_NAMES))
    record["main"].update(
        temp=rng.choice([None, "n/a", "12", True, 17, 1.005]),
        humidity=rng.choice([None, 70, 70.5, -0.5, 1e12]),
    )
    edge_cases = [
        *(
            {"weather": value}
            for value in ([], None, {"id": 1}, [{"main": 5}, {"main": "Fog"}])
        ),
        *({"wind": "calm"}, {"rain": {"1h": 0.3}}, {"cod": "200"}),
        *({"timezone": 2**40}, {"base": 1}),
        *({"id": None}, {"name": 12}, {"name": "12"}, {"dt": 10**15}, {"id": 1.5}),
    ]
    return {**record, **rng.choice(edge_cases + [{}] * len(edge_cases))}


def _generate_responses(rng: random.Random, keys: list) -> list[dict]:
    bodies = list(_MALFORMED_BODIES)
    for _ in range(130):
        content = rng.choice(
            [
                _generate_payload(rng, keys),
                [_generate_payload(rng, keys) for _ in range(3)],
            ]
        )
        bodies.append(json.dumps(content, indent=rng.choice([None, 2])))
    rows = []
    for index, body in enumerate(bodies):
        status = rng.choice([200, 200, 200, 200, None, 404, 429, 503])
        fetched_at = datetime(2019, 3, 12, 22) + timedelta(
            minutes=5 * rng.randrange(50), microseconds=rng.choice([0, 0, 1])
        )
        status = 200 if index < len(_MALFORMED_BODIES) else status
        rows.append(
            response(
                index**3,
                body,
                status,
                fetched_at.isoformat(),
                rng.choice([1, 1, 2, 50]),
            )
        )
    return rows + rng.sample(rows, 20)


def _generate_handoff_rows(
    rng: random.Random, keys: list, existing_rows: list[dict]
) -> list[dict]:
    rows = []
    for seq in range(150):
        city_id, observed_at = rng.choice(keys)
        row = {
            "city_id": city_id,
            "city_name": rng.choice(_NAMES[:2]),
            "datetime": observed_at,
        }
        row |= _generate_measurements(rng) | {
            "seq": seq * 10,
            "batch_id": seq // 3,
            "rain_1h": 0.5,
        }
        row |= rng.choice([{}, {"temperature": math.nan}, {"humidity": math.nan}])
        row |= rng.choice(
            [{}, {"humidity": 54.5}, {"pressure": -0.5}, {"visibility": 1e12}]
        )
        if seq % 17 == 5:
            row[rng.choice(schema.REQUIRED_COLUMNS)] = None
        rows.append(row)
    rows.append({**existing_rows[-1], "seq": 9000, "batch_id": 9000})
    return rows + rows[:20]


def _generate_archive_rows(rng: random.Random, keys: list) -> list[dict]:
    rain = {"id": 500, "main": "Rain"}
    mist = {"id": 701, "main": "Mist"}
    old_keys = [
        (1, utc("2018-11-04 01:00") + timedelta(minutes=25 * step))
        for step in range(12)
    ]
    rows = []
    for seq in rng.sample(range(1000), 80):
        city_id, observed_at = rng.choice(old_keys + keys[:3])
        row = payload(
            city_id,
            temp=rng.choice([math.nan, 2.675]),
            dt=int(observed_at.timestamp()),
            seq=seq,
        )
        row["weather"] = rng.choice(
            [None, [], [rain], [mist, rain], [rain, rain], [None, mist]]
        )
        row["rain"] = rng.choice(
            [None, *({"1h": mm} for mm in (None, math.nan, -1.0, 0.4, 2.5))]
        )
        row[rng.choice(["id", "name", "dt", "sys", "main", *["wind"] * 10])] = None
        rows.append(row)
    return rows


def _generate_locations() -> list[dict]:
    rows = [
        (1, "São José,BR", 1, "Asia/Kathmandu", True),
        (2, " sao jose & co = 100%+, 'br' ", 1, "Europe/Oslo", True),
        (-3, "São José,BR", 2, None, True),
        (4, "b,BR", 2, "Pacific/Fiji", False),
        (5, "", 3, "Nowhere/Unset", True),
        (6, None, 4, "America/New_York", True),
        (7, "unknown", None, "UTC", True),
        (8, "unknown too", None, "+03:00", True),
        (9, "e,BR", 5, "europe/lisbon", None),
        (10, "never loaded", 404, "Europe/Lisbon", True),
    ]
    return [dict(zip(schema.LOCATION_SCHEMA.names, row)) for row in rows]
