"""Builders for small test inputs. All cities and readings are synthetic."""

import json
from collections import defaultdict
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schema import HANDOFF_SCHEMA, RAW_SCHEMA, RESPONSE_SCHEMA
from skyledger.sources.table import Table


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_epoch_seconds(text: str) -> int:
    return int(utc(text).timestamp())


def payload(
    city: int = 1001, at: str = "2026-02-15 12:00", temp=28.125, **overrides
) -> dict:
    return {
        "coord": {"lon": -42.8, "lat": -5.09},
        "weather": [
            {"id": 802, "main": "Clouds", "description": "some cloud", "icon": "03d"}
        ],
        "base": "stations",
        "main": {"temp": temp, "feels_like": 31.5, "temp_min": 27.0, "humidity": 70},
        "visibility": 10000,
        "wind": {"speed": 2.675, "deg": 120},
        "clouds": {"all": 40},
        "dt": to_epoch_seconds(at),
        "sys": {
            "type": 1,
            "id": 7,
            "country": "BR",
            "sunrise": 1771145700,
            "sunset": 1771190100,
        },
        "timezone": -10800,
        "id": city,
        "name": f"Cidade {city}",
        "cod": 200,
        **overrides,
    }


def response(
    seq: int, body, status: int | None = 200, at="2026-02-15 12:01", location_id=1
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return dict(zip(RESPONSE_SCHEMA.names, (seq, location_id, utc(at), status, text)))


def make_observation(city: int, at: str, **overrides) -> dict:
    return {
        "city_id": city,
        "city_name": f"Cidade {city}",
        "datetime": utc(at),
        "ingested_at": utc(at),
        "source_name": "earlier_feed",
        **overrides,
    }


def create_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, list(rows), RAW_SCHEMA)


def create_response_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, list(rows), RESPONSE_SCHEMA)


def create_handoff_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a handoff DataFrame. Each row's `seq` and `batch_id` default to its position."""
    sequenced_rows = [
        {"seq": seq, "batch_id": seq, **row} for seq, row in enumerate(rows)
    ]
    return create_df(spark, sequenced_rows, HANDOFF_SCHEMA)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Timestamps are in UTC."""
    selected_df = df.select(*columns or df.columns)
    table = selected_df.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def list_files_by_partition(table: Table) -> dict[str, set[str]]:
    """Return a local table's data file names, keyed by partition value as a string."""
    files = defaultdict(set)
    for path in Path(table.location().removeprefix("file:")).glob("*=*/*.parquet"):
        files[path.parent.name.partition("=")[2]].add(path.name)
    return dict(files)
