"""Schemas for API responses, payloads, observations and the raw table."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type whose fields are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


class RawColumn(NamedTuple):
    """A raw table column, with its source path in the payload and its name in the staging model."""

    name: str
    type: DataType
    payload_path: str | None
    staging_name: str


# Raw table columns, in order. Dashboards depend on these names and types. The `weather.*` paths
# refer to the first element of the payload's array; columns without a path are set at load time.
RAW_COLUMNS = (
    RawColumn("city_id", BIGINT, "id", "id_cidade"),
    RawColumn("city_name", STRING, "name", "cidade"),
    RawColumn("country", STRING, "sys.country", "pais"),
    RawColumn("datetime", TIMESTAMP, "dt", "data_observacao"),
    RawColumn("sunrise", TIMESTAMP, "sys.sunrise", "nascer_sol"),
    RawColumn("sunset", TIMESTAMP, "sys.sunset", "por_sol"),
    RawColumn("weather_id", INT, "weather.id", "id_clima"),
    RawColumn("weather_main", STRING, "weather.main", "clima_principal"),
    RawColumn("weather_description", STRING, "weather.description", "descricao_clima"),
    RawColumn("temperature", DOUBLE, "main.temp", "temperatura"),
    RawColumn("feels_like", DOUBLE, "main.feels_like", "sensacao_termica"),
    RawColumn("temp_min", DOUBLE, "main.temp_min", "temperatura_minima"),
    RawColumn("temp_max", DOUBLE, "main.temp_max", "temperatura_maxima"),
    RawColumn("pressure", INT, "main.pressure", "pressao"),
    RawColumn("humidity", INT, "main.humidity", "umidade"),
    RawColumn("sea_level", INT, "main.sea_level", "nivel_mar"),
    RawColumn("grnd_level", INT, "main.grnd_level", "nivel_solo"),
    RawColumn("wind_speed", DOUBLE, "wind.speed", "velocidade_vento"),
    RawColumn("wind_deg", DOUBLE, "wind.deg", "direcao_vento"),
    RawColumn("wind_gust", DOUBLE, "wind.gust", "rajada_vento"),
    RawColumn("clouds", INT, "clouds.all", "nebulosidade"),
    RawColumn("visibility", INT, "visibility", "visibilidade"),
    RawColumn("timezone", INT, "timezone", "fuso_horario"),
    RawColumn("code", INT, "cod", "codigo_resposta"),
    RawColumn("base", STRING, "base", "base_origem"),
    RawColumn("longitude", DOUBLE, "coord.lon", "longitude"),
    RawColumn("latitude", DOUBLE, "coord.lat", "latitude"),
    RawColumn("sys_id", BIGINT, "sys.id", "id_sistema"),
    RawColumn("ingested_at", TIMESTAMP, None, "data_ingestao"),
    RawColumn("source_name", STRING, None, "fonte_dado"),
)

RAW_SCHEMA = struct_of(**{column.name: column.type for column in RAW_COLUMNS})
OBSERVATION_SCHEMA = struct_of(
    **{column.name: column.type for column in RAW_COLUMNS if column.payload_path}
)
OBSERVATION_KEY = ("city_id", "datetime")
REQUIRED_COLUMNS = ("city_id", "city_name", "datetime")

# Lineage columns stored with each raw row to identify its source response, if any.
PROVENANCE_SCHEMA = struct_of(response_seq=BIGINT, polled_at=TIMESTAMP)

# Integer measures such as humidity are declared DOUBLE because the API sometimes sends fractional
# values; they are converted to integers when rows are conformed to the raw table.
PAYLOAD_SCHEMA = struct_of(
    coord=struct_of(lon=DOUBLE, lat=DOUBLE),
    weather=ArrayType(struct_of(id=INT, main=STRING, description=STRING)),
    base=STRING,
    main=struct_of(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        pressure=DOUBLE,
        humidity=DOUBLE,
        sea_level=DOUBLE,
        grnd_level=DOUBLE,
    ),
    visibility=DOUBLE,
    wind=struct_of(speed=DOUBLE, deg=DOUBLE, gust=DOUBLE),
    clouds=struct_of(all=DOUBLE),
    dt=BIGINT,
    sys=struct_of(type=INT, id=BIGINT, country=STRING, sunrise=BIGINT, sunset=BIGINT),
    timezone=INT,
    id=BIGINT,
    name=STRING,
    cod=INT,
)

# Normalised rows delivered by upstream tools. Integer measures are still DOUBLE at this stage.
_INTEGER_MEASURES = (
    "pressure",
    "humidity",
    "sea_level",
    "grnd_level",
    "clouds",
    "visibility",
)
HANDOFF_SCHEMA = struct_of(
    seq=BIGINT,
    batch_id=BIGINT,
    **{
        field.name: DOUBLE if field.name in _INTEGER_MEASURES else field.dataType
        for field in OBSERVATION_SCHEMA
    },
)

# `seq` increases with arrival order; rows with the same `seq` are duplicates.
RESPONSE_SCHEMA = struct_of(
    seq=BIGINT, location_id=BIGINT, polled_at=TIMESTAMP, status=INT, body=STRING
)
LOCATION_SCHEMA = struct_of(
    location_id=BIGINT,
    search_text=STRING,
    city_id=BIGINT,
    zone_name=STRING,
    active=BOOLEAN,
)
DOCUMENT_SCHEMA = struct_of(file_id=BIGINT, saved_at=TIMESTAMP, content=STRING)
