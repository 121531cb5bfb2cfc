"""Transformations that build each warehouse layer from its upstream layer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hour, lit

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    truncate_to_day,
    truncate_to_hour,
    to_local_timestamp,
    format_local_timestamp,
)
from skyledger.functions.keys import grain_key
from skyledger.functions.numbers import round_to_two_decimals
from skyledger.schema import RAW_COLUMNS

GRAIN_KEY = "chave_grao_clima"
OBSERVED_AT = "data_observacao"
INGESTED_AT = "data_ingestao"
LOADED_AT = "data_carga_dw"

# Output columns of the materialized models and the daily mart, in order.
INTERMEDIATE_COLUMNS = """
    chave_grao_clima id_cidade cidade pais data_observacao hora_observacao data_referencia
    hora_do_dia id_clima clima_principal descricao_clima temperatura sensacao_termica
    temperatura_minima temperatura_maxima pressao umidade nivel_mar nivel_solo velocidade_vento
    direcao_vento rajada_vento nebulosidade visibilidade longitude latitude data_ingestao
    data_carga_dw
""".split()
READINGS_COLUMNS = """
    chave_grao_clima id_cidade cidade pais data_observacao data_observacao_formatada
    hora_observacao data_referencia hora_do_dia clima_principal descricao_clima
    temperatura_celsius sensacao_termica_celsius umidade pressao velocidade_vento nebulosidade
    visibilidade latitude longitude data_carga_dw
""".split()
DAILY_GRAIN = ("id_cidade", "cidade", "pais", "data_referencia")
_DAILY_MEASURES = (
    "avg(temperatura) AS media_temperatura",
    "min(temperatura_minima) AS temperatura_minima_dia",
    "max(temperatura_maxima) AS temperatura_maxima_dia",
    "avg(umidade) AS media_umidade",
    "avg(velocidade_vento) AS media_velocidade_vento",
    "count(*) AS quantidade_leituras",
)

_STAGING_COLUMNS = tuple(
    f"{column.name} AS {column.staging_name}" for column in RAW_COLUMNS
)


def staging(raw_df: DataFrame) -> DataFrame:
    """Rename the raw columns to their warehouse names, leaving values unchanged."""
    return raw_df.selectExpr(*_STAGING_COLUMNS)


def staging_view_sql(raw_relation: str) -> str:
    """Return the view SQL equivalent to `staging` over the given relation."""
    return f"SELECT {', '.join(_STAGING_COLUMNS)} FROM {raw_relation}"


def with_local_time(staging_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Convert the observation time to local time in `zone` and add the local day.

    All cities use the same time zone, so day boundaries are consistent across the warehouse.
    """
    local_df = staging_df.withColumn(OBSERVED_AT, to_local_timestamp(OBSERVED_AT, zone))
    return local_df.withColumn("data_referencia", truncate_to_day(col(OBSERVED_AT)))


def intermediate(
    staging_df: DataFrame, run_at: datetime, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Enrich observations with local time, hour and day grains, surrogate key and load time."""
    local_ts = col(OBSERVED_AT)
    derived_cols = {
        GRAIN_KEY: grain_key(col("id_cidade"), local_ts),
        "hora_observacao": truncate_to_hour(local_ts),
        "hora_do_dia": hour(local_ts),
        LOADED_AT: lit(run_at),
    }
    return (
        with_local_time(staging_df, zone)
        .withColumns(derived_cols)
        .selectExpr(*INTERMEDIATE_COLUMNS)
    )


def with_display_values(observations_df: DataFrame) -> DataFrame:
    """Add the formatted local timestamp and round the display measures to two decimals."""
    return observations_df.withColumns(
        {
            "data_observacao_formatada": format_local_timestamp(col(OBSERVED_AT)),
            "temperatura_celsius": round_to_two_decimals(col("temperatura")),
            "sensacao_termica_celsius": round_to_two_decimals(col("sensacao_termica")),
            "velocidade_vento": round_to_two_decimals(col("velocidade_vento")),
        }
    )


def readings(intermediate_df: DataFrame) -> DataFrame:
    """Build the fact table for dashboards. Rows inherit the intermediate model's load time."""
    return with_display_values(intermediate_df).selectExpr(*READINGS_COLUMNS)


def daily_city(intermediate_df: DataFrame) -> DataFrame:
    """Compute averages, min/max temperatures and reading counts per city and local day.

    Name and country are part of the grain, so a city renamed during a day gets one row per name.
    """
    return intermediate_df.groupBy(*DAILY_GRAIN).agg(*map(expr, _DAILY_MEASURES))


def daily_city_view_sql(intermediate_relation: str) -> str:
    """Return the view SQL equivalent to `daily_city` over the given relation."""
    grain = ", ".join(DAILY_GRAIN)
    measures = ", ".join(_DAILY_MEASURES)
    return f"SELECT {grain}, {measures} FROM {intermediate_relation} GROUP BY {grain}"


def daily_city_from_raw(raw_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Build the daily mart directly from raw rows."""
    return daily_city(with_local_time(staging(raw_df), zone))
