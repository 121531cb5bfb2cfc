"""Reference DuckDB SQL for the models, run on an export. Tests compare the Spark output to it."""

RUN_TIME_SQL = "TIMESTAMPTZ '2019-03-14 06:00:00+00'"
LAST_BUILD_SQL = "TIMESTAMPTZ '2019-03-12 01:00:00+00'"
EARLY_BUILD_SQL = "TIMESTAMPTZ '2019-03-08 00:00:00+00'"

LOCAL_TIME = "timezone('America/Sao_Paulo', datetime)"
LOCAL_SECOND = f"date_trunc('second', {LOCAL_TIME})"
LOCAL_DAY = f"{LOCAL_TIME}::DATE"
GRAIN_KEY = f"md5(city_id || '-' || strftime({LOCAL_SECOND}, '%Y-%m-%d %H:%M:%S'))"


def round_two_decimals_sql(expr: str) -> str:
    """Return SQL that rounds a double to two decimals via its shortest decimal representation."""
    return f"try_cast({expr}::VARCHAR AS DECIMAL(18, 2))"


def high_water_mark_sql(raw_relation: str) -> str:
    """Return SQL for the high-water mark of a model built from `raw_relation`."""
    return f"(SELECT coalesce(max({LOCAL_SECOND}), TIMESTAMP '1900-01-01') FROM {raw_relation})"


def intermediate_sql(raw_relation: str, loaded_at: str) -> str:
    """Return SQL that builds the intermediate model from `raw_relation`."""
    return f"""
SELECT
    {GRAIN_KEY} AS chave_grao_clima, city_id AS id_cidade, city_name AS cidade, country AS pais,
    {LOCAL_SECOND} AS data_observacao, date_trunc('hour', {LOCAL_TIME}) AS hora_observacao,
    {LOCAL_DAY}::TIMESTAMP AS data_referencia, hour({LOCAL_TIME})::INT AS hora_do_dia,
    weather_id AS id_clima, weather_main AS clima_principal, weather_description AS descricao_clima,
    temperature AS temperatura, feels_like AS sensacao_termica, temp_min AS temperatura_minima,
    temp_max AS temperatura_maxima, pressure AS pressao, humidity AS umidade,
    sea_level AS nivel_mar, grnd_level AS nivel_solo, wind_speed AS velocidade_vento,
    wind_deg AS direcao_vento, wind_gust AS rajada_vento, clouds AS nebulosidade,
    visibility AS visibilidade, longitude, latitude, ingested_at AS data_ingestao,
    {loaded_at} AS data_carga_dw
FROM {raw_relation}
"""


def readings_sql(raw_relation: str, loaded_at: str) -> str:
    """Return SQL that builds the readings mart from `raw_relation`."""
    return f"""
SELECT
    chave_grao_clima, id_cidade, cidade, pais, data_observacao,
    strftime(data_observacao, '%Y-%m-%d %H:%M:%S') AS data_observacao_formatada,
    hora_observacao, data_referencia, hora_do_dia, clima_principal, descricao_clima,
    {round_two_decimals_sql("temperatura")} AS temperatura_celsius,
    {round_two_decimals_sql("sensacao_termica")} AS sensacao_termica_celsius,
    umidade, pressao, {round_two_decimals_sql("velocidade_vento")} AS velocidade_vento,
    nebulosidade, visibilidade, latitude, longitude, data_carga_dw
FROM ({intermediate_sql(raw_relation, loaded_at)})
"""


def daily_city_sql(raw_relation: str) -> str:
    """Return SQL that builds the daily mart from `raw_relation`."""
    return f"""
SELECT
    city_id AS id_cidade, city_name AS cidade, country AS pais,
    {LOCAL_DAY}::TIMESTAMP AS data_referencia, avg(temperature) AS media_temperatura,
    min(temp_min) AS temperatura_minima_dia, max(temp_max) AS temperatura_maxima_dia,
    avg(humidity) AS media_umidade, avg(wind_speed) AS media_velocidade_vento,
    count(*) AS quantidade_leituras
FROM {raw_relation}
GROUP BY ALL
"""


STAGING = """
SELECT * FROM weather_observations AS staged (
    id_cidade, cidade, pais, data_observacao, nascer_sol, por_sol, id_clima, clima_principal,
    descricao_clima, temperatura, sensacao_termica, temperatura_minima, temperatura_maxima,
    pressao, umidade, nivel_mar, nivel_solo, velocidade_vento, direcao_vento, rajada_vento,
    nebulosidade, visibilidade, fuso_horario, codigo_resposta, base_origem, longitude, latitude,
    id_sistema, data_ingestao, fonte_dado
)
"""

INTERMEDIATE = intermediate_sql("weather_observations", RUN_TIME_SQL)

READINGS = readings_sql("weather_observations", RUN_TIME_SQL)

DAILY_CITY = daily_city_sql("weather_observations")

_LATEST_TWENTY = f"""
SELECT
    *, {LOCAL_SECOND} AS data_observacao,
    row_number() OVER (ORDER BY data_observacao DESC, city_id, datetime DESC)::INT AS position
FROM weather_observations
QUALIFY position <= 20
"""

LATEST_OBSERVATIONS = f"""
SELECT
    position, city_id AS id_cidade, city_name AS cidade, data_observacao, temperature AS temperatura
FROM ({_LATEST_TWENTY})
"""

LATEST_READINGS = f"""
SELECT
    position, city_id AS id_cidade, city_name AS cidade, data_observacao,
    strftime(data_observacao, '%Y-%m-%d %H:%M:%S') AS data_observacao_formatada,
    {round_two_decimals_sql("temperature")} AS temperatura_celsius, humidity AS umidade
FROM ({_LATEST_TWENTY})
"""

LATEST_DAYS = f"""
SELECT
    row_number() OVER (
        ORDER BY data_referencia DESC, id_cidade, cidade, pais NULLS FIRST
    )::INT AS position,
    *
FROM ({DAILY_CITY})
QUALIFY position <= 20
"""
