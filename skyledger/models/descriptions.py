"""Descriptions of warehouse relations and their key columns, shown to SQL clients as comments."""

from skyledger.sources.description import Description

_CITY_ID_DESCRIPTION = "The weather service's id of the city."
_OBSERVED_AT_DESCRIPTION = "The instant at which the weather was observed."
_INGESTED_AT_DESCRIPTION = "When the raw row was last inserted or corrected."
_SOURCE_DESCRIPTION = "The feed that first wrote the row; corrections keep it."
_LOCAL_DAY_DESCRIPTION = (
    "The midnight that starts the day on the warehouse's wall clock."
)
_OBSERVATION_DESCRIPTIONS = {
    "chave_grao_clima": "MD5 of the city id and the local second; repeats if a clock hour does.",
    "id_cidade": _CITY_ID_DESCRIPTION,
    "data_observacao": "The observation time on the warehouse's wall clock, in whole seconds.",
    "hora_observacao": "That time, cut to the hour.",
    "data_referencia": _LOCAL_DAY_DESCRIPTION,
    "hora_do_dia": "The local hour, 0 to 23.",
    "data_carga_dw": "When a build took the row into the intermediate table.",
}

RAW = Description(
    "Observations as the service reported them, one row per city and instant.",
    {
        "city_id": _CITY_ID_DESCRIPTION,
        "datetime": _OBSERVED_AT_DESCRIPTION,
        "ingested_at": _INGESTED_AT_DESCRIPTION,
        "source_name": _SOURCE_DESCRIPTION,
    },
)
STAGING = Description(
    "The raw rows under the warehouse's column names, with no value changed.",
    {
        "id_cidade": _CITY_ID_DESCRIPTION,
        "data_observacao": _OBSERVED_AT_DESCRIPTION,
        "data_ingestao": _INGESTED_AT_DESCRIPTION,
        "fonte_dado": _SOURCE_DESCRIPTION,
    },
    built_from="weather_observations",
)
INTERMEDIATE = Description(
    "Every observation in local time, with its hour, day and surrogate key; unrounded.",
    _OBSERVATION_DESCRIPTIONS | {"data_ingestao": _INGESTED_AT_DESCRIPTION},
    built_from="stg_weather_observations",
)
READINGS = Description(
    "The fact table for dashboards: one row per observation, with measures ready to show.",
    _OBSERVATION_DESCRIPTIONS
    | {
        "data_observacao_formatada": "The local time as the text YYYY-MM-DD HH:MM:SS.",
        "temperatura_celsius": "Air temperature in degrees Celsius, at two decimals.",
        "sensacao_termica_celsius": "Felt temperature in degrees Celsius, at two decimals.",
        "velocidade_vento": "Wind speed in metres per second, at two decimals.",
    },
    built_from="int_weather_observations",
)
DAILY_CITY = Description(
    "Means, extremes and the number of readings per city and local day.",
    {
        "id_cidade": _CITY_ID_DESCRIPTION,
        "data_referencia": _LOCAL_DAY_DESCRIPTION,
        "media_temperatura": "The mean of the day's unrounded temperatures, in degrees Celsius.",
        "temperatura_minima_dia": "The least minimum temperature that the day's readings report.",
        "temperatura_maxima_dia": "The greatest maximum temperature that they report.",
        "quantidade_leituras": "The day's readings, also those without measures.",
    },
    built_from="int_weather_observations",
)
