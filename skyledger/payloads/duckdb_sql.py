"""DuckDB reference queries for the payload jobs, run on an export to verify Spark results in tests.

DuckDB accepts NaN and trailing commas in JSON and keeps the first of any duplicate keys, so those
cases are tested against Python's parser instead.
"""


def _extract_typed(path: str, json_types: str, cast_template: str) -> str:
    value = cast_template.format(f"json_extract_string(payload, '$.{path}')")
    return (
        f"CASE WHEN json_type(payload, '$.{path}') IN ({json_types}) THEN {value} END"
    )


def _extract_text(path: str) -> str:
    return _extract_typed(path, "'VARCHAR'", "{}")


def _extract_integer(path: str, sql_type: str = "INT") -> str:
    return _extract_typed(path, "'BIGINT', 'UBIGINT'", f"try_cast({{}} AS {sql_type})")


def _extract_number(path: str) -> str:
    return _extract_typed(
        path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "try_cast({} AS DOUBLE)"
    )


def _extract_rounded_int(path: str) -> str:
    return f"try_cast(round({_extract_number(path)}) AS INT)"


def epoch_to_timestamp_sql(epoch: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp, or null if out of range."""
    return f"CASE WHEN {epoch} BETWEEN -62135510400 AND 253402214399 THEN to_timestamp({epoch}) END"


def nan_to_null_sql(value: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"if(isnan({value}), NULL, {value})"


def _extract_timestamp(path: str) -> str:
    return epoch_to_timestamp_sql(_extract_integer(path, "BIGINT"))


def _with_payload_list(relation: str) -> str:
    return f"""
SELECT *, CASE
    WHEN json_type(document) = 'OBJECT' AND len(json_keys(document)) > 0 THEN [document]
    WHEN json_type(document) = 'ARRAY' AND list_distinct(json_type(document, '$[*]')) = ['OBJECT']
        THEN json_extract(document, '$[*]')
END AS payloads
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM {relation})
"""


def _unnest_payloads(relation: str) -> str:
    return f"""
SELECT
    * EXCLUDE (body, document, payloads),
    (generate_subscripts(payloads, 1) - 1)::INT AS position, unnest(payloads) AS payload
FROM ({_with_payload_list(relation)})
"""


_OBSERVATION = f"""
    {_extract_integer("id", "BIGINT")} AS city_id, {_extract_text("name")} AS city_name,
    {_extract_text("sys.country")} AS country, {_extract_timestamp("dt")} AS datetime,
    {_extract_timestamp("sys.sunrise")} AS sunrise, {_extract_timestamp("sys.sunset")} AS sunset,
    {_extract_integer("weather[0].id")} AS weather_id, {_extract_text("weather[0].main")} AS weather_main,
    {_extract_text("weather[0].description")} AS weather_description,
    {_extract_number("main.temp")} AS temperature, {_extract_number("main.feels_like")} AS feels_like,
    {_extract_number("main.temp_min")} AS temp_min, {_extract_number("main.temp_max")} AS temp_max,
    {_extract_rounded_int("main.pressure")} AS pressure, {_extract_rounded_int("main.humidity")} AS humidity,
    {_extract_rounded_int("main.sea_level")} AS sea_level, {_extract_rounded_int("main.grnd_level")} AS grnd_level,
    {_extract_number("wind.speed")} AS wind_speed, {_extract_number("wind.deg")} AS wind_deg,
    {_extract_number("wind.gust")} AS wind_gust, {_extract_rounded_int("clouds.all")} AS clouds,
    {_extract_rounded_int("visibility")} AS visibility, {_extract_integer("timezone")} AS timezone,
    {_extract_integer("cod")} AS code, {_extract_text("base")} AS base, {_extract_number("coord.lon")} AS longitude,
    {_extract_number("coord.lat")} AS latitude, {_extract_integer("sys.id", "BIGINT")} AS sys_id
"""

_RESPONSE_PAYLOADS = _unnest_payloads(
    "(SELECT DISTINCT * FROM api_responses WHERE status = 200)"
)

IS_COMPLETE = "city_id IS NOT NULL AND city_name IS NOT NULL AND datetime IS NOT NULL"

RESPONSE_OBSERVATIONS = (
    f"SELECT seq, position, {_OBSERVATION} FROM ({_RESPONSE_PAYLOADS})"
)

SAVED_FILE_OBSERVATIONS = f"""
SELECT file_id, position, {_OBSERVATION}
FROM ({_unnest_payloads("(SELECT file_id, content AS body FROM saved_documents)")})
"""

RESPONSE_VALIDATION = f"""
WITH complete AS (
    SELECT seq, count(*) AS size, bool_and(coalesce(
        json_type(payload, '$.name') = 'VARCHAR'
        AND regexp_full_match(json_extract(payload, '$.id'), '-?[0-9]+')
        AND regexp_full_match(json_extract(payload, '$.dt'), '-?[0-9]+'),
        false
    )) AS is_complete
    FROM ({_RESPONSE_PAYLOADS})
    GROUP BY seq
)
SELECT
    seq, location_id, status,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN body IS NULL OR regexp_full_match(body, '[ \\t\\r\\n]*')
            OR json(document)::VARCHAR IN ('null', '{{}}', '[]') THEN 'empty'
        WHEN is_complete IS NULL THEN 'malformed'
        WHEN NOT is_complete THEN 'incomplete'
        ELSE 'accepted'
    END AS verdict,
    coalesce(size, 0)::INT AS payloads
FROM ({_with_payload_list("(SELECT DISTINCT * FROM api_responses)")})
LEFT JOIN complete USING (seq)
"""

FLAT_PAYLOADS = """
SELECT
    seq, p.coord.lon AS coord_lon, p.coord.lat AS coord_lat, weather, base,
    p.main.temp AS main_temp, p.main.feels_like AS main_feels_like,
    p.main.temp_min AS main_temp_min, p.main.temp_max AS main_temp_max,
    p.main.pressure AS main_pressure, p.main.humidity AS main_humidity,
    p.main.sea_level AS main_sea_level, p.main.grnd_level AS main_grnd_level, visibility,
    p.wind.speed AS wind_speed, p.wind.deg AS wind_deg, p.wind.gust AS wind_gust,
    p.rain."1h" AS rain_1h, p.clouds."all" AS clouds_all, dt, p.sys.type AS sys_type,
    p.sys.id AS sys_id, p.sys.country AS sys_country, p.sys.sunrise AS sys_sunrise,
    p.sys.sunset AS sys_sunset, timezone, id, name, cod
FROM payload_archive AS p
"""

ARCHIVE_OBSERVATIONS = f"""
SELECT
    seq, id AS city_id, name AS city_name, sys_country AS country, {epoch_to_timestamp_sql("dt")} AS datetime,
    {epoch_to_timestamp_sql("sys_sunrise")} AS sunrise, {epoch_to_timestamp_sql("sys_sunset")} AS sunset,
    weather[1].id AS weather_id, weather[1].main AS weather_main,
    weather[1].description AS weather_description,
    {nan_to_null_sql("main_temp")} AS temperature, {nan_to_null_sql("main_feels_like")} AS feels_like,
    {nan_to_null_sql("main_temp_min")} AS temp_min, {nan_to_null_sql("main_temp_max")} AS temp_max,
    main_pressure AS pressure, main_humidity AS humidity, main_sea_level AS sea_level,
    main_grnd_level AS grnd_level, {nan_to_null_sql("wind_speed")} AS wind_speed,
    {nan_to_null_sql("wind_deg")} AS wind_deg, {nan_to_null_sql("wind_gust")} AS wind_gust,
    clouds_all AS clouds, visibility, timezone, cod AS code, base,
    {nan_to_null_sql("coord_lon")} AS longitude, {nan_to_null_sql("coord_lat")} AS latitude, sys_id
FROM ({FLAT_PAYLOADS})
"""

FIRST_FLAT_PAYLOADS = f"{FLAT_PAYLOADS} ORDER BY seq LIMIT 5"

MISSING_FIELDS = f"""
SELECT seq, missing_field, missing_field IN ('id', 'name', 'dt') AS required, id AS city_id
FROM (
    SELECT seq, id, unnest([
        if(id IS NULL, 'id', NULL), if(name IS NULL, 'name', NULL), if(dt IS NULL, 'dt', NULL),
        if(len(weather) > 0, NULL, 'weather'), if(sys_type IS NULL, 'sys.type', NULL),
        if(sys_sunrise IS NULL, 'sys.sunrise', NULL), if(sys_sunset IS NULL, 'sys.sunset', NULL)
    ]) AS missing_field
    FROM ({FLAT_PAYLOADS})
)
WHERE missing_field IS NOT NULL
"""

_WITH_LEAVES = f"""
WITH RECURSIVE nodes AS (
    SELECT seq, position, polled_at, NULL::VARCHAR AS path, payload AS node
    FROM ({_RESPONSE_PAYLOADS})
    UNION ALL
    SELECT seq, position, polled_at, concat_ws('.', path, child.key), child.value
    FROM (
        SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS child
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
),
leaves AS (
    SELECT *, CASE coalesce(json_type(node), 'NULL')
        WHEN 'NULL' THEN NULL WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string' ELSE 'number'
    END AS kind
    FROM nodes
    WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
)
"""

FIELD_PROFILE = f"""{_WITH_LEAVES}
SELECT
    path,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
    count(DISTINCT (seq, position)) AS present,
    count(DISTINCT (seq, position)) FILTER (kind IS NOT NULL) AS non_null,
    (SELECT count(*) FROM nodes WHERE path IS NULL) AS payloads
FROM leaves
GROUP BY path
"""

SCHEMA_DRIFT = f"""{_WITH_LEAVES}
SELECT
    timezone('UTC', polled_at)::DATE AS utc_day, path, kind AS json_type,
    if(expected IS NULL, 'unexpected', 'mistyped') AS finding,
    count(DISTINCT (seq, position)) AS payloads, min(polled_at) AS first_seen
FROM (
    SELECT *, CASE
        WHEN path = 'weather' THEN 'array'
        WHEN path IN ('name', 'base', 'sys.country') THEN 'string'
        WHEN path IN (
            'id', 'dt', 'visibility', 'timezone', 'cod', 'coord.lon', 'coord.lat', 'main.temp',
            'main.feels_like', 'main.temp_min', 'main.temp_max', 'main.pressure', 'main.humidity',
            'main.sea_level', 'main.grnd_level', 'wind.speed', 'wind.deg', 'wind.gust',
            'clouds.all', 'sys.type', 'sys.id', 'sys.sunrise', 'sys.sunset'
        ) THEN 'number'
    END AS expected
    FROM leaves
)
WHERE kind IS NOT NULL AND kind IS DISTINCT FROM expected
GROUP BY ALL
"""
