"""Reference DuckDB SQL that computes each job's expected output from an export, for tests."""

from skyledger.models.duckdb_sql import (
    EARLY_BUILD_SQL,
    GRAIN_KEY,
    LAST_BUILD_SQL,
    LOCAL_DAY,
    LOCAL_SECOND,
    LOCAL_TIME,
    RUN_TIME_SQL,
    daily_city_sql,
    intermediate_sql,
    high_water_mark_sql,
    readings_sql,
    round_two_decimals_sql,
)
from skyledger.payloads.duckdb_sql import (
    ARCHIVE_OBSERVATIONS,
    IS_COMPLETE,
    RESPONSE_OBSERVATIONS,
    nan_to_null_sql,
)


def deduplicate_handoff_sql(handoff_sql: str) -> str:
    """Return SQL that conforms hand-off rows to the schema and keeps the latest row per key."""
    double_cols = (
        "temperature feels_like temp_min temp_max wind_speed wind_deg wind_gust".split()
    )
    int_cols = "pressure humidity sea_level clouds visibility".split()
    conform_exprs = [
        *(
            f"{nan_to_null_sql(name)} AS {name}"
            for name in [*double_cols, "longitude", "latitude"]
        ),
        *(f"try_cast(round({name}) AS INT) AS {name}" for name in int_cols),
    ]
    return f"""
SELECT * EXCLUDE (batch_id, rain_1h) REPLACE ({", ".join(conform_exprs)}), NULL::INT AS grnd_level
FROM ({handoff_sql})
QUALIFY row_number() OVER (PARTITION BY city_id, datetime ORDER BY seq DESC) = 1
"""


def upsert_sql(updates_sql: str) -> str:
    """Return SQL for the raw table after upserting deduplicated rows, flagged by `is_written`."""
    return f"""
WITH winners AS ({updates_sql})
SELECT *, false AS is_written FROM weather_observations ANTI JOIN winners USING (city_id, datetime)
UNION ALL BY NAME
SELECT
    winners.* EXCLUDE (seq), {RUN_TIME_SQL} AS ingested_at,
    coalesce(old.source_name, 'openweather_api') AS source_name, true AS is_written
FROM winners LEFT JOIN weather_observations AS old USING (city_id, datetime)
"""


def intermediate_source_sql(initial_raw: str, current_raw: str) -> str:
    """Return SQL for the intermediate table's source rows after a full and an incremental build."""
    return f"""
WITH delta AS (SELECT * FROM {current_raw} WHERE {LOCAL_TIME} > {high_water_mark_sql(initial_raw)})
SELECT * FROM {initial_raw} WHERE {GRAIN_KEY} NOT IN (SELECT {GRAIN_KEY} FROM delta)
UNION ALL BY NAME
SELECT * FROM delta
"""


def readings_source_sql(initial_raw: str, built_at: str, current_raw: str) -> str:
    """Return SQL for readings source rows and `loaded_at` after a full and an incremental build."""
    return f"""
SELECT *, {built_at} AS loaded_at FROM {initial_raw}
UNION ALL BY NAME
SELECT *, {RUN_TIME_SQL} AS loaded_at FROM {current_raw} WHERE {LOCAL_SECOND} > {high_water_mark_sql(initial_raw)}
"""


EARLY_ROWS = (
    f"(SELECT * FROM weather_observations WHERE ingested_at < {EARLY_BUILD_SQL})"
)

# Source rows of the intermediate table after the early build and an incremental refresh.
INTERMEDIATE_SOURCE_AFTER_REFRESH = intermediate_source_sql(
    f"(SELECT *, {EARLY_BUILD_SQL} AS loaded_at FROM {EARLY_ROWS})",
    f"(SELECT *, {RUN_TIME_SQL} AS loaded_at FROM weather_observations)",
)

_ACCEPTED = f"""
FROM ({RESPONSE_OBSERVATIONS}) QUALIFY bool_and({IS_COMPLETE}) OVER (PARTITION BY seq)
"""

_DEDUPLICATED_RESPONSES = f"""
SELECT * EXCLUDE (position)
FROM ({_ACCEPTED})
QUALIFY row_number() OVER (PARTITION BY city_id, datetime ORDER BY seq DESC, position DESC) = 1
"""

DEDUPLICATED_HANDOFF = deduplicate_handoff_sql(
    f"FROM handoff_rows QUALIFY bool_and({IS_COMPLETE}) OVER (PARTITION BY batch_id)"
)

_DEDUPLICATED_ARCHIVE = f"""
SELECT * FROM ({ARCHIVE_OBSERVATIONS})
WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY city_id, datetime ORDER BY seq DESC) = 1
"""

RAW_AFTER_INGEST = (
    f"SELECT * EXCLUDE (is_written) FROM ({upsert_sql(_DEDUPLICATED_RESPONSES)})"
)

RAW_AFTER_LOAD = (
    f"SELECT * EXCLUDE (is_written) FROM ({upsert_sql(DEDUPLICATED_HANDOFF)})"
)

RAW_AFTER_REPLAY = f"""
SELECT * EXCLUDE (seq, polled_at), seq, polled_at
FROM ({_DEDUPLICATED_RESPONSES}) JOIN (SELECT DISTINCT seq, polled_at FROM api_responses) USING (seq)
"""

DAILY_AFTER_RUN = daily_city_sql(
    f"({intermediate_source_sql('weather_observations', f'({RAW_AFTER_INGEST})')})"
)

CONTROL_TOTALS = f"""
SELECT
    {LOCAL_DAY}::TIMESTAMP AS data_referencia, count(*) AS raw_rows, count(*) AS staging_rows,
    count(*) AS intermediate_rows, count(*) AS readings_rows,
    count(DISTINCT (city_id, city_name, country)) AS daily_rows, count(*) AS daily_readings,
    sum({round_two_decimals_sql("temperature")})::DECIMAL(28, 2) AS temperature_total
FROM weather_observations
GROUP BY ALL
"""

READINGS_AFTER_REFRESH = readings_sql(
    f"({readings_source_sql(EARLY_ROWS, EARLY_BUILD_SQL, 'weather_observations')})",
    "loaded_at",
)

READINGS_SOURCE_AFTER_LOAD = readings_source_sql(
    "weather_observations", LAST_BUILD_SQL, f"({RAW_AFTER_LOAD})"
)

READINGS_AFTER_RESUME = f"""
SELECT chave_grao_clima, id_cidade, data_observacao, temperatura_celsius, data_carga_dw
FROM ({readings_sql(f"({READINGS_SOURCE_AFTER_LOAD})", "loaded_at")})
"""

READINGS_AFTER_CHANGES = readings_sql(
    f"({upsert_sql(DEDUPLICATED_HANDOFF)})",
    f"if(bool_or(is_written) OVER (PARTITION BY {GRAIN_KEY}), {RUN_TIME_SQL}, {LAST_BUILD_SQL})",
)

READINGS_AFTER_BACKFILL = readings_sql(
    f"({upsert_sql(_DEDUPLICATED_ARCHIVE)})",
    f"if(bool_or(is_written) OVER (PARTITION BY {LOCAL_DAY}), {RUN_TIME_SQL}, {LAST_BUILD_SQL})",
)

DAILY_AFTER_LOAD = f"""
SELECT daily.*, touched.id_cidade IS NOT NULL AS refreshed
FROM ({daily_city_sql(f"({RAW_AFTER_LOAD})")}) AS daily
LEFT JOIN (
    SELECT DISTINCT city_id AS id_cidade, {LOCAL_DAY}::TIMESTAMP AS data_referencia
    FROM ({DEDUPLICATED_HANDOFF})
) AS touched USING (id_cidade, data_referencia)
"""

INTERMEDIATE_AFTER_REFRESH = intermediate_sql(
    f"({INTERMEDIATE_SOURCE_AFTER_REFRESH})", "loaded_at"
)


def _raw_after_deliveries_sql(num_deliveries: int) -> str:
    """Return SQL for the raw keys and temperatures after loading the first `num_deliveries`."""
    return f"""(
    SELECT * FROM versions WHERE delivery <= {num_deliveries}
    QUALIFY row_number() OVER (
        PARTITION BY city_id, datetime ORDER BY delivery > 0 DESC, seq DESC, position DESC
    ) = 1
)"""


def _run(run_number: int, loaded_before: int, loaded_after: int) -> str:
    """Return the CTE for a run's log entry, derived from the previous run's CTE."""
    is_after_high_water_mark = (
        f"{LOCAL_SECOND} > (SELECT mark FROM run_{run_number - 1})"
    )
    return f"""run_{run_number} AS (
    SELECT {run_number} AS run, {loaded_after - loaded_before} AS deliveries, *
    FROM (
        SELECT count(*) FILTER (first > {loaded_before}) AS new_keys,
            count(*) FILTER (first <= {loaded_before}) AS known_keys
        FROM (
            SELECT min(delivery) AS first FROM versions WHERE delivery <= {loaded_after}
            GROUP BY city_id, datetime HAVING max(delivery) > {loaded_before}
        )
    ), (
        SELECT count(*) AS raw_rows,
            (SELECT readings_rows FROM run_{run_number - 1}) + count(*) FILTER ({is_after_high_water_mark})
                AS readings_rows,
            sum({round_two_decimals_sql("temperature")})::DECIMAL(28, 2) AS raw_temperature_total,
            greatest(max({LOCAL_SECOND}), (SELECT mark FROM run_{run_number - 1})) AS mark
        FROM {_raw_after_deliveries_sql(loaded_after)}
    )
)"""


RUN_LOG_AFTER_CATCH_UP = f"""
WITH versions AS MATERIALIZED (
    SELECT city_id, datetime, temperature, 0 AS delivery, 0 AS seq, 0 AS position
    FROM weather_observations
    UNION ALL
    SELECT city_id, datetime, temperature,
        1 + (polled_at >= TIMESTAMPTZ '2019-03-13 23:45:00+00')::INT
            + (polled_at >= TIMESTAMPTZ '2019-03-13 23:50:00+00')::INT
            + (polled_at >= TIMESTAMPTZ '2019-03-13 23:55:00+00')::INT,
        seq, position
    FROM ({_ACCEPTED}) JOIN (SELECT DISTINCT seq, polled_at FROM api_responses) USING (seq)
), run_0 AS (
    SELECT count(*) AS readings_rows, {high_water_mark_sql("weather_observations")} AS mark
    FROM weather_observations
), {_run(1, 0, 1)}, {_run(2, 1, 1)}, {_run(3, 1, 3)}, {_run(4, 3, 4)}, {_run(5, 4, 4)}
SELECT * EXCLUDE (mark) FROM ({" UNION ALL ".join(f"FROM run_{n}" for n in range(1, 6))})
"""
