"""DuckDB reference queries over an export, used by the tests to verify the quality checks."""

from skyledger.models.duckdb_sql import (
    GRAIN_KEY,
    INTERMEDIATE,
    LAST_BUILD_SQL,
    LOCAL_DAY,
    LOCAL_SECOND,
    LOCAL_TIME,
    READINGS,
    STAGING,
    high_water_mark_sql,
    round_two_decimals_sql,
)
from skyledger.payloads.duckdb_sql import IS_COMPLETE
from skyledger.plans.duckdb_sql import (
    EARLY_ROWS,
    DEDUPLICATED_HANDOFF,
    RAW_AFTER_LOAD,
    READINGS_SOURCE_AFTER_LOAD,
    intermediate_source_sql,
    readings_source_sql,
)
from skyledger.schema import OBSERVATION_KEY, OBSERVATION_SCHEMA, RAW_SCHEMA

DATA_TEST_RESULTS = f"""
WITH staging AS ({STAGING}), intermediate AS ({INTERMEDIATE}), readings AS ({READINGS})
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'staging', 'id_cidade', 'not_null', count(*) - count(id_cidade) FROM staging
    UNION ALL
    SELECT 'staging', 'data_observacao', 'not_null', count(*) - count(data_observacao) FROM staging
    UNION ALL
    SELECT 'intermediate', 'id_cidade', 'not_null', count(*) - count(id_cidade) FROM intermediate
    UNION ALL
    SELECT 'intermediate', 'data_observacao', 'not_null', count(*) - count(data_observacao)
    FROM intermediate
    UNION ALL
    SELECT 'intermediate', 'chave_grao_clima', 'not_null', count(*) - count(chave_grao_clima)
    FROM intermediate
    UNION ALL
    SELECT 'readings', 'chave_grao_clima', 'not_null', count(*) - count(chave_grao_clima)
    FROM readings
    UNION ALL
    SELECT 'intermediate', 'chave_grao_clima', 'unique', count(*)
    FROM (SELECT 1 FROM intermediate GROUP BY chave_grao_clima HAVING count(chave_grao_clima) > 1)
    UNION ALL
    SELECT 'readings', 'chave_grao_clima', 'unique', count(*)
    FROM (SELECT 1 FROM readings GROUP BY chave_grao_clima HAVING count(chave_grao_clima) > 1)
) AS results (model, column_name, test, failures)
"""

DUPLICATE_GRAIN_KEYS = f"""
SELECT
    {GRAIN_KEY} AS chave_grao_clima, city_id AS id_cidade, {LOCAL_SECOND} AS data_observacao,
    count(*) AS row_count, min(datetime) AS first_instant, max(datetime) AS last_instant,
    if(count(DISTINCT floor(epoch(datetime))) = 1, 'same_second', 'clock_change') AS cause
FROM weather_observations
GROUP BY ALL
HAVING count(*) > 1
"""

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT
    '{name}' AS column_name, {position} AS position,
    CASE typeof(max({name}))
        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(typeof(max({name})))
    END AS data_type,
    count({name}) AS non_null_count, count(*) - count({name}) AS null_count
FROM weather_observations
""" for position, name in enumerate(RAW_SCHEMA.names))

BATCH_VALIDATION = f"""
SELECT
    batch_id, count(*) AS row_count, count(*) - count(city_id) AS null_city_id,
    count(*) - count(city_name) AS null_city_name, count(*) - count(datetime) AS null_datetime,
    count(DISTINCT (city_id, datetime))
        FILTER (copies > 1 AND city_id IS NOT NULL AND datetime IS NOT NULL) AS repeated_keys,
    bool_and({IS_COMPLETE}) AS accepted
FROM (
    SELECT *, count(*) OVER (PARTITION BY batch_id, city_id, datetime) AS copies
    FROM (SELECT DISTINCT * FROM handoff_rows)
)
GROUP BY batch_id
"""

_COMPARED_COLUMNS = [
    name for name in OBSERVATION_SCHEMA.names if name not in OBSERVATION_KEY
]
_CHANGED_COLUMNS = ", ".join(
    f"if(new.{n} IS DISTINCT FROM old.{n}, '{n}', NULL)" for n in _COMPARED_COLUMNS
)
_NULLED_VALUE_COUNT = " + ".join(
    f"(new.{n} IS NULL AND old.{n} IS NOT NULL)::INT" for n in _COMPARED_COLUMNS
)

UPSERT_CHANGES = f"""
SELECT
    city_id, datetime, seq,
    CASE WHEN old.city_id IS NULL THEN 'insert'
         WHEN coalesce({_CHANGED_COLUMNS}) IS NULL THEN 'unchanged' ELSE 'update' END AS action,
    if(old.city_id IS NULL, '', concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns,
    {_NULLED_VALUE_COUNT} AS values_erased
FROM ({DEDUPLICATED_HANDOFF}) AS new LEFT JOIN weather_observations AS old USING (city_id, datetime)
"""

OBSERVATION_REVISIONS = """
WITH deliveries AS (
    SELECT DISTINCT city_id, datetime, seq, if(isnan(temperature), NULL, temperature) AS celsius
    FROM handoff_rows
    WHERE city_id IS NOT NULL AND datetime IS NOT NULL
),
compared AS (
    SELECT *, row_number() OVER w > 1 AND celsius IS DISTINCT FROM lag(celsius) OVER w AS changed
    FROM deliveries
    WINDOW w AS (PARTITION BY city_id, datetime ORDER BY seq)
)
SELECT
    city_id, datetime, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
    first(celsius ORDER BY seq) AS first_temperature,
    last(celsius ORDER BY seq) AS last_temperature,
    count(*) FILTER (changed) AS temperature_changes
FROM compared
GROUP BY ALL
HAVING count(*) > 1
"""

LAYER_ROW_COUNTS = f"""
WITH intermediate AS ({intermediate_source_sql(EARLY_ROWS, "weather_observations")}),
mart AS ({readings_source_sql(EARLY_ROWS, LAST_BUILD_SQL, "weather_observations")})
SELECT 'raw' AS layer, count(*) AS row_count, {high_water_mark_sql("weather_observations")} AS high_water_mark
FROM weather_observations
UNION ALL SELECT 'intermediate', count(*), {high_water_mark_sql("intermediate")} FROM intermediate
UNION ALL SELECT 'mart', count(*), {high_water_mark_sql("mart")} FROM mart
"""

RAW_MART_RECONCILIATION = f"""
WITH raw AS (
    SELECT
        city_id AS id_cidade, {LOCAL_SECOND} AS data_observacao,
        count(*) AS size, sum({round_two_decimals_sql("temperature")})::DECIMAL(28, 2) AS total
    FROM ({RAW_AFTER_LOAD})
    GROUP BY ALL
),
mart AS (
    SELECT
        city_id AS id_cidade, {LOCAL_SECOND} AS data_observacao,
        count(*) AS size, sum({round_two_decimals_sql("temperature")})::DECIMAL(28, 2) AS total
    FROM ({READINGS_SOURCE_AFTER_LOAD})
    GROUP BY ALL
)
SELECT
    id_cidade, data_observacao,
    if(coalesce(mart.size, 0) < raw.size, 'missing', 'stale') AS finding,
    coalesce(raw.size, 0) AS raw_rows, coalesce(mart.size, 0) AS mart_rows,
    raw.total AS raw_temperature, mart.total AS mart_temperature
FROM raw FULL JOIN mart USING (id_cidade, data_observacao)
WHERE mart_rows < raw_rows OR raw.total IS DISTINCT FROM mart.total
"""

LATE_ARRIVING_ROWS = f"""
WITH seen AS (
    SELECT
        city_id, datetime, to_timestamp((floor(epoch(ingested_at) / 300) + 1) * 300) AS build_at,
        {LOCAL_SECOND} AS local_time
    FROM weather_observations
)
SELECT *, date_diff('second', local_time, mark) AS seconds_behind
FROM (
    SELECT *, max(local_time) OVER (
        ORDER BY epoch_us(build_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM seen
)
WHERE local_time <= mark
"""

DAILY_POLL_HEALTH = """
SELECT
    location_id, timezone('UTC', polled_at)::DATE AS utc_day, search_text, count(*) AS polls,
    count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (status IS NULL) AS no_answer,
    count(*) FILTER (status NOT IN (200, 429) AND status NOT BETWEEN 500 AND 599) AS other_errors,
    avg((status IS NOT DISTINCT FROM 200)::INT) AS success_rate
FROM (SELECT DISTINCT * FROM api_responses) LEFT JOIN locations USING (location_id)
GROUP BY ALL
"""

MISSED_POLLS = """
WITH slots AS (
    SELECT DISTINCT location_id, floor(epoch(polled_at) / 300)::BIGINT AS slot FROM api_responses
)
SELECT
    location_id, to_timestamp((slot + 1) * 300) AS gap_start, to_timestamp(next * 300) AS gap_end,
    next - slot - 1 AS missed_slots
FROM (SELECT *, lead(slot) OVER (PARTITION BY location_id ORDER BY slot) AS next FROM slots)
WHERE missed_slots > 0
"""

LAST_GOOD_RESPONSES = """
WITH polls AS (SELECT DISTINCT seq, location_id, polled_at, status FROM api_responses)
SELECT
    failed.*, good.seq AS good_seq, good.polled_at AS good_polled_at,
    (floor(epoch(failed.polled_at)) - floor(epoch(good.polled_at)))::BIGINT AS age_seconds
FROM (FROM polls WHERE status IS DISTINCT FROM 200) AS failed
ASOF LEFT JOIN (FROM polls WHERE status = 200) AS good
    ON failed.location_id = good.location_id AND failed.seq > good.seq
"""

SOURCE_FRESHNESS = """
SELECT
    location_id, city_id, last_observed, last_ingested,
    (floor(epoch(newest)) - floor(epoch(last_observed)))::BIGINT AS seconds_behind,
    CASE WHEN last_observed IS NULL THEN 'never' WHEN seconds_behind > 3600 THEN 'stale'
         ELSE 'fresh' END AS state
FROM locations
LEFT JOIN (
    SELECT
        city_id, max(datetime) AS last_observed, max(ingested_at) AS last_ingested,
        max(max(datetime)) OVER () AS newest
    FROM weather_observations
    GROUP BY city_id
) USING (city_id)
WHERE active
"""

DAILY_COVERAGE = f"""
WITH readings AS (SELECT *, {LOCAL_DAY} AS local_day FROM weather_observations),
calendar AS (
    SELECT
        city_id,
        unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day
    FROM readings
    GROUP BY city_id
)
SELECT
    city_id, local_day, count(datetime) AS readings, count(temperature) AS with_temperature,
    count(DISTINCT hour({LOCAL_TIME}))::INT AS hours_covered
FROM calendar LEFT JOIN readings USING (city_id, local_day)
GROUP BY ALL
"""

IMPLAUSIBLE_READINGS = """
SELECT city_id, datetime, test[1] AS rule, test[2] AS observed
FROM (
    SELECT city_id, datetime, unnest([
        ('temperature', temperature, temperature < -90 OR temperature > 60),
        ('humidity', humidity, humidity < 0 OR humidity > 100),
        ('pressure', pressure, pressure < 850 OR pressure > 1100),
        ('wind_speed', wind_speed, wind_speed < 0 OR wind_speed > 120),
        ('wind_deg', wind_deg, wind_deg < 0 OR wind_deg > 360),
        ('clouds', clouds, clouds < 0 OR clouds > 100),
        ('min_above_max', temp_min, temp_min > temp_max)
    ]) AS test
    FROM weather_observations
)
WHERE test[3]
"""

STUCK_SENSOR_RUNS = """
SELECT
    city_id, min(datetime) AS run_start, max(datetime) AS run_end, temperature, count(*) AS readings
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY city_id ORDER BY datetime)
            - row_number() OVER (PARTITION BY city_id, temperature ORDER BY datetime) AS run
    FROM weather_observations
    WHERE temperature IS NOT NULL
)
GROUP BY city_id, temperature, run
HAVING readings >= 6 AND epoch_us(run_end) - epoch_us(run_start) >= 10800000000
"""

NEIGHBOUR_TEMPERATURES = f"""
WITH positions AS (
    SELECT city_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM weather_observations
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY datetime DESC) = 1
),
means AS (
    SELECT city_id, {LOCAL_DAY} AS local_day, avg(temperature) AS mean_temperature
    FROM weather_observations
    WHERE temperature IS NOT NULL
    GROUP BY ALL
),
around AS (
    SELECT a.city_id, local_day, count(*) AS size, median(mean_temperature) AS neighbour_median
    FROM positions AS a
    JOIN positions AS b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01 AND a.city_id != b.city_id
    JOIN means ON means.city_id = b.city_id
    WHERE sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
        <= sin(25 / 6371 / 2) ^ 2
    GROUP BY ALL
)
SELECT means.*, coalesce(size, 0) AS neighbours, neighbour_median
FROM means LEFT JOIN around USING (city_id, local_day)
"""
