"""Batch DuckDB SQL over an export, used by the tests as each stream's expected final result."""

from skyledger.models.duckdb_sql import daily_city_sql
from skyledger.payloads.duckdb_sql import IS_COMPLETE, RESPONSE_OBSERVATIONS
from skyledger.plans.duckdb_sql import deduplicate_handoff_sql

LIVE_DAILY_CITY = daily_city_sql(
    f"({deduplicate_handoff_sql(f'FROM handoff_rows WHERE {IS_COMPLETE}')})"
)

LIVE_CURRENT_CONDITIONS = f"""
SELECT city_id, city_name, datetime, weather_main, temperature, humidity, wind_speed, seq
FROM (FROM ({RESPONSE_OBSERVATIONS}) QUALIFY bool_and({IS_COMPLETE}) OVER (PARTITION BY seq))
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY datetime DESC, seq DESC, position DESC) = 1
"""

POLL_ERROR_WINDOWS = """
SELECT
    to_timestamp(quarter * 900) AS window_start, to_timestamp((quarter + 4) * 900) AS window_end,
    count(*) AS polls, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    failures / polls AS failure_rate
FROM (
    SELECT status, floor(epoch(polled_at) / 900) - unnest(range(4)) AS quarter
    FROM (SELECT DISTINCT * FROM api_responses)
)
GROUP BY quarter
"""

OUTAGES = """
WITH marked AS (
    SELECT *, epoch_us(polled_at) - epoch_us(lag(polled_at) OVER w) > 600000000 AS starts
    FROM (SELECT DISTINCT * FROM api_responses WHERE status IS DISTINCT FROM 200)
    WINDOW w AS (PARTITION BY location_id ORDER BY polled_at)
)
SELECT
    location_id, min(polled_at) AS first_failure, max(polled_at) AS last_failure,
    count(*) AS failures, count(*) FILTER (status = 429) AS rate_limited
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY location_id ORDER BY polled_at) AS outage
    FROM marked
)
GROUP BY location_id, outage
"""
