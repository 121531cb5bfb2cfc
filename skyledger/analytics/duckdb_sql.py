"""DuckDB SQL versions of the exact reports, run on an export as reference results in tests."""

from skyledger.models.duckdb_sql import GRAIN_KEY, LOCAL_DAY, LOCAL_TIME
from skyledger.payloads.duckdb_sql import epoch_to_timestamp_sql

_MICROS_PER_HOUR = 3_600_000_000

HOURLY_CITY = f"""
WITH readings AS (
    SELECT *, date_trunc('hour', {LOCAL_TIME}) AS local_hour FROM weather_observations
)
SELECT
    city_id, local_hour, count(*) AS readings, avg(temperature) AS mean_temperature,
    avg(humidity) AS mean_humidity, max(wind_gust) AS max_wind_gust,
    first(weather_main ORDER BY times DESC, weather_main) AS main_condition
FROM (
    SELECT *, count(weather_main) OVER (PARTITION BY city_id, local_hour, weather_main) AS times
    FROM readings
)
GROUP BY ALL
"""

HOUR_OF_DAY_PROFILE = f"""
SELECT
    city_id, hour({LOCAL_TIME})::INT AS hour_of_day, count(*) AS readings,
    avg(temperature) AS mean_temperature, median(temperature) AS median_temperature,
    avg(humidity) AS mean_humidity
FROM weather_observations
GROUP BY ALL
"""

DAY_NIGHT_TEMPERATURE = f"""
SELECT
    city_id, {LOCAL_DAY} AS local_day, count(*) FILTER (light = 'day') AS daylight_readings,
    count(*) FILTER (light = 'night') AS night_readings,
    count(*) FILTER (light = 'unknown') AS unknown_readings,
    avg(temperature) FILTER (light = 'day') AS daylight_temperature,
    avg(temperature) FILTER (light = 'night') AS night_temperature
FROM (
    SELECT *, CASE
        WHEN sunrise IS NULL OR sunset IS NULL THEN 'unknown'
        WHEN sunrise <= datetime AND datetime < sunset THEN 'day' ELSE 'night'
    END AS light
    FROM weather_observations
)
GROUP BY ALL
"""

MONTHLY_DRILLDOWN = f"""
SELECT
    CASE grouping(local_month, country, city_id)
        WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'month' ELSE 'total'
    END AS level,
    local_month, country, city_id, count(*) AS readings, count(DISTINCT city_id) AS cities,
    avg(temperature) AS mean_temperature, min(temp_min) AS min_temperature,
    max(temp_max) AS max_temperature
FROM (SELECT *, date_trunc('month', {LOCAL_TIME})::DATE AS local_month FROM weather_observations)
GROUP BY ROLLUP (local_month, country, city_id)
"""

WIND_ROSE = """
SELECT
    city_id, sector, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
    avg(wind_speed) AS mean_speed, max(wind_gust) AS max_gust
FROM (
    SELECT
        *,
        ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][floor(wind_deg / 45 + 1.5)::INT] AS sector
    FROM weather_observations
    WHERE wind_speed > 0 AND wind_deg BETWEEN 0 AND 360
)
GROUP BY city_id, sector
"""

DAILY_IN_CITY_ZONE = """
WITH zones AS (
    SELECT city_id, first(zone_name ORDER BY location_id) AS own_zone
    FROM locations
    GROUP BY city_id
    HAVING own_zone IN (SELECT name FROM pg_timezone_names())
)
SELECT
    city_id, timezone(zone_name, datetime)::DATE AS local_day, zone_name,
    avg(temperature) AS mean_temperature, min(temp_min) AS min_temperature,
    max(temp_max) AS max_temperature, avg(humidity) AS mean_humidity,
    avg(wind_speed) AS mean_wind_speed, count(*) AS readings
FROM (
    SELECT *, coalesce(own_zone, 'America/Sao_Paulo') AS zone_name
    FROM weather_observations LEFT JOIN zones USING (city_id)
)
GROUP BY ALL
"""

CURRENT_CONDITIONS = """
SELECT
    city_id, city_name, country, datetime, weather_main, temperature, humidity, wind_speed,
    lag(datetime) OVER w AS previous_datetime, lag(temperature) OVER w AS previous_temperature
FROM weather_observations
WINDOW w AS (PARTITION BY city_id ORDER BY datetime)
QUALIFY lead(datetime) OVER w IS NULL
"""

HOTTEST_CITIES = f"""
SELECT
    country, local_day,
    row_number() OVER (
        PARTITION BY country, local_day ORDER BY max_temperature DESC, city_id
    )::INT AS position,
    city_id, max_temperature
FROM (
    SELECT country, {LOCAL_DAY} AS local_day, city_id, max(temp_max) AS max_temperature
    FROM weather_observations
    WHERE temp_max BETWEEN -90 AND 60
    GROUP BY ALL
)
QUALIFY position <= 5
"""

SAMPLE_PER_CITY = f"""
SELECT
    city_id, datetime, {GRAIN_KEY} AS chave_grao_clima, temperature,
    greatest(count(*) OVER (PARTITION BY city_id) / 100, 1) AS weight
FROM weather_observations
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY chave_grao_clima, datetime) <= 100
"""

ROLLING_DAY_TEMPERATURE = f"""
SELECT
    city_id, datetime, temperature, count(temperature) OVER w AS readings_24h,
    avg(temperature) OVER w AS mean_24h, min(temperature) OVER w AS min_24h,
    max(temperature) OVER w AS max_24h
FROM weather_observations
WINDOW w AS (
    PARTITION BY city_id ORDER BY epoch_us(datetime)
    RANGE BETWEEN {24 * _MICROS_PER_HOUR - 1} PRECEDING AND CURRENT ROW
)
"""

DAILY_TEMPERATURE_ANOMALY = f"""
WITH means AS (
    SELECT city_id, {LOCAL_DAY} AS local_day, avg(temperature) AS mean_temperature
    FROM weather_observations
    WHERE temperature BETWEEN -90 AND 60
    GROUP BY ALL
)
SELECT
    today.*, count(earlier.city_id)::INT AS baseline_days,
    avg(earlier.mean_temperature) AS baseline, today.mean_temperature - baseline AS anomaly
FROM means AS today
LEFT JOIN means AS earlier
    ON today.city_id = earlier.city_id
    AND earlier.local_day BETWEEN today.local_day - 7 AND today.local_day - 1
GROUP BY 1, 2, 3
"""

CONDITION_EPISODES = f"""
WITH marked AS (
    SELECT
        *,
        weather_main IS DISTINCT FROM lag(weather_main) OVER w
            OR epoch_us(datetime) - epoch_us(lag(datetime) OVER w) > {6 * _MICROS_PER_HOUR} AS starts
    FROM weather_observations
    WHERE weather_main IS NOT NULL
    WINDOW w AS (PARTITION BY city_id ORDER BY datetime)
)
SELECT
    city_id, min(datetime) AS episode_start, max(datetime) AS episode_end, weather_main,
    count(*) AS readings, avg(temperature) AS mean_temperature
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY city_id ORDER BY datetime) AS episode FROM marked
)
GROUP BY city_id, episode, weather_main
"""

HOURLY_TEMPERATURE_GRID = f"""
WITH readings AS (
    SELECT city_id, epoch_us(datetime) AS moment, temperature
    FROM weather_observations
    WHERE temperature IS NOT NULL
),
grid AS (
    SELECT DISTINCT city_id, (moment // {_MICROS_PER_HOUR} + unnest(range(-1, 8))) * {_MICROS_PER_HOUR} AS moment
    FROM readings
)
SELECT
    grid.city_id, to_timestamp(grid.moment // 1000000) AS grid_time,
    if(
        a.moment = b.moment, a.temperature,
        (a.temperature * (b.moment - grid.moment) + b.temperature * (grid.moment - a.moment))
            / (b.moment - a.moment)
    ) AS temperature,
    a.moment != b.moment AS interpolated
FROM grid
ASOF JOIN readings AS a ON grid.city_id = a.city_id AND grid.moment >= a.moment
ASOF JOIN readings AS b ON grid.city_id = b.city_id AND grid.moment <= b.moment
WHERE b.moment - a.moment <= {6 * _MICROS_PER_HOUR}
"""

CITY_NAME_HISTORY = """
WITH versions AS (
    SELECT city_id, city_name, country, min(datetime) AS valid_from, count(*) AS readings
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY city_id ORDER BY datetime)
            - row_number() OVER (PARTITION BY city_id, city_name, country ORDER BY datetime) AS run
        FROM weather_observations
    )
    GROUP BY city_id, city_name, country, run
)
SELECT
    city_id, row_number() OVER w::INT AS version, city_name, country, valid_from,
    lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current, readings
FROM versions
WINDOW w AS (PARTITION BY city_id ORDER BY valid_from)
"""

_DATED_PAYLOADS = f"""
SELECT *, id AS city_id, {LOCAL_DAY} AS local_day
FROM (SELECT *, {epoch_to_timestamp_sql("dt")} AS datetime FROM payload_archive)
WHERE id IS NOT NULL AND datetime IS NOT NULL
"""

DAILY_RAINFALL = f"""
SELECT
    city_id, local_day, count(*) AS hours_reported, count(*) FILTER (mm > 0) AS wet_hours,
    sum(mm) AS rain_mm, max(mm) AS peak_mm
FROM (
    SELECT *, if(rain."1h" > 0 AND NOT isnan(rain."1h"), rain."1h", 0) AS mm
    FROM ({_DATED_PAYLOADS})
    QUALIFY row_number() OVER (PARTITION BY id, floor(dt / 3600) ORDER BY dt DESC, seq DESC) = 1
)
GROUP BY ALL
"""

DAILY_CONDITION_MIX = f"""
WITH observations AS (
    SELECT *, count(*) OVER (PARTITION BY city_id, local_day) AS whole_day
    FROM (FROM ({_DATED_PAYLOADS}) QUALIFY seq = max(seq) OVER (PARTITION BY id, dt))
)
SELECT
    city_id, local_day, listed.main AS weather_main, count(DISTINCT seq) AS observations,
    count(*) FILTER (place = 1) AS as_first, count(DISTINCT seq) / max(whole_day) AS share
FROM (
    SELECT *, unnest(weather) AS listed, generate_subscripts(weather, 1) AS place FROM observations
)
WHERE listed.main IS NOT NULL
GROUP BY ALL
"""


def _connected_components_sql(nodes: str, edges: str) -> str:
    """Build a recursive CTE `labels` that maps each `node` to the minimum node in its component."""
    return f"""
labels (node, least) USING KEY (node) AS (
    SELECT node, node FROM {nodes}
    UNION ALL
    SELECT links.b, min(labels.least)
    FROM labels
    JOIN {edges} AS links ON links.a = labels.node
    JOIN recurring.labels AS known ON known.node = links.b
    WHERE labels.least < known.least
    GROUP BY links.b
)
"""


STATION_SHARING_GROUPS = f"""
WITH RECURSIVE feeds AS (SELECT DISTINCT city_id AS node, sys_id FROM weather_observations),
shared AS (SELECT x.node AS a, y.node AS b FROM feeds AS x JOIN feeds AS y USING (sys_id)),
{_connected_components_sql("(SELECT DISTINCT node FROM feeds)", "shared")}
SELECT node AS city_id, least AS group_id, group_cities, group_stations
FROM labels
JOIN (
    SELECT least, count(DISTINCT node) AS group_cities, count(DISTINCT sys_id) AS group_stations
    FROM labels JOIN feeds USING (node)
    GROUP BY least
) USING (least)
"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE wet AS (
    SELECT *, dense_rank() OVER (ORDER BY t, y, x) AS node
    FROM (
        SELECT
            city_id, floor(epoch(datetime) / 3600)::BIGINT AS t,
            floor(latitude * 4)::BIGINT AS y, floor(longitude * 4)::BIGINT AS x
        FROM weather_observations
        WHERE weather_main IN ('Rain', 'Drizzle', 'Thunderstorm')
            AND latitude IS NOT NULL AND longitude IS NOT NULL
    )
),
wet_cells AS (SELECT DISTINCT node, t, y, x FROM wet),
touching AS (
    SELECT here.node AS a, there.node AS b
    FROM (SELECT *, unnest(range(27)) AS way FROM wet_cells) AS here
    JOIN wet_cells AS there
        ON there.t = here.t + way // 9 - 1
        AND there.y = here.y + way // 3 % 3 - 1
        AND there.x = here.x + way % 3 - 1
),
{_connected_components_sql("wet_cells", "touching")}
SELECT
    to_timestamp(min(t) * 3600) AS first_hour, arg_min(y, node) AS lat_cell,
    arg_min(x, node) AS lon_cell, to_timestamp(max(t) * 3600) AS last_hour,
    count(DISTINCT node) AS cells, count(DISTINCT city_id) AS cities, count(*) AS readings
FROM wet JOIN labels USING (node)
GROUP BY least
"""
