-- The rows of each day of the four daily models, and whether what arrived from 2026-12-27 on affects that day.
WITH versions AS (
    SELECT station_id, valid_to,
           CASE WHEN rank() OVER (PARTITION BY station_id ORDER BY valid_from) = 1
                THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS starts
    FROM station_versions
),
status AS (
    SELECT *, timezone('UTC', ingested_at)::DATE AS day, epoch_us(ingested_at) // 3600000000 AS hour
    FROM station_status
),
facts AS (
    SELECT day, count(*) AS facts
    FROM status s
    LEFT JOIN versions v
           ON v.station_id = s.station_id AND v.starts <= s.ingested_at
          AND s.ingested_at < coalesce(v.valid_to, 'infinity')
    GROUP BY ALL
),
newly_forecast AS (
    SELECT timezone('UTC', time)::DATE AS day
    FROM weather
    GROUP BY time
    HAVING min(ingested_at) >= TIMESTAMPTZ '2026-12-27 00:00:00+00'
),
days AS (
    SELECT day, count(*) AS snapshots, count(DISTINCT ingested_at) AS runs,
           count(DISTINCT (station_id, is_installed, is_renting, hour)) AS states,
           max(loaded_at) >= TIMESTAMPTZ '2026-12-27 00:00:00+00' AS new_status,
           day IN (SELECT day FROM newly_forecast) AS new_weather
    FROM status
    GROUP BY day
)
SELECT 'weather_usage_mart' AS model, day, new_status OR new_weather AS rebuilt, snapshots AS row_count FROM days
UNION ALL
SELECT 'usage_by_run', day, new_status OR new_weather, runs FROM days
UNION ALL
SELECT 'station_availability', day, new_status, states FROM days
UNION ALL
SELECT 'fct_station_snapshot', day, bool_or(new_status) OVER (ORDER BY day), facts FROM days JOIN facts USING (day)
