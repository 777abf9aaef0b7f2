-- The mart rows of 2026-11-18 for the station that reports most.
WITH forecast AS (
    SELECT *
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at) = 1
),
mart AS (
    SELECT s.station_id, s.ingested_at, s.num_bikes_available, f.temperature_2m, f.precipitation
    FROM station_status s
    LEFT JOIN forecast f ON f.time = time_bucket(INTERVAL 1 HOUR, s.ingested_at)
)
SELECT *
FROM mart
WHERE (ingested_at AT TIME ZONE 'UTC')::DATE = DATE '2026-11-18' AND station_id = (
    SELECT station_id FROM station_status WHERE station_id IS NOT NULL
    GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
)
