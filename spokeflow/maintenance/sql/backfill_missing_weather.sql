-- Status rows whose hour had no forecast on 2026-10-31, with the one it has now.
WITH forecast AS (
    SELECT *
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at) = 1
)
SELECT s.station_id, s.ingested_at, s.num_bikes_available, f.time IS NOT NULL AS filled,
       f.temperature_2m, f.precipitation
FROM station_status s
LEFT JOIN forecast f ON f.time = time_bucket(INTERVAL 1 HOUR, s.ingested_at)
WHERE s.ingested_at < TIMESTAMPTZ '2026-10-31 00:00:00+00'
  AND coalesce(f.ingested_at, 'infinity') >= TIMESTAMPTZ '2026-10-31 00:00:00+00'
