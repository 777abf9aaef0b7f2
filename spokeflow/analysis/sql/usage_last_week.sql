-- Usage per station on each of the last seven days.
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
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingested_day, station_id, count(*) AS snapshots,
       avg(num_bikes_available) AS mean_bikes, count(*) FILTER (precipitation > 0) AS wet_snapshots
FROM mart
WHERE station_id IS NOT NULL
  AND ingested_day > (SELECT max((ingested_at AT TIME ZONE 'UTC')::DATE) - 7 FROM station_status)
GROUP BY ALL
