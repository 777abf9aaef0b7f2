-- Reports that are followed by more than six hours without one.
WITH punctual AS (
    SELECT *
    FROM station_status
    WHERE epoch_us(loaded_at) - epoch_us(ingested_at) <= 24 * 3600 * 1000000::BIGINT
),
reports AS (
    SELECT DISTINCT station_id, ingested_at FROM punctual WHERE station_id IS NOT NULL
)
SELECT station_id, ingested_at AS last_seen,
       lead(ingested_at) OVER (PARTITION BY station_id ORDER BY ingested_at) AS resumed_at
FROM reports
QUALIFY coalesce(resumed_at, max(ingested_at) OVER ()) > ingested_at + INTERVAL 6 HOUR
