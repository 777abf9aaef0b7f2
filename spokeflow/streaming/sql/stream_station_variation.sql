-- Each punctual reading against the one before it by event time.
WITH punctual AS (
    SELECT *
    FROM station_status
    WHERE epoch_us(loaded_at) - epoch_us(ingested_at) <= 24 * 3600 * 1000000::BIGINT
),
readings AS (
    SELECT *
    FROM punctual
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ingested_at ORDER BY loaded_at, num_bikes_available) = 1
)
SELECT station_id, ingested_at, num_bikes_available,
       lag(num_bikes_available) OVER (PARTITION BY station_id ORDER BY ingested_at) AS bikes_snapshot_precedent,
       num_bikes_available - bikes_snapshot_precedent AS variation
FROM readings
