-- The variations of all readings against those of the readings loaded before 2026-12-27.
WITH readings AS (
    SELECT *, loaded_at < TIMESTAMPTZ '2026-12-27 00:00:00+00' AS was_stored
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ingested_at ORDER BY loaded_at, num_bikes_available) = 1
)
SELECT station_id, ingested_at, if(was_stored, 'update', 'insert') AS action, num_bikes_available,
       num_bikes_available - lag(num_bikes_available) OVER among_all AS variation,
       if(was_stored, num_bikes_available - lag(num_bikes_available) OVER among_stored, NULL) AS old_variation
FROM readings
WINDOW among_all AS (PARTITION BY station_id ORDER BY ingested_at),
       among_stored AS (PARTITION BY station_id, was_stored ORDER BY ingested_at)
QUALIFY NOT was_stored OR variation IS DISTINCT FROM old_variation
