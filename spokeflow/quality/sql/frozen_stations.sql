-- Unbroken sequences of readings with the same counts over at least a day.
WITH readings AS (
    SELECT station_id, ingested_at, num_bikes_available, num_docks_available
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ingested_at ORDER BY num_bikes_available, num_docks_available
    ) = 1
),
numbered AS (
    SELECT *, lead(ingested_at) OVER by_time AS next_at,
           row_number() OVER by_time - row_number() OVER by_counts AS spell
    FROM readings
    WINDOW by_time AS (PARTITION BY station_id ORDER BY ingested_at),
           by_counts AS (PARTITION BY station_id, num_bikes_available, num_docks_available ORDER BY ingested_at)
)
SELECT station_id, min(ingested_at) AS frozen_from, max(ingested_at) AS frozen_until,
       last(next_at ORDER BY ingested_at) AS moved_at, num_bikes_available, num_docks_available,
       count(*) AS readings
FROM numbered
GROUP BY station_id, num_bikes_available, num_docks_available, spell
HAVING epoch_us(frozen_until) - epoch_us(frozen_from) >= 86400000000
