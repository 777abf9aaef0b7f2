-- Unbroken sequences of empty or of full readings.
WITH states AS (
    SELECT station_id, ingested_at,
           CASE WHEN num_bikes_available <= 0 THEN 'empty'
                WHEN num_docks_available <= 0 THEN 'full' ELSE 'normal' END AS state
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ingested_at ORDER BY num_bikes_available, num_docks_available
    ) = 1
),
numbered AS (
    SELECT *, lead(ingested_at) OVER by_time AS next_at,
           row_number() OVER by_time - row_number() OVER by_state AS episode
    FROM states
    WINDOW by_time AS (PARTITION BY station_id ORDER BY ingested_at),
           by_state AS (PARTITION BY station_id, state ORDER BY ingested_at)
)
SELECT station_id, min(ingested_at) AS started_at, state, last(next_at ORDER BY ingested_at) AS ended_at,
       count(*) AS readings
FROM numbered
WHERE state <> 'normal'
GROUP BY station_id, state, episode
