-- Changes of half the capacity or more within two hours.
WITH readings AS (
    SELECT station_id, ingested_at, min(num_bikes_available) AS bikes
    FROM station_status
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, bikes - lag(bikes) OVER by_time AS variation, lag(ingested_at) OVER by_time AS previous_at
    FROM readings
    WINDOW by_time AS (PARTITION BY station_id ORDER BY ingested_at)
),
capacities AS (
    SELECT station_id, max(capacity) AS capacity FROM station_information GROUP BY ALL
)
SELECT station_id, ingested_at, previous_at, variation, capacity, if(variation > 0, 'delivery', 'pickup') AS direction
FROM changes
JOIN capacities USING (station_id)
WHERE capacity > 0 AND 2 * abs(variation) >= capacity AND ingested_at <= previous_at + INTERVAL 2 HOUR
