-- The station hours with a punctual count outside the station's greatest capacity.
WITH punctual AS (
    SELECT *
    FROM station_status
    WHERE epoch_us(loaded_at) - epoch_us(ingested_at) <= 24 * 3600 * 1000000::BIGINT
),
capacities AS (
    SELECT station_id, max(capacity) AS capacity FROM station_information GROUP BY ALL
)
SELECT station_id, time_bucket(INTERVAL 1 HOUR, ingested_at) AS snapshot_hour, capacity, min(ingested_at) AS first_at,
       min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes
FROM punctual
JOIN capacities USING (station_id)
WHERE num_bikes_available NOT BETWEEN 0 AND capacity
GROUP BY ALL
