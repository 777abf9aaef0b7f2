-- Counts that are negative or above the listed capacity.
SELECT station_id, name, ingested_at, num_bikes_available, capacity
FROM station_status
JOIN station_information USING (station_id)
WHERE num_bikes_available NOT BETWEEN 0 AND capacity
