-- Counts that are negative or above the capacity of the version valid then.
WITH dimension AS (
    SELECT *,
           CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY station_id)
                THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS valid_from_effective
    FROM station_versions
)
SELECT s.station_id, ingested_at, scd_id, num_bikes_available, capacity,
       if(num_bikes_available < 0, 'negative', 'over_capacity') AS problem
FROM station_status s
JOIN dimension d ON d.station_id = s.station_id
    AND s.ingested_at >= d.valid_from_effective AND s.ingested_at < coalesce(d.valid_to, 'infinity')
WHERE num_bikes_available NOT BETWEEN 0 AND capacity
