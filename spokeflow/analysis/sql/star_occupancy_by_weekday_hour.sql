-- Bikes over the capacity valid at the time, by UTC weekday and hour.
WITH dimension AS (
    SELECT *,
           CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY station_id)
                THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS valid_from_effective
    FROM station_versions
)
SELECT (dayofweek(ingested_at AT TIME ZONE 'UTC') + 1)::INTEGER AS jour_semaine,
       hour(ingested_at AT TIME ZONE 'UTC')::INTEGER AS heure,
       count(*) AS facts, count(DISTINCT s.station_id) AS stations,
       sum(num_bikes_available) / sum(capacity) AS occupancy
FROM station_status s
JOIN dimension d ON d.station_id = s.station_id
    AND s.ingested_at >= d.valid_from_effective AND s.ingested_at < coalesce(d.valid_to, 'infinity')
WHERE num_bikes_available IS NOT NULL AND capacity > 0
  AND (ingested_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'
GROUP BY ALL
