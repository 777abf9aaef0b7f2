-- Stations stored more than once in a run.
SELECT station_id, ingested_at, count(*) AS copies,
       count(DISTINCT (num_bikes_available, num_docks_available, is_installed, is_renting)) AS variants,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM station_status
WHERE station_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
