-- Mean bikes per local hour of day, over rows and over runs.
WITH local_rows AS (
    SELECT *, hour(ingested_at AT TIME ZONE 'Europe/Paris')::INTEGER AS heure FROM station_status
),
run_means AS (
    SELECT heure, avg(num_bikes_available) AS mean FROM local_rows GROUP BY heure, ingested_at
)
SELECT heure, count(DISTINCT ingested_at) AS runs, count(*) AS snapshots, avg(num_bikes_available) AS mean_bikes,
       (SELECT avg(mean) FROM run_means r WHERE r.heure = l.heure) AS mean_of_runs
FROM local_rows l
GROUP BY heure
