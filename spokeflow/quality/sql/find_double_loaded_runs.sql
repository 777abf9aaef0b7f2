-- Runs in which some station occurs more than once.
WITH keys AS (
    SELECT ingested_at, station_id, count(*) AS copies
    FROM station_status
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT ingested_at, sum(copies)::BIGINT AS stored_rows, count(*) AS stations,
       count(*) FILTER (copies > 1) AS repeated_stations, sum(copies - 1)::BIGINT AS surplus_rows,
       min(copies) > 1 AS whole_run
FROM keys
GROUP BY ALL
HAVING max(copies) > 1
