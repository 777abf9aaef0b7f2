-- The first row to arrive for each station and run.
SELECT station_id, ingested_at, num_bikes_available, num_docks_available, is_installed, is_renting, loaded_at,
       count(*) OVER (PARTITION BY station_id, ingested_at) AS copies
FROM station_status
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, ingested_at
    ORDER BY loaded_at, num_bikes_available NULLS LAST, num_docks_available NULLS LAST,
             is_installed NULLS LAST, is_renting NULLS LAST
) = 1
