-- The availability mart of the punctual rows.
WITH punctual AS (
    SELECT *
    FROM station_status
    WHERE epoch_us(loaded_at) - epoch_us(ingested_at) <= 24 * 3600 * 1000000::BIGINT
)
SELECT station_id, is_installed, is_renting, time_bucket(INTERVAL 1 HOUR, ingested_at) AS snapshot_hour,
       count(*) AS snapshots,
       avg(num_bikes_available) AS avg_bikes_available, avg(num_docks_available) AS avg_docks_available,
       max(num_bikes_available) AS max_bikes_available, max(num_docks_available) AS max_docks_available
FROM punctual
GROUP BY ALL
