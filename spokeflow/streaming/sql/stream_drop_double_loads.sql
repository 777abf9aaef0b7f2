-- The distinct punctual status rows.
WITH punctual AS (
    SELECT *
    FROM station_status
    WHERE epoch_us(loaded_at) - epoch_us(ingested_at) <= 24 * 3600 * 1000000::BIGINT
)
SELECT DISTINCT station_id, ingested_at, num_bikes_available, num_docks_available, is_installed, is_renting
FROM punctual
