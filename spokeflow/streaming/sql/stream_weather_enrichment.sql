-- Each punctual row with its hour's first forecast, if that came within a day.
WITH punctual AS (
    SELECT *
    FROM station_status
    WHERE epoch_us(loaded_at) - epoch_us(ingested_at) <= 24 * 3600 * 1000000::BIGINT
),
forecast AS (
    SELECT *
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at) = 1
)
SELECT s.station_id, s.ingested_at, s.num_bikes_available, f.ingested_at AS forecast_at,
       f.temperature_2m, f.precipitation
FROM punctual s
LEFT JOIN forecast f
  ON f.time = time_bucket(INTERVAL 1 HOUR, s.ingested_at) AND f.ingested_at <= s.ingested_at + INTERVAL 24 HOUR
