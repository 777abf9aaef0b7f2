-- The earliest capture of each hour.
SELECT time, temperature_2m, windspeed_10m, precipitation, ingested_at
FROM weather
QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at) = 1
