-- The first and the last capture of each hour.
SELECT time,
       min(ingested_at) AS first_ingested_at,
       first(temperature_2m ORDER BY ingested_at) AS first_temperature,
       first(precipitation ORDER BY ingested_at) AS first_precipitation,
       max(ingested_at) AS last_ingested_at,
       last(temperature_2m ORDER BY ingested_at) AS last_temperature,
       last(precipitation ORDER BY ingested_at) AS last_precipitation
FROM weather
GROUP BY ALL
