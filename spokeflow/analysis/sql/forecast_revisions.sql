-- The successive captures of each hour.
WITH captures AS (
    SELECT *, (temperature_2m, windspeed_10m, precipitation) AS measures,
           lag(measures) OVER (PARTITION BY time ORDER BY ingested_at) AS before
    FROM (SELECT DISTINCT * FROM weather)
)
SELECT time, count(*) AS captures,
       count(*) FILTER (before IS NOT NULL AND before IS DISTINCT FROM measures) AS revisions,
       first(temperature_2m ORDER BY ingested_at) AS first_temperature,
       last(temperature_2m ORDER BY ingested_at) AS last_temperature,
       min(temperature_2m) AS min_temperature, max(temperature_2m) AS max_temperature
FROM captures
GROUP BY ALL
