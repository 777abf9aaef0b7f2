-- Captures ahead of an hour against its last capture, if that came after it.
WITH finals AS (
    SELECT *
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY time ORDER BY ingested_at DESC) = 1 AND ingested_at >= time
)
SELECT ((epoch_us(w.time) - epoch_us(w.ingested_at)) // 86400000000)::INTEGER AS lead_days, count(*) AS forecasts,
       avg(abs(w.temperature_2m - f.temperature_2m)) AS temperature_mae,
       avg(abs(w.windspeed_10m - f.windspeed_10m)) AS windspeed_mae,
       avg(abs(w.precipitation - f.precipitation)) AS precipitation_mae
FROM (SELECT DISTINCT * FROM weather WHERE ingested_at < time) w
JOIN finals f USING (time)
GROUP BY ALL
